"""The manually maintained watchlist of trading pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.schemas import CAPTURE_SCHEMAS


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read `list_no` and `symbol` from a Parquet table or a text file with one pair per line."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(CAPTURE_SCHEMAS["watchlist"]).parquet(path)
    lines = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split("value", r"\r?\n"))
    )
    return lines.selectExpr("pos + 1L AS list_no", "col AS symbol")
