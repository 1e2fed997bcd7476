"""A sentiment classifier trained on manually rated posts.

Uses Naive Bayes over unigrams and bigrams. It trains in one pass, and bigrams capture phrases that
a lexicon misses, such as "never selling" and "support is gone".
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.sentiment import DEFAULT_LEXICON
from tapetalk.functions.text import strip_markup
from tapetalk.operators.mentions import deduplicate_posts
from tapetalk.sources.scratch import materialize

_VALID_RATING_FILTER = "rating IN (-1, 0, 1)"

# Matches a word in any script, an emoticon, or a symbol such as an emoji.
_TOKEN_PATTERN = r"\p{L}+|[:;]-?[()]|\p{So}"
_HASH_BUCKETS = 1 << 17


@dataclass(frozen=True)
class SentimentClassifier:
    """A fitted Naive Bayes model and the mapping from its class indices to ratings."""

    model: NaiveBayesModel | None
    ratings: list[int]

    @classmethod
    def fit(cls, posts: DataFrame) -> SentimentClassifier:
        """Train on deduplicated posts rated -1, 0 or 1."""
        rated_posts = materialize(
            deduplicate_posts(posts.filter(_VALID_RATING_FILTER), "content", "rating")
        )
        ratings = rated_posts.agg(F.sort_array(F.collect_set("rating"))).first()[0]
        if not ratings:
            return cls(None, [0])
        label = F.array_position(F.lit(ratings), F.col("rating")) - 1
        examples = _extract_features(rated_posts).withColumn("label", label)
        return cls(NaiveBayes(smoothing=0.1).fit(examples), ratings)

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add a `predicted` rating based only on `content`. An untrained model predicts 0."""
        if self.model is None:
            return posts.withColumn("predicted", F.lit(0))
        rating = F.get(F.lit(self.ratings), F.col("prediction").cast("int"))
        prediction_only_params = {
            self.model.rawPredictionCol: "",
            self.model.probabilityCol: "",
        }
        predictions = self.model.transform(
            _extract_features(posts), prediction_only_params
        )
        return predictions.select(*posts.columns, rating.alias("predicted"))


def classify_holdout_posts(posts: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on posts before `cutoff` and return predictions and lexicon scores for the rest."""
    is_training = F.col("recorded_time") < cutoff
    classifier = SentimentClassifier.fit(posts.filter(is_training))
    return classifier.predict(
        deduplicate_posts(posts.filter(~is_training), "content", "rating")
    ).select(
        "seq",
        "rating",
        DEFAULT_LEXICON.score(F.col("content")).alias("lexicon_score"),
        "predicted",
    )


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return a single row with model and lexicon accuracy against the manual ratings."""
    return predictions.filter(_VALID_RATING_FILTER).selectExpr(
        "count(*) AS rated_posts",
        "avg(int(predicted = rating)) AS model_accuracy",
        "avg(int(lexicon_score = rating)) AS lexicon_accuracy",
    )


def _extract_features(posts: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all(
        F.lower(strip_markup("content")), F.lit(_TOKEN_PATTERN), 0
    )
    with_bigrams = NGram(n=2, inputCol="tokens", outputCol="pairs").transform(
        posts.withColumn("tokens", tokens)
    )
    hashing_tf = HashingTF(
        numFeatures=_HASH_BUCKETS, binary=True, inputCol="grams", outputCol="features"
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("grams", F.concat("tokens", "pairs"))
    )
