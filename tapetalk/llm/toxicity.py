"""Score toxicity by the density of weighted lexicon terms, and learn a lexicon from labels."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.llm.arrays import sigmoid
from tapetalk.llm.darts import weighted_shingles
from tapetalk.llm.documents import sanitized_text, with_struct_fields
from tapetalk.llm.lexicon import TermMatcher, normalize_words, without_accents
from tapetalk.llm.words import chunks
from tapetalk.sources.scratch import materialize

# The default lexicon: common English insults, and phrases in which such words are harmless.
INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dickhead*",
    "dimwit*",
    "dumbass*",
    "fuck*",
    "go to hell",
    "halfwit*",
    "idiot*",
    "imbecile*",
    "jackass*",
    "kill yourself",
    "moron*",
    "piece of shit",
    "scum",
    "scumbag*",
    "shut up",
    "stupid",
)
HARMLESS_PHRASES = (
    "bastard file",
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot light",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can*",
    "trash collection",
)

# Added to every word count, so that a single match cannot dominate the score of a very short text.
_SMOOTHING_WORDS = 100
# Prefix lengths used to generate candidate stems.
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_TOXIC_DOCUMENTS = 2
_MIN_LIFT, _FULL_LIFT = 4.0, 1000.0
_NUM_FINGERPRINTS = 3


@dataclass(frozen=True)
class Lexicon:
    """Term `weights`, `exceptions`, and the logistic coefficients that map density to a score.

    Density is the total weight of the matches per 100 words. See `TermMatcher` for term syntax.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    exceptions: tuple[str, ...] = HARMLESS_PHRASES
    intercept: float = -5.0
    slope: float = 6.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 and the distinct `toxic_terms` matched in the text.

    Scoring reads only the full text and needs no shuffle. Null and empty texts score the same as
    texts with no matches. See `documents` for how duplicate rows and other columns are handled.
    """
    return with_struct_fields(
        docs, _assess_toxicity(lexicon), "toxicity", "toxic_terms"
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_examples: int = 20_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Extend `base_lexicon` with words and stems that predict toxicity, and calibrate its scores.

    `labels` has `doc_id` and `toxic` (0 or 1). Null labels are ignored, and an id with both labels
    is treated as toxic. Training uses at most `max_examples` labelled ids, with one text per id,
    and adds at most `max_terms` terms. Returns `base_lexicon` unchanged if either class is missing.
    """
    doc_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy(F.col("doc_id").cast("long").alias("id"))
        .agg(F.expr("max(toxic) = 1 AS toxic"))
    )
    sampled_labels = F.broadcast(_sample_by_hash(doc_labels, max_examples))
    texts = (
        docs.select(
            F.col("doc_id").cast("long").alias("id"), sanitized_text().alias("text")
        )
        .join(sampled_labels, "id")
        .groupBy("id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    examples = materialize(_deduplicate_examples(materialize(texts)))
    if examples.select("toxic").distinct().count() < 2:
        return base_lexicon
    lexicon = replace(
        base_lexicon,
        weights={
            **base_lexicon.weights,
            **_find_discriminative_terms(examples, max_terms),
        },
    )
    calibration_data = examples.select(
        _assess_toxicity(lexicon)["density"], F.col("toxic").cast("double")
    )
    return _calibrate_lexicon(lexicon, *np.array(sorted(calibration_data.collect())).T)


def _assess_toxicity(lexicon: Lexicon) -> Column:
    @F.arrow_udf("density double, toxicity double, toxic_terms array<string>")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(lexicon.weights, lexicon.exceptions)
        for texts in batches:
            density, terms = np.zeros(len(texts)), []
            for row, text in enumerate(texts):
                words = normalize_words(text.as_py())
                matches = matcher.find(words)
                density[row] = (
                    100
                    * sum(weight for _, weight in matches)
                    / (len(words) + _SMOOTHING_WORDS)
                )
                terms.append(sorted({term for term, _ in matches}))
            toxicity = sigmoid(lexicon.intercept + lexicon.slope * density)
            fields = (
                pa.array(density),
                pa.array(toxicity),
                pa.array(terms, pa.list_(pa.string())),
            )
            yield pa.StructArray.from_arrays(
                fields, ["density", "toxicity", "toxic_terms"]
            )

    return toxicity_udf(sanitized_text())


def _sample_by_hash(labels: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows, based on a hash of `id`."""
    sample_key = F.pmod(F.xxhash64("id"), F.lit(2**53)) / 2**53
    # Pre-filter so that the number of rows in the final sort does not depend on the task count.
    fraction = 2 * limit / max(labels.count(), 1)
    return labels.filter(sample_key < fraction).orderBy(sample_key, "id").limit(limit)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop exact and near duplicates, which would make all their words look discriminative.

    An example is kept if no earlier example with the same label shares any of its fingerprints
    (its smallest shingle hashes).
    """

    @F.arrow_udf("array<long>")
    def fingerprints_udf(batch: pa.Array) -> pa.Array:
        min_hashes = []
        for _, texts in chunks(batch):
            doc_indices, shingle_hashes, _ = weighted_shingles(texts, width=5)
            hashes_by_doc = np.split(
                shingle_hashes.view(np.int64), np.cumsum(np.bincount(doc_indices))[:-1]
            )
            min_hashes += [
                hashes[:_NUM_FINGERPRINTS].tolist() for hashes in hashes_by_doc
            ]
        return pa.array(min_hashes, pa.list_(pa.int64()))

    first_occurrences = (
        examples.select("id", "toxic", fingerprints_udf("text").alias("prints"))
        .selectExpr(
            "id", "toxic", "size(prints) AS held", "explode(prints) AS fingerprint"
        )
        .groupBy("toxic", "fingerprint")
        .agg(F.min("id").alias("id"), F.min_by("held", "id").alias("held"))
    )
    canonical_ids = (
        first_occurrences.groupBy("id", "held").count().filter("count = held")
    )
    return examples.join(canonical_ids, "id", "left_semi")


def _find_discriminative_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return weights for the words and stems that are significantly more frequent in toxic texts.

    Each word is counted once per text. A term's lift is the ratio of its rate in toxic texts to its
    rate in clean texts. Its weight is proportional to the log of the lift, capped at 1.
    """

    @F.arrow_udf("array<string>")
    def unique_words_udf(texts: pa.Array) -> pa.Array:
        words = (list(set(normalize_words(text.as_py()))) for text in texts)
        return pa.array(words, pa.list_(pa.string()), size=len(texts))

    @F.arrow_udf("string")
    def strip_accents_udf(words: pa.Array) -> pa.Array:
        return pa.array(map(without_accents, words.to_pylist()), pa.string())

    # Hash each toxic text into a 64-bit mask to check whether a stem occurs in multiple texts.
    doc_bit = F.expr("if(toxic, shiftleft(1L, pmod(hash(id), 64)), 0L)")
    words = materialize(
        examples.select(
            "id", "toxic", F.explode(unique_words_udf("text")).alias("word")
        )
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
            F.bit_or(doc_bit).alias("texts"),
        )
    )
    toxic_total, clean_total, vocab_size = words.agg(
        F.sum("in_toxic"), F.sum("in_clean"), F.count("*")
    ).first()
    if not toxic_total or not clean_total:
        return {}
    templates = [
        "{0}",
        *(
            f"if(length(word) >= {n}, left({{0}}, {n}) || '*', NULL)"
            for n in _STEM_LENGTHS
        ),
    ]
    candidates_sql = ", ".join(
        template.format(column)
        for template in templates
        for column in ("word", "plain")
    )
    terms = (
        words.withColumn("plain", strip_accents_udf("word"))
        .withColumn(
            "term", F.explode(F.expr(f"array_distinct(array({candidates_sql}))"))
        )
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(
            F.sum("in_toxic").alias("in_toxic"),
            F.sum("in_clean").alias("in_clean"),
            F.bit_count(F.bit_or("texts")).alias("texts"),
        )
    )
    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    pooled_rate = (toxic_count + clean_count) / (toxic_total + clean_total)
    log_likelihood_ratio = sum(
        F.zeroifnull(count * F.log(count / (pooled_rate * total)))
        for count, total in ((toxic_count, toxic_total), (clean_count, clean_total))
    )
    lift = (toxic_count / toxic_total) / ((clean_count + 0.5) / clean_total)
    significant_terms = terms.filter(
        (F.col("texts") >= _MIN_TOXIC_DOCUMENTS)
        & (lift >= _MIN_LIFT)
        & (log_likelihood_ratio >= math.log(vocab_size))
    )
    top_terms = significant_terms.orderBy(log_likelihood_ratio.desc(), "term").limit(
        max_terms
    )
    return dict(
        top_terms.select("term", F.least(F.log(_FULL_LIFT, lift), F.lit(1.0))).collect()
    )


def _calibrate_lexicon(
    lexicon: Lexicon, density: np.ndarray, labels: np.ndarray
) -> Lexicon:
    """Fit the logistic coefficients by Newton's method.

    Weak L2 regularisation shrinks them towards the lexicon's current values.
    """
    design_matrix = np.column_stack([np.ones(len(density)), density])
    prior = coefficients = np.array([lexicon.intercept, lexicon.slope])
    l2_penalty = 0.1
    for _ in range(100):
        scores = sigmoid(design_matrix @ coefficients)
        gradient = design_matrix.T @ (scores - labels) + l2_penalty * (
            coefficients - prior
        )
        hessian = (
            design_matrix.T * scores * (1 - scores)
        ) @ design_matrix + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1, np.linalg.norm(step))
    return replace(
        lexicon, intercept=float(coefficients[0]), slope=float(coefficients[1])
    )
