"""Classify URLs with host and path rules, falling back to logistic regression when no rule matches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from millrace.llm.frames import ascii_lower, get_unused_column_name, text_or_empty
from millrace.session import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def with_host_and_path(pages_df: DataFrame) -> DataFrame:
    """Add the lower-cased ``host`` and the ``path`` of ``url``. Both are empty if it is null or has no ``://``."""
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages_df.withColumns({"host": ascii_lower(host), "path": path})


def apply_rules(pages_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule (null if none matches).

    Ties are broken by the order of ``rules``.
    """
    rule_matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return with_host_and_path(pages_df).withColumns(
        {"rule": longest_match[0], "verdict": longest_match[1]}
    )


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    buckets: int = 1 << 17,
    reg_param: float = 1e-4,
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the hashed character n-grams of host and path.

    Args:
        labelled_df: Rows with ``url`` and ``verdict``. Duplicates and verdicts other than allow or block are dropped.
        max_examples: Maximum number of training rows, sampled by URL hash.
        buckets: Size of the hashed feature space.
        reg_param: L2 regularisation strength.

    Returns:
        The fitted model, or None if there are no examples. A model trained on a single class always predicts it.
    """
    examples_df = (
        labelled_df.where(col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .distinct()
    )
    sample_df = materialize(
        examples_df.orderBy(xxhash64("url"), "url", "verdict").limit(max_examples)
    )
    if sample_df.isEmpty():
        return None
    features_df = _with_features(with_host_and_path(sample_df), "features", buckets)
    estimator = LogisticRegression(
        regParam=reg_param,
        standardization=False,
        maxIter=60,
        tol=1e-4,
        family="binomial",
    )
    return estimator.fit(
        features_df.withColumn("label", (col("verdict") == BLOCK).cast("double"))
    )


def classify_urls(
    pages_df: DataFrame, rules: Sequence[UrlRule], model: LogisticRegressionModel | None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability`` to every row.

    If no rule matches, the URL is blocked when its probability exceeds 0.5; without a model the probability is exactly
    0.5. No shuffle is needed. A null or malformed ``url`` is scored with an empty host and path, and long URLs are not
    truncated. Duplicate rows get the same verdict. Other columns are preserved unless they share a name with an output
    column.
    """
    rule_results_df = apply_rules(pages_df, rules)
    if model is None:
        scored_df = rule_results_df.withColumn("block_probability", lit(0.5))
    else:
        features_col = get_unused_column_name(rule_results_df, "features")
        probability_col = get_unused_column_name(rule_results_df, "chances")
        scorer = (
            model.copy().setFeaturesCol(features_col).setProbabilityCol(probability_col)
        )
        scored_df = (
            scorer.setRawPredictionCol("")
            .setPredictionCol("")
            .transform(_with_features(rule_results_df, features_col, model.numFeatures))
        )
        scored_df = scored_df.withColumn(
            "block_probability", vector_to_array(col(probability_col))[1]
        ).drop(features_col, probability_col)
    predicted_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return scored_df.withColumn("verdict", coalesce("verdict", predicted_verdict))


def _with_features(urls_df: DataFrame, output_col: str, buckets: int) -> DataFrame:
    ngrams_col = get_unused_column_name(urls_df, "grams")
    counts_col = get_unused_column_name(urls_df, "counts")
    all_ngrams = concat(
        *[
            _extract_char_ngrams(col_name, size)
            for col_name in ("host", "path")
            for size in NGRAM_SIZES
        ]
    )
    hasher = HashingTF(
        inputCol=ngrams_col, outputCol=counts_col, numFeatures=buckets, binary=True
    )
    hashed_df = hasher.transform(urls_df.withColumn(ngrams_col, all_ngrams))
    return (
        Normalizer(inputCol=counts_col, outputCol=output_col)
        .transform(hashed_df)
        .drop(ngrams_col, counts_col)
    )


def _extract_char_ngrams(col_name: str, size: int) -> Column:
    """Return a column's overlapping character n-grams, with boundary markers, each prefixed with the column name."""
    padded = concat(lit("^"), col(col_name), lit("$"))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))"), 1)
    return transform(ngrams, lambda ngram: concat(lit(f"{col_name}:"), ngram))
