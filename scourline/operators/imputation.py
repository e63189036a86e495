"""Naive Bayes imputation of missing labels."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    exp,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    struct,
)

from scourline.operators.joins import join_parent
from scourline.sources.scratch import stage

# Sum scores as decimals: floating-point sums are order-dependent and could break ties nondeterministically.
_SCORE_TYPE = "decimal(18,9)"


def predict_labels(
    training_df: DataFrame,
    df: DataFrame,
    features_col: str,
    label_col: str,
    into: str,
    smoothing: float = 2.0,
) -> DataFrame:
    """Add the most likely label to ``df`` using naive Bayes. The label is null only if ``training_df`` is empty.

    ``features_col`` is an array of strings in both DataFrames. Counts are smoothed towards the label priors,
    so a feature never seen with a label adds nothing to its score. The model is therefore just the table of
    observed feature-label pairs, which is joined and never collected or assumed to be small.

    Each feature is weighted by the probability that it is associated with the label, estimated from its own
    counts. Otherwise noise from many uninformative features would outweigh a single informative one.
    """
    # Append a null sentinel feature to every row; its counts are the per-label totals.
    features_with_sentinel = array_append(
        array_distinct(features_col), lit(None).cast("string")
    )
    counts = stage(
        training_df.select(
            col(label_col).alias("label"),
            explode(features_with_sentinel).alias("feature"),
        )
        .groupBy("feature", "label")
        .count()
    )
    totals = counts.filter(isnull("feature"))
    priors = totals.select(
        "label", (col("count") / totals.agg(F.sum("count")).scalar()).alias("share")
    )
    pairs = join_parent(counts.filter(isnotnull("feature")), priors, "label", "inner")
    count = col("count")
    pseudocount = col("share") * smoothing
    # Log Bayes factor of a feature-specific label distribution versus the overall label distribution.
    per_label = (
        _log_gamma(pseudocount + count) - _log_gamma(pseudocount) - count * log("share")
    )
    log_odds = (
        F.sum(per_label.cast("decimal(28,9)"))
        + math.lgamma(smoothing)
        - _log_gamma(F.sum(count) + smoothing)
    )
    relevance = pairs.groupBy("feature").agg(
        (1 / (1 + exp(-log_odds))).alias("relevance")
    )
    weights = stage(
        pairs.join(relevance, "feature").select(
            "feature",
            "label",
            log("share").cast(_SCORE_TYPE).alias("prior"),
            (col("relevance") * log1p(count / pseudocount))
            .cast(_SCORE_TYPE)
            .alias("evidence"),
        )
    )

    exploded_features = (
        df.select(features_col)
        .distinct()
        .withColumn("feature", explode(array_distinct(features_col)))
    )
    predictions = (
        join_parent(exploded_features, weights, "feature", "inner")
        .groupBy(features_col, "label")
        .agg((F.max("prior") + F.sum("evidence")).alias("score"))
        .groupBy(features_col)
        .agg(F.min(struct(-col("score"), "label"))["label"].alias(into))
    )
    majority_label = totals.agg(F.min(struct(-col("count"), "label"))["label"]).scalar()
    return join_parent(df, stage(predictions), features_col).select(
        *df.columns, coalesce(into, majority_label).alias(into)
    )


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at ``value + 3`` for four-decimal accuracy."""
    shifted = value + 3
    series = (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + 1 / (12 * shifted)
    )
    return series - log(value * (value + 1) * (value + 2))
