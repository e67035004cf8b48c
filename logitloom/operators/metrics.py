"""Evaluation metrics for scored rows with ``label``, ``margin`` and ``probability`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logitloom.functions import logistic
from logitloom.operators.scoring import SCORE_DECIMALS
from logitloom.plans.checkpoints import checkpoint
from logitloom.settings import POSITIVE_INT

_BANDS_PER_LOG_UNIT = 64


def aggregate_outcomes(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-group counts and sums that are additive across batches. Use :func:`add_outcome_means` for means."""
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(_is_positive()).alias("positives"),
        F.count_if((F.col("margin") > 0) == _is_positive()).alias("correct"),
        F.sum("probability").alias("probability_sum"),
        F.sum(logistic.log_loss(F.col("label"), F.col("probability"))).alias(
            "loss_sum"
        ),
    )


def add_outcome_means(totals: DataFrame) -> DataFrame:
    """Add ``mean_probability`` and ``mean_loss`` to the output of :func:`aggregate_outcomes`."""
    row_count = F.col("row_count")
    means = {
        "mean_probability": F.col("probability_sum") / row_count,
        "mean_loss": F.col("loss_sum") / row_count,
    }
    return totals.withColumns(means)


def compute_calibration_bins(scored: DataFrame, bins: int) -> DataFrame:
    """Compute the predicted rate, observed positive rate and ``lift`` for equal-width probability bins."""
    POSITIVE_INT.check("bins", bins)
    bin_index = F.least(F.floor(bins * F.col("probability")), F.lit(bins - 1)).cast(
        "int"
    )
    bin_stats = scored.groupBy(bin_index.alias("bin")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(_is_positive()).alias("positives"),
        F.avg("probability").alias("mean_probability"),
    )
    global_window = Window.partitionBy()
    positive_rate = F.col("positives") / F.col("row_count")
    overall_rate = F.sum("positives").over(global_window) / F.sum("row_count").over(
        global_window
    )
    return bin_stats.withColumns(
        {
            "positive_rate": positive_rate,
            "lift": F.try_divide(positive_rate, overall_rate),
        }
    )


def confusion_by_cutoff(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix, ``precision``, ``recall`` and ``f1`` for each ``cutoff_percent`` from 1 to 99.

    Each row is counted once, at the highest cutoff where it is predicted positive. The confusion matrices
    are derived from cumulative sums over this 101-bin histogram.
    """
    probability = F.col("probability")
    # Multiplying by 100 can round across an integer boundary, so compare with the cutoff directly to pick the bin.
    nearest_cutoff = F.rint(probability * 100).cast("int")
    max_cutoff = F.when(probability >= nearest_cutoff / 100, nearest_cutoff).otherwise(
        nearest_cutoff - 1
    )
    class_counts = _count_by_class(scored, [max_cutoff.alias("cutoff_percent")])
    cutoffs = scored.sparkSession.range(0, 101, numPartitions=1).select(
        F.col("id").cast("int").alias("cutoff_percent")
    )
    histogram = cutoffs.join(class_counts, "cutoff_percent", "left").fillna(0)

    cutoff_window = Window.orderBy("cutoff_percent")
    at_or_above_cutoff = cutoff_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    below_cutoff = cutoff_window.rowsBetween(Window.unboundedPreceding, -1)
    confusion = histogram.select(
        "cutoff_percent",
        F.sum("positives").over(at_or_above_cutoff).alias("tp"),
        F.sum("negatives").over(at_or_above_cutoff).alias("fp"),
        F.sum("positives").over(below_cutoff).alias("fn"),
        F.sum("negatives").over(below_cutoff).alias("tn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return confusion.filter(F.col("cutoff_percent").between(1, 99)).withColumns(
        {
            "precision": F.try_divide(tp, tp + fp),
            "recall": F.try_divide(tp, tp + fn),
            "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def probability_cutoffs(
    scored: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return ``row_count`` and the probability ``cutoff`` per group and ``percentile``, within 0.01% rank error."""
    summaries = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx(
            "probability", [value / 100 for value in percentiles], accuracy=10_000
        ).alias("cutoffs"),
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "cutoffs")).alias(
        "percentile", "cutoff"
    )
    return summaries.select(*keys, "row_count", pairs).select(
        *keys, "percentile", "row_count", "cutoff"
    )


def auc_by_group(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per group. AUC is null if either class is empty.

    ROC AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting
    as half. Pairs are counted with cumulative sums rather than materialized. To avoid sorting a whole group in
    one task, the sums are computed within narrow score bands first, then across the band totals.
    """
    within_band_pairs = F.col("negatives") * (
        _sum_preceding("positives", _within_band_window(keys)) + F.col("positives") / 2
    )
    bands = _sum_class_counts(
        _count_by_score_band(scored, keys).withColumn("pairs", within_band_pairs),
        [*keys, "band"],
        "pairs",
    )
    cross_band_pairs = F.col("negatives") * _sum_preceding(
        "positives", _across_bands_window(keys)
    )
    totals = _sum_class_counts(
        bands.withColumn("pairs", F.col("pairs") + cross_band_pairs), keys, "pairs"
    )
    return totals.select(
        *keys, "positives", "negatives", _auc_from_pairs().alias("auc")
    )


def compute_ranking_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the metrics of :func:`auc_by_group` plus the exact ``average_precision``. Keys must not be null.

    Precision needs each score's overall rank, so the cumulative band totals are joined back to the scores.
    """
    counts = checkpoint(_count_by_score_band(scored, keys))
    band_keys = [*keys, "band"]
    offsets = _sum_class_counts(counts, band_keys).select(
        *band_keys,
        _sum_preceding("positives", _across_bands_window(keys)).alias(
            "positives_offset"
        ),
        _sum_preceding("negatives", _across_bands_window(keys)).alias(
            "negatives_offset"
        ),
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    positives_above = F.col("positives_offset") + _sum_preceding(
        "positives", _within_band_window(keys)
    )
    negatives_above = F.col("negatives_offset") + _sum_preceding(
        "negatives", _within_band_window(keys)
    )
    true_positives = positives_above + positives
    terms = counts.join(offsets, band_keys).withColumns(
        {
            "pairs": negatives * (positives_above + positives / 2),
            "precisions": positives
            * true_positives
            / (true_positives + negatives_above + negatives),
        }
    )
    return _sum_class_counts(terms, keys, "pairs", "precisions").select(
        *keys,
        "positives",
        "negatives",
        _auc_from_pairs().alias("auc"),
        F.try_divide("precisions", "positives").alias("average_precision"),
    )


def _is_positive() -> Column:
    return logistic.is_positive(F.col("label"))


def _count_by_class(scored: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count_if(_is_positive()).alias("positives"),
        F.count_if(~_is_positive()).alias("negatives"),
    )


def _sum_class_counts(
    counts: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives", *extra_cols))
    )


def _count_by_score_band(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each class per group and rounded ``score``, and assign a ``band`` that is non-decreasing in the score.

    The number of bands and the distinct scores per band are bounded regardless of data size. Bands are log-scaled,
    so fewer than 100,000 cover all doubles, and a band near a margin of 1 holds about 31,000 scores.
    """
    score = F.col("score")
    counts = _count_by_class(
        scored, [*keys, F.round("margin", SCORE_DECIMALS).alias("score")]
    )
    return counts.withColumn(
        "band", F.floor(F.signum(score) * F.log1p(F.abs(score)) * _BANDS_PER_LOG_UNIT)
    )


def _within_band_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "band").orderBy(F.desc("score"))


def _across_bands_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.desc("band"))


def _sum_preceding(count_col: str, window: WindowSpec) -> Column:
    """Sum ``count_col`` over the preceding rows. Returns a double because pair counts can overflow a long."""
    running_total = F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (running_total - F.col(count_col)).cast("double")


def _auc_from_pairs() -> Column:
    return F.try_divide("pairs", F.col("positives").cast("double") * F.col("negatives"))
