"""Streaming monitors for a deployed model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logitloom.functions.times import truncate_to_utc_hour
from logitloom.operators.examples import occurrences, filter_scorable, usable
from logitloom.operators.metrics import add_outcome_means, aggregate_outcomes
from logitloom.operators.scoring import score, prepare_weights
from logitloom.plans.sizing import Sized, create_report_df
from logitloom.sources.layers import LayeredTable
from logitloom.sources.versions import VersionedTable
from logitloom.streaming.arrivals import Consumer

_HOURLY_LOSS_SCHEMA = "hour_start timestamp, row_count bigint, positives bigint, mean_probability double, mean_loss double"
_UNKNOWN_FEATURES_SCHEMA = (
    "feature string, row_count bigint, first_arrival timestamp, last_arrival timestamp"
)


class HourlyLossMonitor(Consumer):
    """Tracks model loss and predicted versus actual clicks per event-time hour. Late data is never dropped.

    The table stores running sums alongside the means so that batches can be merged incrementally. Each version
    records its batch ID, so a replayed batch is not counted twice.
    """

    def __init__(self, spark: SparkSession, output_dir: str, model: DataFrame | Sized):
        super().__init__(spark, output_dir)
        self._weights = prepare_weights(model)
        self._hours = VersionedTable(spark, f"{output_dir}/hours")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = usable(stream_df).filter(F.col("event_time").isNotNull())
        return valid_df.select(
            truncate_to_utc_hour(F.col("event_time")).alias("hour_start"),
            "label",
            "features",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_version = self._hours.latest()
        if latest_version is not None and latest_version.notes["batch_id"] >= batch_id:
            return
        totals_df = aggregate_outcomes(score(batch_df, self._weights), ["hour_start"])
        if latest_version is not None:
            sum_exprs = [
                F.sum(name).alias(name)
                for name in totals_df.columns
                if name != "hour_start"
            ]
            totals_df = (
                totals_df.union(latest_version.read().select(*totals_df.columns))
                .groupBy("hour_start")
                .agg(*sum_exprs)
            )
        self._hours.publish(add_outcome_means(totals_df), {"batch_id": batch_id})

    def result(self) -> DataFrame:
        empty_df = create_report_df(self.spark, [], _HOURLY_LOSS_SCHEMA)
        return (
            self._hours.read().select(*empty_df.columns)
            if self._hours.latest()
            else empty_df
        )


class UnknownFeatureMonitor(Consumer):
    """Reports features that are missing from the model and have occurred in at least ``min_rows`` rows.

    Each batch is aggregated by feature before the join with the model to avoid skew from hot keys. Only counts of
    unknown features are stored, along with the batch ID. Counts still below ``min_rows`` are retained too.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, model: DataFrame, min_rows: int
    ):
        super().__init__(spark, output_dir)
        self._known = model.select("feature")
        self._min_rows = min_rows
        self.counts = LayeredTable(
            spark, f"{output_dir}/features", _merge_feature_counts
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        initial_stats = {
            "row_count": F.lit(1),
            "first_arrival": F.col("arrived_at"),
            "last_arrival": F.col("arrived_at"),
        }
        return occurrences(
            filter_scorable(stream_df).select("arrived_at", "features")
        ).withColumns(initial_stats)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata = self.counts.notes()
        if metadata is None or batch_id > metadata["batch_id"]:
            self.counts.add(
                self._unknown(_merge_feature_counts(batch_df)), {"batch_id": batch_id}
            )

    def result(self) -> DataFrame:
        counts = (
            self.counts.read()
            if self.counts.notes()
            else create_report_df(self.spark, [], _UNKNOWN_FEATURES_SCHEMA)
        )
        return self._unknown(counts.filter(F.col("row_count") >= self._min_rows))

    def _unknown(self, counts: DataFrame) -> DataFrame:
        return counts.join(self._known, "feature", "left_anti")


def _merge_feature_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feature").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )
