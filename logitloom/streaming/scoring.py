"""Score a stream of examples."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logitloom.functions.times import utc_day, truncate_to_utc_hour
from logitloom.operators.examples import filter_scorable
from logitloom.operators.scoring import score, prepare_weights
from logitloom.plans.checkpoints import checkpoint
from logitloom.plans.sizing import Sized, walk
from logitloom.sources.files import Folder
from logitloom.streaming.arrivals import Consumer, read_once

_SCORE_SCHEMA = "row_id bigint, arrived_at timestamp, probability double"

# Limits the number of range predicates on the stored scores. Ranges are merged if a batch spans more hours.
_MAX_ID_RANGES = 32


class ScoreLog(Consumer):
    """Appends each row's probability to a table exactly once, even with duplicate or late deliveries.

    A watermark cannot guarantee this, and keeping every ID in streaming state would make it unbounded, so batches
    are deduplicated against the output table. A redelivered row keeps its original ``arrived_at``, so only stored
    rows in the batch's arrival time ranges need to be checked. This also makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, output_dir: str, model: DataFrame | Sized):
        super().__init__(spark, output_dir)
        self._weights = prepare_weights(model)
        self._path = f"{output_dir}/scores"
        self._table = Folder(spark, self._path)
        self._table.create()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_scorable(stream_df).select("row_id", "arrived_at", "features")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with read_once(batch_df.distinct()) as distinct_df:
            existing_df = self.stored_near(distinct_df)
            new_df = (
                distinct_df
                if existing_df is None
                else checkpoint(distinct_df.join(existing_df, "row_id", "left_anti"))
            )
            scores_df = (
                score(new_df, self._weights)
                .drop("margin")
                .withColumn("arrival_day", utc_day(F.col("arrived_at")))
            )
            scores_df.write.partitionBy("arrival_day").mode("append").parquet(
                self._path
            )

    def result(self) -> DataFrame:
        return self._read(self._path)

    def stored_near(self, batch_df: DataFrame) -> DataFrame | None:
        """Return stored scores that may duplicate the batch's rows, or None if none of its day partitions exist.

        Arrival times are pushed down as range predicates, so the scan skips files outside those ranges.
        """
        arrived_at = F.col("arrived_at")
        arrival_micros = F.unix_micros("arrived_at")
        grouped_by_hour = batch_df.groupBy(
            utc_day(arrived_at).alias("day"), truncate_to_utc_hour(arrived_at)
        )
        time_ranges = list(
            walk(
                grouped_by_hour.agg(
                    F.min(arrival_micros).alias("first"),
                    F.max(arrival_micros).alias("last"),
                ),
                "first",
            )
        )
        existing_days = {
            day
            for day in {time_range.day for time_range in time_ranges}
            if self._table.has(f"arrival_day={day}")
        }
        if not existing_days:
            return None
        return _filter_by_id_ranges(
            self._read(*(f"{self._path}/arrival_day={day}" for day in existing_days)),
            time_ranges,
        )

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(_SCORE_SCHEMA).parquet(*paths).drop("arrival_day")


def _filter_by_id_ranges(scores_df: DataFrame, time_ranges: Sequence[Row]) -> DataFrame:
    predicates = (
        F.col("arrived_at").between(
            F.timestamp_micros(F.lit(chunk[0].first)),
            F.timestamp_micros(F.lit(chunk[-1].last)),
        )
        for chunk in batched(time_ranges, math.ceil(len(time_ranges) / _MAX_ID_RANGES))
    )
    return scores_df.filter(reduce(or_, predicates))
