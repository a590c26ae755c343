"""Sums per cycle and market, stored once and read by every report that needs them.

Volumes, counts, means and deviations all follow from a few sums of volume and price. They add up:
the sums of an item type are those of its markets. A cycle's sums never change, so each cycle is
read from the archive once, and reports only read a row for each market.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookflow.operators import stats
from bookflow.operators.dedup import by_order_id, first_seen
from bookflow.sinks.stored_book import read_or_empty
from bookflow.sinks.tables import spread


class MarketMoments:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def _schema(self) -> str:
        columns = "cycle_id long, frame_ts long, type_id int, region_id long, station_id long, volume int, price double, buy boolean"
        fields = stats.market_moments(self.spark.createDataFrame([], columns)).schema.fields
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)

    def rows(self) -> DataFrame:
        """Moments of all stored cycles, whether they may be loaded or not."""
        return read_or_empty(self.spark, f"{self.path}/moments", self._schema)

    def add(self, cycles: DataFrame, snapshots: DataFrame) -> None:
        """Store the sums of archived cycles that aren't stored yet.

        A cycle without rows is looked for again each time. A repeated run after a failure
        rewrites the cycles that it had begun.
        """
        known = self.rows().select("cycle_id").distinct()
        missing = cycles.where("stored_as = 'rows'").select("cycle_id", "frame_ts").join(known, "cycle_id", "left_anti")
        wanted = snapshots.join(missing.select("cycle_id"), "cycle_id", "left_semi")
        sums = stats.market_moments(first_seen(by_order_id(wanted)).join(missing, "cycle_id"))
        writer = spread(sums, "cycle_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("cycle_id").parquet(f"{self.path}/moments")

    def _of(self, cycles: DataFrame) -> DataFrame:
        return self.rows().join(cycles.select("cycle_id"), "cycle_id", "left_semi")

    def history(self, valid: DataFrame) -> DataFrame:
        """The history frames of valid cycles."""
        return stats.history_frame(self._of(valid))

    def totals(self, valid: DataFrame) -> DataFrame:
        """Both sides pooled, for each market of valid cycles."""
        return stats.totals_of(self._of(valid))

    def by_type(self, valid: DataFrame) -> DataFrame:
        """Statistics of each item type in valid cycles."""
        return stats.type_frame_of(self._of(valid))
