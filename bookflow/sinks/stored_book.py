"""An order book on disk that cycles replace region by region.

``rows`` holds order rows partitioned by version and region and is only ever appended to.
``commits`` names the version of each region that a commit put in place, and the commit it builds
on. A region is replaced by appending its new rows under a fresh version and then committing that
version, also when there are no rows. So stored data of other regions stays untouched, readers
never see half a replacement, and what a lost writer left behind stays invisible.

Earlier states stay readable for a while. A writer can go back to one, apply cycles that came late
as a draft, and publish the result in one step. A writer removes the versions that it wrote itself
once the last ``kept`` commits no longer show them. Reading opens the folders of the current
versions only, however many there were before.
"""

from __future__ import annotations

import uuid
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bookflow.session import local_table
from bookflow.sinks.tables import spread
from bookflow.sources.tables import BOOK, conform

# Each commit has a row without a region, which moves the position on.
COMMITS = "number long, base long, draft boolean, version string, region_id long, frame_ts long, cycle_id long"


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str, base: str | None = None) -> DataFrame:
    """The Parquet table at ``path``, empty as long as nothing was written there."""
    reader = spark.read.schema(schema)
    try:
        return (reader.option("basePath", base) if base else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return local_table(spark, [], schema)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder in any file system that Spark can write to."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class StoredBook:
    def __init__(self, spark: SparkSession, path: str, kept: int = 24):
        self.spark = spark
        self.path = path
        self.kept = kept
        self._draft_head: int | None = None
        # Region -> numbers of the commits for which this writer wrote rows, with their versions.
        self._own: dict[int, dict[int, str]] = {}

    def _commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/commits", COMMITS)

    def _lineage(self) -> list[Row]:
        """The commits that led to the current state, the last one first."""
        marks = {r.number: r for r in self._commits().where("region_id is null").collect()}
        at = self._draft_head
        if at is None:
            at = max((n for n, r in marks.items() if not r.draft), default=0)
        found = []
        while at:
            found.append(marks[at])
            at = marks[at].base
        return found

    def position(self) -> tuple[int, int] | None:
        """``(frame_ts, cycle_id)`` of the last cycle applied, None for a new book."""
        last = next(iter(self._lineage()), None)
        return last and (last.frame_ts, last.cycle_id)

    def rows(self) -> DataFrame:
        """The current book, one row per order id."""
        numbers = self.spark.createDataFrame([(r.number,) for r in self._lineage()], "number long")
        commits = self._commits().where("region_id is not null").join(numbers, "number", "left_semi")
        newest = commits.groupBy("region_id").agg(F.max_by("version", "number").alias("version")).collect()
        current = self.spark.createDataFrame(newest, "region_id long, version string")
        versions = ",".join(sorted({r.version for r in newest}))
        layout = StructType([*BOOK.fields, StructField("version", StringType())])
        base = f"{self.path}/rows"
        stored = read_or_empty(self.spark, f"{base}/version={{{versions}}}", layout, base)
        return conform(stored.join(current, ["region_id", "version"], "left_semi"), BOOK)

    def replace(self, book: DataFrame, regions: DataFrame, position: tuple[int, int], anew: bool = False) -> int:
        """Put the rows of ``book`` in place of all that the book holds for ``regions``; return the commit's number.

        ``anew`` starts from an empty book; earlier states then don't count as its past.
        """
        lineage = [] if anew else self._lineage()
        version = uuid.uuid4().hex
        rows = conform(book, BOOK).withColumn("version", F.lit(version))
        spread(rows, "region_id").write.mode("append").partitionBy("version", "region_id").parquet(f"{self.path}/rows")
        number = self._commit(lineage, version, [r.region_id for r in regions.select("region_id").distinct().collect()], position)
        self._expire(number, {number, *(r.number for r in lineage)})
        return number

    def _commit(self, lineage: list[Row], version: str, regions: list[int], position: tuple[int, int]) -> int:
        number = (self._commits().agg(F.max("number")).first()[0] or 0) + 1
        base = lineage[0].number if lineage else 0
        draft = self._draft_head is not None
        rows = [(number, base, draft, version, region, *position) for region in [None, *regions]]
        # One file, so that a commit shows up whole. It holds one row per region.
        self.spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        for region in regions:
            self._own.setdefault(region, {})[number] = version
        if draft:
            self._draft_head = number
        return number

    def _expire(self, last: int, lineage: set[int]) -> None:
        """Remove rows of this writer that none of the last ``kept`` commits shows."""
        horizon = last - self.kept
        for region, versions in self._own.items():
            shown = sorted(lineage.intersection(versions))
            replaced = {old for old, new in pairwise(shown) if new <= horizon}
            dropped = {number for number in versions if number not in lineage and number <= horizon}
            for number in replaced | dropped:
                remove_folder(self.spark, f"{self.path}/rows/version={versions.pop(number)}/region_id={region}")

    def draft_before(self, position: tuple[int, int]) -> StoredBook | None:
        """The last state from before a cycle, to apply cycles to; None if it isn't kept any more.

        All cycles after its ``position`` must be applied again. Nobody else sees the changes
        before ``publish``.
        """
        lineage = self._lineage()
        head = lineage[0].number if lineage else 0
        start = next((r.number for r in lineage if (r.frame_ts, r.cycle_id) < position), 0)
        if start and start < head - self.kept:
            return None
        draft = StoredBook(self.spark, self.path, self.kept)
        draft._draft_head, draft._own = start, self._own
        return draft

    def publish(self) -> None:
        """Make a draft the current book."""
        lineage = self._lineage()
        self._draft_head = None
        if lineage:
            self._commit(lineage, uuid.uuid4().hex, [], (lineage[0].frame_ts, lineage[0].cycle_id))
