"""Fetch paged order feeds and land their pages with a manifest.

One scanner cycle fetches every listed region, each in a task of its own, by following the
``next`` links from the region's first page. Pages land as they arrive. The manifest follows
only if every chain came to its end; without one, later jobs don't load the cycle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from bookflow.sources.order_feed import PAGE, register
from bookflow.sources.tables import POLL_CYCLES


def capture_cycle(spark: SparkSession, endpoint: str, regions: list[int], out_dir: str, cycle_id: int, scanner_id: int = 1, cycle_no: int = 0) -> bool:
    """Fetch all regions once and land them under ``out_dir``; False if a feed failed.

    ``endpoint`` is the url of a region's first page, with ``{region_id}`` in its place. The
    folder then holds ``feed_pages.parquet`` and ``poll_cycles.parquet``, as the landing jobs
    read them. A cycle id can be captured only once.
    """
    started = datetime.now(timezone.utc)
    pages = f"{out_dir}/feed_pages.parquet/cycle_id={cycle_id}"
    register(spark)
    feed = spark.read.format("order_feed").options(endpoint=endpoint, regions=",".join(map(str, regions)))
    feed.load().write.parquet(pages)
    if not spark.read.schema(PAGE).parquet(pages).where("error is not null").isEmpty():
        return False
    loaded = datetime.now(timezone.utc)
    manifest = (cycle_id, scanner_id, cycle_no, started, int(loaded.timestamp()), list(regions), "pages", loaded)
    names = ["cycle_id", "scanner_id", "cycle_no", "started_at", "frame_ts", "regions", "stored_as", "written_at"]
    row = dict(zip(names, manifest, strict=True))
    spark.createDataFrame([tuple(row[f.name] for f in POLL_CYCLES)], POLL_CYCLES).write.mode("append").parquet(f"{out_dir}/poll_cycles.parquet")
    return True
