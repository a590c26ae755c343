"""Paged order feeds as a Spark data source: ``spark.read.format("order_feed")``.

Options: ``endpoint`` is the url of a region's first page with ``{region_id}`` in its place,
``regions`` the region ids in poll order, joined by commas. Every region is a partition of its
own and follows its ``next`` links on an executor. A chain that broke off tells why in the
``error`` of its last page.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE = "region_id long, page_no int, url string, fetched_at timestamp, body string, error string"
PAGE_ARROW = pa.schema(
    {"region_id": pa.int64(), "page_no": pa.int32(), "url": pa.string(), "fetched_at": pa.timestamp("us", "UTC"), "body": pa.string(), "error": pa.string()}
)


def fetch(url: str, attempts: int = 3, timeout: float = 30.0) -> str:
    """The response text of a url; a failed request is tried again after a growing pause."""
    for attempt in range(1, attempts + 1):
        try:
            with urlopen(url, timeout=timeout) as response:
                return response.read().decode("utf-8", "replace")
        except OSError:
            if attempt == attempts:
                raise
            time.sleep(0.2 * 4 ** (attempt - 1))


def next_link(body: str) -> str | None:
    """The url that a page names as the next one; None for a last page and for one that isn't usable."""
    try:
        return json.loads(body)["next"]["href"]
    except (ValueError, KeyError, TypeError):
        return None


def follow_chain(url: str) -> Iterator[dict]:
    """The pages from ``url`` on. ``error`` says why a chain broke off."""
    seen = set()
    while url:
        seen.add(url)
        page = {"page_no": len(seen), "url": url, "body": "", "error": None}
        try:
            page["body"] = fetch(url)
        except (OSError, ValueError) as problem:
            page["error"] = str(problem)
        url = next_link(page["body"])
        if url in seen:
            page["error"], url = f"the next link leads back to {url}", None
        yield page | {"fetched_at": datetime.now(timezone.utc)}


class Region(InputPartition):
    def __init__(self, region_id: int, url: str) -> None:
        self.region_id, self.url = region_id, url


class OrderFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        missing = [name for name in ("endpoint", "regions") if name not in options]
        if missing:
            raise ValueError(f"order_feed needs the option {missing[0]}")
        self.endpoint, self.regions = options["endpoint"], options["regions"]

    def partitions(self) -> list[Region]:
        """One per region; a region that is listed twice is read once."""
        ids = dict.fromkeys(int(region) for region in filter(None, self.regions.split(",")))
        return [Region(region, self.endpoint.format(region_id=region)) for region in ids]

    def read(self, partition: Region | None) -> Iterator[pa.RecordBatch]:
        # Without any region, Spark still reads once, with no partition.
        for page in follow_chain(partition.url) if partition else ():
            yield pa.RecordBatch.from_pylist([page | {"region_id": partition.region_id}], PAGE_ARROW)


class OrderFeed(DataSource):
    @classmethod
    def name(cls) -> str:
        return "order_feed"

    def schema(self) -> str:
        return PAGE

    def reader(self, schema: object) -> OrderFeedReader:
        return OrderFeedReader(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to a session."""
    spark.dataSource.register(OrderFeed)
