"""Jobs with a plain-SQL statement of their result agree with DuckDB."""

import os

import duckdb
import pytest

from bookflow.plans import archive, landing
from bookflow.plans.sql import reference_sql

JOBS = {
    "dedup_first": archive.dedup_first,
    "region_counts": archive.region_counts,
    "load_audit": archive.load_audit,
    "cycle_timing": archive.cycle_timing,
    "late_manifests": archive.late_manifests,
    "duplicate_orders": archive.duplicate_orders,
    "archive_quality_report": archive.archive_quality_report,
    "unknown_references": archive.unknown_references,
    "orphan_pages": landing.orphan_pages,
}

TABLES = ["poll_cycles", "order_snapshots", "feed_pages", "item_types", "regions", "stations"]


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        return int(v) if v.is_integer() else float(f"{v:.9g}")
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def _normalise(df):
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            if getattr(df[c].dt, "tz", None) is not None:
                df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = df[c].astype("datetime64[us]").astype("int64")
    df = df.astype(object).where(df.notna(), None)
    return sorted((tuple(_value(v) for v in row) for row in df.itertuples(index=False)), key=repr)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, data_dir, name):
    base = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = con.execute(reference_sql()[name]).df()
    got = JOBS[name](spark, base).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert _normalise(got) == _normalise(expected)
