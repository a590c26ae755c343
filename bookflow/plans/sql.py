"""Reference SQL for the jobs whose result plain SQL can state.

Each file beside this module computes one job's result over the tables
registered as views under their own names (DuckDB dialect). The tests run
them next to the Spark jobs and compare the rows.
"""

from __future__ import annotations

from importlib import resources

# Job name -> SQL file computing the same rows.
REFERENCE_FILES = {
    "dedup_first": "first_seen_orders.sql",
    "region_counts": "region_fetch_counts.sql",
    "load_audit": "cycle_load_audit.sql",
    "cycle_timing": "cycle_timing.sql",
    "late_manifests": "overtaken_manifests.sql",
    "duplicate_orders": "duplicate_deliveries.sql",
    "archive_quality_report": "archive_quality.sql",
    "unknown_references": "unknown_catalogue_ids.sql",
    "orphan_pages": "orphan_page_sets.sql",
}


def reference_sql() -> dict[str, str]:
    folder = resources.files("bookflow.plans")
    return {name: folder.joinpath(file).read_text() for name, file in REFERENCE_FILES.items()}
