"""Sequential reference implementations, row by row in pandas, used to check
the distributed jobs on small inputs."""

from __future__ import annotations

import pandas as pd

REQUIRED = ["type_id", "volume", "price", "issued_date", "duration"]


def first_seen(snap: pd.DataFrame) -> pd.DataFrame:
    s = snap.sort_values(["cycle_id", "region_rank", "page_no", "item_pos"], kind="stable")
    return s.drop_duplicates(["cycle_id", "order_id"], keep="first")


def replay(cycles: pd.DataFrame, snap: pd.DataFrame, as_of=None):
    """Apply archived cycles one by one; return (validity, book, changes, sizes)."""
    fs = first_seen(snap)
    arc = cycles[cycles.stored_as == "rows"].sort_values(["frame_ts", "cycle_id"])
    if as_of is not None:
        arc = arc[arc.frame_ts <= as_of]
    book: dict[str, dict] = {}
    validity, changes, sizes = {}, [], []
    by_cycle = {k: g for k, g in fs.groupby("cycle_id")}
    for c in arc.itertuples():
        rows = by_cycle.get(c.cycle_id, fs.iloc[0:0])
        polled = set(int(r) for r in c.regions)
        reason = None
        if rows[REQUIRED].isna().any(axis=1).any():
            reason = "null_value"
        else:
            for oid in rows.order_id:
                held = book.get(oid)
                if held is not None and held["region_id"] not in polled:
                    reason = "key_clash"
                    break
        validity[c.cycle_id] = reason
        if reason is not None:
            continue
        before = dict(book)
        book = {k: v for k, v in book.items() if v["region_id"] not in polled}
        for r in rows.to_dict("records"):
            rec = {
                "type_id": r["type_id"], "region_id": r["region_id"], "station_id": r["station_id"],
                "id": r["order_id"], "volume_entered": r["volume_entered"], "volume": r["volume"],
                "min_volume": r["min_volume"], "buy": bool(r["buy"]) if pd.notna(r["buy"]) else False,
                "price": r["price"], "issued_date": r["issued_date"], "duration": r["duration"],
            }
            book[r["order_id"]] = rec
        for k in set(before) | set(book):
            b, a = before.get(k), book.get(k)
            if b is None:
                changes.append((c.cycle_id, k, "insert"))
            elif a is None:
                changes.append((c.cycle_id, k, "delete"))
            elif any(not _same(b[f], a[f]) for f in a):
                changes.append((c.cycle_id, k, "update"))
        regions = {}
        for v in book.values():
            regions[v["region_id"]] = regions.get(v["region_id"], 0) + 1
        for reg, n in regions.items():
            sizes.append((c.cycle_id, reg, n))
    return validity, pd.DataFrame(list(book.values())), changes, sizes


def _same(a, b) -> bool:
    if pd.isna(a) and pd.isna(b):
        return True
    if pd.isna(a) or pd.isna(b):
        return False
    return a == b
