"""Judge urls against a rule list held as a sorted array of digests.

Rules name a host and the start of a path. They are written once to a file, or to
several if there are very many: the sorted 64-bit xxhash digests of all rules, then
their full strings. Executors fetch the file and map it into memory, so workers of one machine share its pages.
Every url is split into the (host, path start) keys that a rule could hold; a
vectorised binary search looks all keys of a batch up at once, and the stored
string confirms each hit against hash collisions.
"""

from __future__ import annotations

import os
import string
import tempfile
from collections.abc import Iterable
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookflow.llm.text import lower_ascii

#: Rules in one file, which are sorted in memory together.
FILE_RULES = 10_000_000


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to a slash, query or fragment, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def write_rules(rules: Iterable[tuple[str, str, str]], path: str) -> dict[str, list[int]]:
    """Write (verdict, host, path) rules as a digest array; return the host depths and path lengths in use.

    Layout: rule count, sorted digests, string ends (64-bit each), then the strings.
    A rule given twice counts once; two verdicts for one host and path are an error.
    """
    verdicts: dict[str, str] = {}
    depths, lengths = set(), set()
    for verdict, host, start in rules:
        host = host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
        if verdicts.setdefault(key := host + start, verdict) != verdict:
            raise ValueError(f"two verdicts for {key}")
        depths.add(host.count(".") + 1)
        lengths.add(len(start))
    stored = sorted((xxhash.xxh64_intdigest(k.encode()), f"{v} {k}".encode()) for k, v in verdicts.items())
    with open(path, "wb") as out:
        np.array([len(stored)], np.uint64).tofile(out)
        np.array([d for d, _ in stored], np.uint64).tofile(out)
        np.cumsum([len(s) for _, s in stored], dtype=np.uint64).tofile(out)
        out.write(b"".join(s for _, s in stored))
    return {"depths": sorted(depths), "lengths": sorted(lengths)}


class DigestArray:
    """A memory-mapped rule file."""

    def __init__(self, path: str) -> None:
        n = int(np.fromfile(path, np.uint64, 1)[0])
        whole = np.memmap(path, np.uint8, "r")
        self.digests = whole[8 : 8 + 8 * n].view(np.uint64)
        self.ends = whole[8 + 8 * n : 8 + 16 * n].view(np.uint64)
        self.strings = whole[8 + 16 * n :]

    def find(self, keys: list[str]) -> list[tuple[str, str] | None]:
        """The verdict and rule of each key, or None."""
        digests = np.fromiter((xxhash.xxh64_intdigest(k.encode("utf-8", "surrogatepass")) for k in keys), np.uint64, len(keys))
        starts = np.searchsorted(self.digests, digests)
        found: list[tuple[str, str] | None] = [None] * len(keys)
        inside = starts < len(self.digests)
        for i in np.flatnonzero(inside)[self.digests[starts[inside]] == digests[inside]].tolist():
            at = int(starts[i])
            while at < len(self.digests) and self.digests[at] == digests[i]:
                verdict, _, rule = bytes(self.strings[int(self.ends[at - 1]) if at else 0 : int(self.ends[at])]).decode().partition(" ")
                if rule == keys[i]:
                    found[i] = (verdict, rule)
                    break
                at += 1
        return found


@lru_cache(maxsize=64)
def mapped(path: str) -> DigestArray:
    return DigestArray(path)


def rule_keys(host: str, path: str, depths: list[int], lengths: list[int]) -> list[str]:
    """The rules that could fit a url, longest host first; only depths and lengths that rules have."""
    labels = host.rsplit(".", max(depths, default=0))
    ends = [".".join(labels[-d:]) for d in depths if d < len(labels)] + ([host] if host.count(".") + 1 in depths else [])
    return [end + path[:n] for end in set(ends) for n in lengths if n <= len(path)]


def judge_urls(df: DataFrame, rules: Iterable[tuple[str, str, str]], url: str = "url", default: str = "allow", file_rules: int = FILE_RULES) -> DataFrame:
    """Add host, path, rule and verdict to every row.

    A rule fits its host and all subdomains if the path starts with the rule's; the
    longest fitting rule decides. Urls that no rule fits get ``default``. A null url
    or one without ``://`` has an empty host and path and gets ``default``. Empty
    tables stay empty; repeated rows are judged alike.
    """
    spark: SparkSession = df.sparkSession
    folder = tempfile.mkdtemp(prefix="url-rules-")
    names: list[str] = []
    depths: set[int] = set()
    lengths: set[int] = set()
    for some in batched(rules, file_rules):
        names.append(f"url-rules-{os.urandom(6).hex()}")
        used = write_rules(some, os.path.join(folder, names[-1]))
        depths.update(used["depths"])
        lengths.update(used["lengths"])
        spark.sparkContext.addFile(os.path.join(folder, names[-1]))

    @F.arrow_udf("rule string, verdict string")
    def look_up(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        keys: list[str] = []
        ends = []
        for host, path in zip(hosts.to_pylist(), paths.to_pylist(), strict=True):
            keys += rule_keys(host, path, sorted(depths), sorted(lengths))
            ends.append(len(keys))
        hits: list[tuple[str, str] | None] = [None] * len(keys)
        for name in names:
            for i, hit in enumerate(mapped(SparkFiles.get(name)).find(keys)):
                if hit and hits[i] and hit != hits[i]:
                    raise ValueError(f"two verdicts for {keys[i]}")
                hits[i] = hits[i] or hit
        best = [max((h for h in hits[a:b] if h), key=lambda h: len(h[1]), default=(default, None)) for a, b in zip([0, *ends], ends, strict=False)]
        return pa.StructArray.from_arrays([pa.array([r for _, r in best], pa.string()), pa.array([v for v, _ in best], pa.string())], names=["rule", "verdict"])

    parsed = df.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    judged = parsed.withColumn("judged_", look_up("host", "path"))
    return judged.withColumns({"rule": F.col("judged_.rule"), "verdict": F.col("judged_.verdict")}).drop("judged_")
