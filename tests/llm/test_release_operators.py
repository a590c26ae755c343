"""Secret scans, fill-in-the-middle examples and the manifest, against plain Python versions."""

import random

import numpy as np
import plain
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from test_text_operators import DOCS, docs, empty, rows, same

from bookflow.llm import fill_middle, merkle, secret_scan


def test_cuts_count_characters():
    """Characters of one to four bytes, at every pair of places, in a sliced batch."""
    texts = ["skipped é", "", None, "a", "é", "añ€𝄞b", "𝄞" * 9, "x" * 17, "naïve café " * 5]
    for first in range(12):
        for second in range(0, 60, 7):
            batch = pa.array(texts)[1:]
            whole = np.full(len(batch), first), np.full(len(batch), second)
            for text, cut in zip(texts[1:], fill_middle.cut_texts(batch, *whole).to_pylist(), strict=True):
                text = text or ""
                a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
                assert cut == {"n": len(text), "prefix": text[:a], "middle": text[a:b], "suffix": text[b:]}


def test_fill_in_middle(spark, docs, rows, empty):
    marked = spark.createDataFrame([(900 + i, f"{i} <{m}> mark", None, None, 0, "", "") for i, m in enumerate("PSMX")], DOCS)
    made = fill_middle.fill_in_middle(docs.union(marked)).cache()
    texts = [r[:2] for r in rows] + [tuple(r) for r in marked.select("doc_id", "text").collect()]
    want = [(d, *plain.fill_middle("" if d is None else d, t)) for d, t in texts]
    same(made, want, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    assert {r.form for r in made.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    back = fill_middle.restore(F.col("output"), F.col("form"))
    assert made.where(back != F.coalesce("text", F.lit(""))).count() == 0
    assert fill_middle.fill_in_middle(empty).count() == 0


@pytest.mark.parametrize("n", [1, 2, 16, 17, 300])
def test_manifest(spark, n):
    """Sources of one row and of many, null sources, ids and texts, and equal rows."""
    rng = random.Random(n)
    rows = [(i, rng.choice(["a", "a", "a", "é", "Z", None]), rng.choice(["en", None]), i * 3, f"Text {i}") for i in range(n)]
    rows += [(n + 1, "alone", "en", None, None), (None, "a", "en", 1, "x")] + rows[:2] if n > 2 else []
    rows = [(*r, r[4] and (r[4].lower() if (r[0] or 0) % 2 else r[4])) for r in rows]
    kinds = "doc_id long, source string, lang string, n_chars long, text string, current_text string"
    columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    df = spark.createDataFrame(rows, kinds).withColumn("proof", F.lit("mine")).repartition(4)
    same(merkle.audit(df), plain.merkle_audit(rows), columns)
    assert merkle.audit(df.limit(0)).count() == 0


def test_manifest_of_many_sources(spark):
    """More sources than one parent holds."""
    rows = [(i, f"s{i % 40}", "en", 1, str(i), str(i)) for i in range(120)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, current_text string")
    found = merkle.audit(df)
    same(found, plain.merkle_audit(rows), found.columns)
    assert found.where("not verified").count() == 0


def with_secrets(n=400):
    """Texts with made-up credentials; none of them is real."""
    rng = random.Random(3)
    draw = lambda letters, k: "".join(rng.choice(letters) for _ in range(k))
    rows = []
    for i in range(n):
        words = [rng.choice("the of house river Stone walk green 1234 under table 10.0.0.1 light".split()) for _ in range(rng.randint(20, 90))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            value = rng.choice([f'token = "{draw("0123456789abcdef", 40)}"', f"API_KEY: {draw("abcXYZ019", 20)}", f"AKIA{draw("ABCDEF0123", 16)}", draw("0123456789abcdef", 36), "password=short", "token=api_key: abcdefgh123"])
            words.insert(rng.randrange(len(words)), value)
        rows.append((i, " ".join(words)))
    return rows


def test_rules_find_secrets(spark, docs, rows, empty):
    made = with_secrets()
    df = spark.createDataFrame(made, "doc_id long, text string")
    model = secret_scan.train(df)
    listed = F.transform(F.filter("secrets", lambda s: s["kind"] != "learned"), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    found = lambda texts: [(r.doc_id, r.spans) for r in secret_scan.scan(texts, model).select("doc_id", listed.alias("spans")).collect()]
    assert sorted(found(df)) == [(i, plain.rule_spans(text)) for i, text in made]
    key = lambda x: (x[0] is None, x)
    assert sorted(found(docs), key=key) == sorted([(r[0], plain.rule_spans(r[1])) for r in rows], key=key)
    assert found(empty) == []


def test_field_finds_what_no_rule_fits(spark):
    """Learned from texts with rule matches, it also tags a shorter value, and leaves plain text alone."""
    model = secret_scan.train(spark.createDataFrame(with_secrets(), "doc_id long, text string"))
    spans = lambda text: [text[a:b] for a, b in secret_scan.tagged_spans(model, [text])[0]]
    assert spans("the river of 0f3a9c81d27be450a6c1 under green") == ["0f3a9c81d27be450a6c1"]
    assert spans("the house 1234 under 10.0.0.1 green table light") == []
    none = secret_scan.train(spark.createDataFrame([(1, "no values here")], "doc_id long, text string").limit(0))
    assert secret_scan.tagged_spans(none, ["token x", ""]) == [[], []]


def test_decoding_between_anchors_equals_full_viterbi():
    rng = np.random.default_rng(1)
    for _ in range(50):
        model = secret_scan.Field({}, np.zeros((7, 1, 3)), rng.normal(0, 2, (3, 3)))
        emissions = rng.normal(0, 4, (60, 3))
        emissions[:, 0] += 4
        emissions[[0, -1]] = (1e6, 0, 0)
        assert model.decode(emissions).tolist() == model.best_path(emissions)
