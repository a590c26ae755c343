"""Operators against plain Python versions, on made-up rows with odd ones among them."""

import random
import re
from html import unescape

import numpy as np
import plain
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bookflow.llm import components, decontaminate, html_text, language_id, lm_scoring, mixing, quality_classifier, quality_rules, simhash, token_rollup, url_filter

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, n_words string"
WORDS = {"en": "the of house river Stone walk green under table light".split(), "fr": "été dans maison où rivière forêt élève garçon être là".split()}


def made_up(n=160):
    """Documents with copies, near copies, nulls, blanks, repeats, symbols and one very long text."""
    rng = random.Random(7)
    rows = []
    for i in range(n):
        lang = "fr" if i % 3 == 0 else "en"
        text = " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "ed", "."]) for _ in range(rng.randint(1, 160)))
        rows.append((i, text + rng.choice(["", "\n", "\n" + text[:30]]), lang, f"s{i % 4}"))
    rows += [(n, rows[5][1], "en", "s0"), (n + 1, rows[5][1].upper(), None, "s1"), rows[7], rows[7], (n + 2, None, "en", None), (n + 3, "", None, None), (n + 4, " \t\n", "en", "s1"), (None, rows[9][1], "fr", "s2")]
    rows += [(n + 5, " ".join(rng.choice(WORDS["en"]) for _ in range(30_000)), "en", "s3"), (n + 6, "a## b&& | <c>\x1c\xa0d " * 30, "en", "s2"), (n + 7, "1 2 3", "en", "s2")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Extra columns carry names that the operators also give to results."""
    return spark.createDataFrame([(*r, 0, "mine", "mine") for r in rows], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def same(df, want, columns):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted((tuple(r) for r in df.select(*columns).collect()), key=key) == sorted(want, key=key)


def test_quality_measures(docs, rows, empty):
    same(quality_rules.measure(docs), [(r[0], *plain.quality_measures(r[1])) for r in rows], ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
    assert quality_rules.measure(empty).count() == 0
    judged = lambda df: quality_rules.judge(df, quality_rules.upper_bounds(quality_rules.quartile_sketches(df)))
    assert judged(quality_rules.measure(docs)).count() == len(rows)
    assert judged(quality_rules.measure(empty)).count() == 0


def test_bounds_adapt_to_the_source(spark):
    """One source writes long words, the other short ones; only the odd ones out go."""
    def text(i, length):
        rng = random.Random(i)
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(length)) for _ in range(60))

    rows = [(i, text(i, 4), "en", "short") for i in range(250)] + [(1000 + i, text(i, 12), "en", "long") for i in range(250)]
    df = spark.createDataFrame([*rows, (5000, text(1, 12), "en", "short")], "doc_id long, text string, lang string, source string")
    measured = quality_rules.measure(df)
    judged = quality_rules.judge(measured, quality_rules.upper_bounds(quality_rules.quartile_sketches(measured)))
    assert [r.doc_id for r in judged.where("not kept").collect()] == [5000]


def test_leaks(spark, docs, rows, empty):
    items = [(1, " ".join(rows[5][1].split()[:14])), (2, "1 2"), (3, None), (4, "..."), (5, "nothing like this"), (2, "1 2"), (6, rows[7][1])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(docs, bench)
    same(found, [(r[0], *plain.leaks(r[1], items)) for r in rows], ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])
    assert decontaminate.find_leaks(empty, bench).count() == 0
    assert sorted(decontaminate.find_leaks(docs, bench, part_bytes=400).collect(), key=repr) == sorted(found.collect(), key=repr)
    assert decontaminate.find_leaks(docs, bench.limit(0)).where("contaminated").count() == 0


def test_longest_match_has_its_place():
    bench = decontaminate.Benchmark.build([("x", b"a b c d e f g h i j k l m")])
    (n, hit, items, matches), = decontaminate.search(bench, [b"z A b, c d e f g h i j k l q"])
    assert (n, hit, items, matches) == (14, 12, ["x"], [("x", 1, 12)])


def test_simhash_groups(docs, rows, empty):
    found = simhash.near_duplicates(docs).select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fp"), "component_id")
    same(found, plain.simhash_components([r[:2] for r in rows]), ["doc_id", "fp", "component_id"])
    assert simhash.near_duplicates(empty).count() == 0
    kept = simhash.keep_one(docs, simhash.near_duplicates(docs))
    assert kept.columns == docs.columns and kept.count() == found.select("component_id").distinct().count()


def test_unrelated_texts_stay_whatever_their_ids(spark):
    """Null ids and one id with two texts don't make documents copies of each other."""
    texts = ["a stone by the river", "green tables in a quiet house", "light falls on the water", "nobody walks here at night"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one(docs, simhash.near_duplicates(docs)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, texts[0]), (0, texts[1]), (7, texts[2]), (7, texts[3])])


def test_crowded_blocks_lose_no_link(spark):
    """Hundreds of fingerprints a few bits apart, compared with all pairs."""
    rng = random.Random(3)
    prints = sorted({rng.getrandbits(63) for _ in range(40)} | {(1 << 40) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(8)) for _ in range(300)})
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 2 and root(a) != root(b):
                group[max(root(a), root(b))] = min(root(a), root(b))
    assert {p: got.get(p, p) for p in prints} == {p: root(p) for p in prints}


def test_word_scores(docs, rows, empty):
    got = lm_scoring.score_texts(docs.withColumn("train", F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True)))).collect()
    want = plain.word_scores([(r[0], r[1], r[0] is None or r[0] % 4 != 1) for r in rows])
    key = lambda r: (r[0] is None, r[0] or 0, r[-1])
    for a, b in zip(sorted([(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got], key=key), sorted(want, key=key), strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4], abs=1e-6)
    scores = plain.interpolated_scores([(r[1], r[0] is None or r[0] % 4 != 1) for r in rows])
    assert sorted(r.score for r in got) == pytest.approx(sorted(scores), rel=1e-6)
    assert lm_scoring.score_texts(empty.withColumn("train", F.lit(True))).count() == 0


def test_rare_contexts_keep_their_own_counts(docs, monkeypatch):
    """Which words count as frequent decides where they are counted, not how texts are scored."""
    def scores():
        found = lm_scoring.score_texts(docs.withColumn("train", F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True)))).collect()
        return sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score, r.score) for r in found)

    want = scores()
    monkeypatch.setattr(lm_scoring, "FREQUENT", 50)
    monkeypatch.setattr(lm_scoring, "CHUNK", 9_000)
    for a, b in zip(scores(), want, strict=True):
        assert a == pytest.approx(b, abs=1e-6)


def test_texts_are_split_and_hashed_together():
    """Equal words get equal hashes wherever they stand; words alike in their first or last letters don't."""
    long = "x" * 64
    texts = ["One two\tONE\n", None, "", f"{long} {long}x {long}y two", " \x0b\x1c\xa0é É a\x00 a aa", "abcdefgh abcdefghi abcdefgh1 bcdefghi", "one"]
    words = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    hashes, sizes = lm_scoring.token_hashes(pa.array(texts))
    assert sizes.tolist() == [len(w) for w in words]
    flat = [w for own in words for w in own]
    assert len(set(zip(flat, hashes.tolist(), strict=True))) == len(set(flat)) == len(set(hashes.tolist()))
    assert hashes.min() >= 0 and not len(lm_scoring.token_hashes(pa.array([], pa.string()))[0])


def test_numbers_travel_compressed():
    numbers = np.repeat(np.arange(500, dtype=np.uint64) * 3, 40)
    data = lm_scoring.to_bytes(numbers)
    assert len(data) < len(numbers) / 4 and lm_scoring.plain_size(data) == 8 * len(numbers)
    assert (lm_scoring.from_bytes(data, np.uint64) == numbers).all()
    assert not len(lm_scoring.from_bytes(lm_scoring.to_bytes(numbers[:0]), np.uint64))


def test_familiar_order_scores_higher(spark):
    rng = random.Random(5)
    phrases = [[f"w{rng.randrange(400)}" for _ in range(12)] for _ in range(30)]
    rows = [(i, " ".join(w for _ in range(6) for w in rng.choice(phrases)), True) for i in range(300)]
    known = [w for p in phrases[:5] for w in p]
    rows += [(1000, " ".join(known), False), (1001, " ".join(rng.sample(known, len(known))), False)]
    got = {r.doc_id: r for r in lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).where("doc_id >= 1000").collect()}
    assert got[1000].score > got[1001].score + 20 and got[1000].score > got[1000].base_score


def test_languages(docs, empty):
    model = language_id.train(docs.where("doc_id % 2 = 0"))
    found = language_id.identify(docs, model)
    assert found.where("length(text) > 60 and lang <> lang_pred and text rlike '[a-z]'").count() == 0
    assert {r.lang_pred for r in found.where("text is null or trim(text) = '' or text = '1 2 3'").collect()} == {"und"}
    assert found.where("score < 0 or score > 1 or score is null").count() == 0
    assert language_id.identify(empty, model).count() == 0
    assert language_id.identify(docs, language_id.train(empty)).where("lang_pred <> 'und'").count() == 0


def test_every_language_is_learned_from_different_texts(spark):
    """600 made-up languages with a letter each, and one with many copies of few texts."""
    rows = [(chr(0x4E00 + i) * 20, f"l{i:03}") for i in range(600)] + [(f"text {i % 4} " * 5, "copied") for i in range(400)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train(docs, max_docs=20)
    assert len(model.languages) == 601
    assert language_id.identify(docs, model).where("lang = lang_pred").count() > 980


def test_quality_scores(docs, empty):
    rows = quality_classifier.add_statistics(docs)
    labelled = rows.withColumn("quality", F.when(F.col("text").rlike("##|30000"), 0).otherwise((F.col("doc_id") % 9 != 0).cast("int")))
    model = quality_classifier.fit(labelled)
    assert quality_classifier.add_score(rows, model).where("score between 0 and 1").count() == docs.count()
    neutral = quality_classifier.fit(quality_classifier.add_statistics(empty).withColumn("quality", F.lit(1)))
    assert quality_classifier.add_score(rows, neutral).where("score <> 0.5").count() == 0


def test_mix_meets_its_targets(spark, empty):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 40), "a" if i % 3 else rng.choice(["b", "c", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(df).cache()
    assert got.count() == 3000 and got.where("copies > 3 or taken <> size * copies").count() == 0
    by_source = got.groupBy("source").agg(F.first("target").alias("t"), F.sum("taken").alias("n"), F.first("source_size").alias("s")).collect()
    assert all(abs(r.t - r.n) <= 80 and r.t <= 3 * r.s + 1e-6 for r in by_source)
    assert sum(r.t for r in by_source) == pytest.approx(sum(r.s for r in by_source))
    again = mixing.mix_sources(df.repartition(7)).select("doc_id", "taken")
    assert again.exceptAll(got.select("doc_id", "taken")).count() == 0
    assert mixing.mix_sources(empty).count() == 0


def test_sources_with_few_long_documents_meet_their_targets(spark, data_dir):
    for scale in ("sf0.001", "sf0.01"):
        mixed = mixing.mix_sources(spark.read.parquet(f"{data_dir}/{scale}/documents.parquet")).cache()
        sums = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
        assert {r.source: r.taken / r.target for r in sums} == {r.source: pytest.approx(1, abs=0.05) for r in sums}
        assert mixed.where("copies > 3").count() == 0


def test_mix_of_repeated_and_very_long_texts(spark):
    """Equal rows stand at one place; one text holds most of its source; extra columns clash with results."""
    rows = [(1, "a b c", "x")] * 5 + [(i, "w " * i, "y") for i in range(2, 60)] + [(99, "v " * 40_000, "y"), (None, None, None)]
    df = spark.createDataFrame([(*r, 7, "mine") for r in rows], "doc_id long, text string, source string, size int, taken string")
    got = mixing.mix_sources(df).collect()
    assert len(got) == len(rows) and len({r.taken for r in got if r.doc_id == 1}) == 1
    assert [r.finish for r in got if r.finish is not None] == sorted(r.finish for r in got if r.finish is not None)


def test_url_verdicts(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    urls = {
        "http://Example.COM/en/1?x": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://a.www.example.com/en/#t": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "mine") for u in urls], "url string, rule string")
    got = url_filter.judge_urls(df, rules)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == urls
    assert url_filter.judge_urls(df.limit(0), rules).count() == 0
    in_files = url_filter.judge_urls(df, rules, file_rules=2)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in in_files.collect()} == urls


def test_colliding_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda _: 7)
    url_filter.write_rules([("block", "a.com", "/"), ("allow", "b.com", "/")], str(tmp_path / "r"))
    assert url_filter.DigestArray(str(tmp_path / "r")).find(["b.com/", "c.com/", "a.com/"]) == [("allow", "b.com/"), None, ("block", "a.com/")]


def test_page_text(spark):
    """An unnamed template branch goes where a host has enough pages to show it."""
    page = "<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a>menu</a></nav><div class=x1>Same words everywhere</div><div class=main><p>Text {0} &amp; more<br>of {0}<p>a <b>b</b>old\n word</div><div id='comments'>Nice!</div><footer>f"
    rows = [(i, f"http://one.org/{i}", page.format(i)) for i in range(40)]
    rows += [(100, "http://two.org/", "<header>h</header><article><h1>Head</h1>one<!-- no --><form>f</form></article><div>cookies</div>"), (101, None, None), (102, "x", ""), (103, "x", "a < b &lt; c")]
    got = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3].text == "Text 3 & more of 3 a bold word"
    assert (got[100].text, got[101].text, got[102].text, got[103].text) == ("Head one", "", "", "a < b < c")
    assert got[3].n_chars == len(got[3].text) and len(got) == 44


def test_templates_of_small_sites_and_sections_go(spark):
    page = "<div class=x1>Same words</div><div class=main><h1>Title {0}</h1><p>Long text number {0} of this site</div>"
    plain = "<div class=main><h1>Title {0}</h1><p>Long text number {0} of this site</div>"
    rows = [(i, f"http://small.org/{i}", page.format(i)) for i in range(4)]
    rows += [(100 + i, f"http://large.org/{i}", (page if i < 5 else plain).format(i)) for i in range(200)]
    rows += [(900, "http://copies.org/", page.format(1))] * 5
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = lambda i: f"Title {i} Long text number {i} of this site"
    assert all(r.text == want(r.page_id % 100 if r.page_id < 200 else r.page_id - 100) for r in got if r.page_id != 900)
    assert [r.text for r in got if r.page_id == 900] == ["Same words " + want(1)] * 5


def test_style_tree_alone_finds_menus_adverts_and_footers(spark, data_dir):
    """Without any knowledge of roles, pages of sites with enough pages keep exactly their article."""
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    site = F.regexp_extract("url", "://([^/?#]*)", 1)
    large = pages.join(pages.groupBy(site.alias("site")).count().where("count >= 3"), site == F.col("site"), "left_semi")

    def article(html):
        inner = re.search("<article>(.*?)(</article>|$)", html, re.S)[1]
        blocks = re.split("</?(?:p|h1|footer|body|html)>", re.sub("</?b>", "", inner.replace("<br>", " ")))
        return " ".join(" ".join(unescape(b).split()) for b in blocks if b.strip())

    rows = html_text.extract_text(large, use_roles=False).select("html", "text").collect()
    assert len(rows) > 100 and all(r.text == article(r.html) for r in rows)


def test_copied_articles_are_no_template(spark):
    page = "<div class=top>Site {1}</div><div class=main><h1>Copied title</h1><p>A text that every page of this site has, word for word</div>"
    rows = [(i, f"http://copies.org/{i}", page.format(i, "ab"[i % 2] * 3)) for i in range(9)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text.partition("Copied")[2] for r in got} == {" title A text that every page of this site has, word for word"}
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_very_long_and_deep_pages_are_read_whole(spark):
    long = "<article>" + "<p>some words of text</p>" * 50_000 + "</article>"
    deep = "<div>" * 3_000 + "deep" + "</div>" * 3_000
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame([(1, "http://a.org/", long), (2, "http://b.org/", deep)], "page_id long, url string, html string")).collect()}
    assert got == {1: " ".join(["some words of text"] * 50_000), 2: "deep"}


def test_layout_names_hide_no_main_text():
    read = lambda html: " ".join(b.text for b in html_text.main_blocks(html_text.read_page(html)))
    article = "<article><h1>Head</h1><p>All that the page says</article>"
    assert read(f"<div class='layout has-sidebar'>{article}<div class=sidebar>more</div></div>") == "Head All that the page says"
    assert read(f"<form id=f><nav>menu</nav>{article}</form>") == "Head All that the page says"
    assert read("<div class='no-comments'><p>Plain text of a page</p><div class=share>Send</div></div>") == "Plain text of a page"
    assert read(f"{article}<div class=related><article>Next</article></div>") == "Head All that the page says"


def test_rollup_counts_each_batch_once(spark, tmp_path):
    counts = lambda *rows: spark.createDataFrame(list(rows), "source string, lang string, tokenizer string, tokens long")
    rollup = token_rollup.TokenRollup(spark, str(tmp_path / "totals"))
    assert rollup.totals().count() == 0
    first = counts(("a", "en", "v1", 5), ("a", "en", "v1", 7), ("b", None, "v1", None))
    rollup.commit("1", token_rollup.inserted(first))
    rollup.commit("1", token_rollup.inserted(first))
    rollup.commit("2", token_rollup.deleted(counts(("a", "en", "v1", 5))).unionByName(token_rollup.revised(counts(("a", "en", "v1", 7)), counts(("a", "en", "v2", 9)))))
    rollup.commit("3", token_rollup.inserted(counts(("a", "en", "v1", 1)).limit(0)))
    assert {tuple(r) for r in rollup.totals().collect()} == {("b", None, "v1", 1, 0), ("a", "en", "v2", 1, 9)}


def test_a_lost_commit_is_repeated_whole(spark, tmp_path, monkeypatch):
    """The run dies after its rows are written, before they are published."""
    rows = spark.createDataFrame([("a", "en", "v1", i) for i in range(9)], "source string, lang string, tokenizer string, tokens long").repartition(3)
    rollup = token_rollup.TokenRollup(spark, str(tmp_path / "totals"))
    with monkeypatch.context() as lost, pytest.raises(KeyboardInterrupt):
        lost.setattr(rollup, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        rollup.commit("1", token_rollup.inserted(rows))
    assert rollup.totals().count() == 0
    rollup.commit("1", token_rollup.inserted(rows))
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "v1", 9, 36)]


def test_rollup_follows_a_change_log(spark, tmp_path):
    """Changes that come late, twice, or for deleted documents, in several deliveries."""
    rng = random.Random(2)
    changes = [(rng.randrange(12), i, rng.randrange(30), rng.choice(["insert", "version", "delete"]), rng.choice(["a", "b", None]), "en", "v1", rng.choice([None, 3, 8])) for i in range(300)]
    changes += changes[:5]
    log = spark.createDataFrame(changes, "batch_id long, change_id long, doc_id long, kind string, source string, lang string, tokenizer string, tokens long")
    rollup = token_rollup.TokenRollup(spark, str(tmp_path / "totals"))
    for upto in (3, 3, 11):
        rollup.follow(log.where(f"batch_id <= {upto}"))
        held = {}
        for _, _, doc, kind, source, _, _, tokens in sorted((c for c in changes if c[0] <= upto), key=lambda c: c[1]):
            held[doc] = None if kind == "delete" else (source, tokens or 0)
        want = {s: [t for x in held.values() if x for source, t in [x] if source == s] for s in ("a", "b", None)}
        assert {r.source: (r.docs, r.tokens) for r in rollup.totals().collect()} == {s: (len(t), sum(t)) for s, t in want.items() if t}


def test_bounds_change_smoothly_with_the_size_of_a_group(spark):
    """One more document never lets a group's bounds jump."""
    def bound(n):
        rows = [("en", "big", 4.0 + i % 3) for i in range(300)] + [("en", "new", 12.0)] * n
        df = spark.createDataFrame(rows, "lang string, source string, word_length double")
        df = df.withColumns({m: F.lit(0.0) for m in quality_rules.MEASURES if m != "word_length"})
        return quality_rules.upper_bounds(quality_rules.quartile_sketches(df)).where("source = 'new'").first().max_word_length

    assert all(abs(bound(n + 1) - bound(n)) < 0.5 for n in (1, 19, 20, 199))
