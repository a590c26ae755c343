"""Extract the main text of web pages with a style tree of each site.

Pages of one host share templates. Their whole trees are merged: a node is a path of
elements with their classes, and the merged tree counts in how many pages the branch
below it has which layout and which text. Entropy gives both an importance, and a branch
is cut from every page of the host if both are low:

* Its layout and its text are the same nearly everywhere, as in a menu.
* Its layout is the same and it holds little text beside the branch with most of the text.
  Adverts and footers are such, even if each page has another one.

The roles of elements decide what the tree can't, above all on hosts with few pages.
``nav`` and ``footer`` are never main text, and an ``article`` is main text wherever there
is one. A class such as ``sidebar`` is only a hint, as it may also describe the layout
around the main text: it counts for branches with less than half of a page's text, and
not for an article inside.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookflow.llm.text import small_batches, small_enough
from bookflow.llm.url_filter import url_host
from bookflow.session import cut_lineage

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is no text of the page.
UNREAD = frozenset("audio button canvas head iframe noscript object script select style svg template textarea title video".split())
#: Elements that stand beside the main text.
ASIDE = frozenset("aside dialog footer menu nav".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words of a class or id that name a branch beside the main text.
ASIDE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo related share sidebar social sponsor sponsored subscribe toolbar widget".split())
ASIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Elements that a new block or item of the same kind ends.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

#: A branch is judged if it stands on so many different pages. Two that agree may hold one article twice;
#: on few pages, only a branch without any variation has an entropy this low.
MIN_PAGES = 3
LOW_IMPORTANCE = 0.2

BRANCHES = "site long, page long, node long, parent long, layout long, text long, chars long, page_chars long, holds boolean, fixed boolean"


class Block(NamedTuple):
    """A text with its node and the numbers of the hinted branches around it."""

    node: int
    beside: bool
    in_article: bool
    text: str
    lifted: bool  # inside an article or main element
    outer: list[int]  # hinted branches around that element, or around the text if there is none
    inner: list[int]  # hinted branches inside that element


class Element(NamedTuple):
    tag: str
    node: int
    unread: bool
    beside: bool
    hint: int  # its number if it is hinted, else 0


class PageTree(HTMLParser):
    """Reads a page into text blocks and the nodes of its site's tree; ``site`` is the root node."""

    def __init__(self, site: int = 0) -> None:
        super().__init__(convert_charrefs=True)
        self.site = site
        self.open: list[Element] = []
        self.blocks: list[Block] = []
        self.parents: dict[int, int] = {}  # parents come before their children
        self.children: dict[int, dict[str, None]] = {}
        self.fixed: set[int] = set()  # headings and all inside an article, which aren't judged by size
        self.text: list[str] = []
        self.unread = self.beside = self.articles = self.mains = self.hints = 0

    def end_block(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                top = next((i for i, x in enumerate(self.open) if x.tag in ("article", "main")), len(self.open))
                outer, inner = ([x.hint for x in part if x.hint] for part in (self.open[:top], self.open[top:]))
                self.blocks.append(Block(self.here(), self.beside > 0, self.articles > 0, text, top < len(self.open), outer, inner))
            self.text = []

    def here(self) -> int:
        return self.open[-1].node if self.open else self.site

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        values = dict(attrs)
        named = f"{values.get('class') or ''} {values.get('id') or ''}".lower()
        unread = tag in UNREAD or "hidden" in values
        beside = tag in ASIDE or tag == "header" and not self.articles
        hinted = tag == "form" or not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", named)) or (values.get("role") or "").lower() in ASIDE_ROLES
        if tag in ("html", "body", "article", "main"):
            unread = beside = hinted = False
        if tag in INLINE and not unread and not hinted:
            return
        self.end_block()
        if tag in SELF_CLOSING and self.open and self.open[-1].tag == tag:
            self.close_to(len(self.open) - 1)
        name = ".".join([tag, *sorted(set((values.get("class") or "").split()))])
        node = digest(f"{self.here()}\n{name}")
        if not self.unread and not unread:
            # Repeated children count once: ten paragraphs are laid out like two.
            self.children.setdefault(self.here(), {})[name] = None
            self.parents.setdefault(node, self.here())
            if self.mains or tag in HEADINGS or tag in ("article", "main"):
                self.fixed.add(node)
        self.hints += hinted
        self.open.append(Element(tag, node, unread, beside, self.hints if hinted else 0))
        self.count(self.open[-1], 1)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                self.end_block()
                self.close_to(i)
                break

    def count(self, element: Element, step: int) -> None:
        self.unread += step * element.unread
        self.beside += step * element.beside
        self.articles += step * (element.tag == "article")
        self.mains += step * (element.tag in ("article", "main"))

    def close_to(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.count(element, -1)
        del self.open[depth:]

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.text.append(data)

    def branches(self) -> Iterator[tuple[int, int | None, int, int, int, bool, bool]]:
        """Every node with text below it: node, parent, layout, text, characters, holds other nodes, fixed."""
        sizes, texts = Counter(), Counter()
        for b in self.blocks:
            sizes[b.node] += len(b.text)
            texts[b.node] += digest(b.text)
        for node, parent in reversed(self.parents.items()):
            sizes[parent] += sizes[node]
            texts[parent] += texts[node]
        for node in (self.site, *self.parents):
            if sizes[node]:
                layout = self.children.get(node, ())
                yield node, self.parents.get(node), digest(">".join(layout)), texts[node] % (1 << 63), sizes[node], bool(layout), node in self.fixed


def length(blocks: list[Block]) -> int:
    return sum(len(b.text) for b in blocks)


def without_asides(blocks: list[Block]) -> list[Block]:
    """Leave out hinted branches with less than half of the text, but not the articles they hold."""
    sizes: Counter[int] = Counter()
    for b in blocks:
        for hint in b.outer + b.inner:
            sizes[hint] += len(b.text)
    if not sizes:
        return blocks
    total = length(blocks)
    asides = {hint for hint, size in sizes.items() if 2 * size < total}
    clear = [b for b in blocks if asides.isdisjoint(b.inner)]
    plain = [b for b in clear if asides.isdisjoint(b.outer)]
    lifted = [b for b in clear if b.lifted and not asides.isdisjoint(b.outer)]
    # Beside the main text, articles are teasers.
    return lifted if length(lifted) > length(plain) and not any(b.lifted for b in plain) else plain


def read_page(html: str, site: int = 0) -> PageTree:
    tree = PageTree(site)
    tree.feed(html)
    tree.close()
    tree.end_block()
    return tree


def main_blocks(tree: PageTree, cut: Iterable[int] = (), use_roles: bool = True) -> list[Block]:
    """The blocks of a page outside the cut branches and, by their role, not beside the main text."""
    gone = set(cut)
    for node, parent in tree.parents.items():
        if parent in gone:
            gone.add(node)
    blocks = [b for b in tree.blocks if b.node not in gone]
    if use_roles:
        blocks = without_asides([b for b in blocks if not b.beside])
        if any(b.in_article for b in blocks):
            blocks = [b for b in blocks if b.in_article]
    return blocks


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


def site_style_tree(pages: DataFrame, use_roles: bool = True) -> DataFrame:
    """The branches of low importance of each site that has any: (site, node).

    ``pages`` has html, site, a number for the host, and page, a key that equal pages of a
    host share; they count once. Everything is a sum over (node, feature) counts, so a
    host of any size is merged in parallel. A branch is judged among the pages it stands
    on, so a section's template goes like one of the whole host.
    """

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for site, page, html in zip(batch["site"].to_pylist(), batch["page"].to_pylist(), batch["html"], strict=True):
                own = list(read_page(html.as_py() or "", site).branches())
                found += [(site, page, *x[:5], own[0][4], *x[5:]) for x in own]
            columns = zip(*found, strict=True) if found else [()] * 10
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i < 8 else pa.bool_()) for i, c in enumerate(columns)], names=[x.split()[0] for x in BRANCHES.split(", ")])

    seen = pages.select("site", "page", "html").mapInArrow(branches, BRANCHES).distinct()
    key = ("site", "node", "parent")
    sizes = lambda rows: [F.sum(F.when(rows, F.col(c))).alias(c) for c in ("chars", "page_chars")] + [F.max(c).alias(c) for c in ("holds", "fixed")]
    features = seen.select(*key, "chars", "page_chars", "holds", "fixed", F.explode(F.create_map(F.lit("layout"), "layout", F.lit("text"), "text")).alias("kind", "feature"))
    counts = features.groupBy(*key, "kind", "feature").agg(F.count("*").alias("n"), *sizes(F.lit(True)))
    of = lambda kind, value: F.sum(F.when(F.col("kind") == kind, value))
    spread = F.col("n") * F.log("n")
    merged = counts.groupBy(*key).agg(of("layout", F.col("n")).alias("pages"), of("layout", spread).alias("layouts"), of("text", spread).alias("texts"), *sizes(F.col("kind") == "layout"))
    # The entropy of a feature is 1 if each page has its own and 0 if all pages share one.
    entropy = lambda shared: F.when(F.col("pages") > 1, 1 - F.col(shared) / F.col("pages") / F.log("pages")).otherwise(1.0)
    nodes = cut_lineage(merged.withColumns({"layout": entropy("layouts"), "text": entropy("texts")}))

    judged = nodes.where(f"pages >= {MIN_PAGES} and layout < {LOW_IMPORTANCE} and 2 * chars < page_chars")
    # Where whole branches repeat, only the highest is judged: the heading of a copied article is no template.
    varied = nodes.where("text >= 0.5").select(F.col("node").alias("parent"))
    repeated = judged.where(f"text < {LOW_IMPORTANCE}").join(varied, "parent", "left_semi")
    rest = nodes.where("parent is null").select("site", "chars").unionByName(repeated.select("site", (-F.col("chars")).alias("chars"))).groupBy("site").agg(F.sum("chars").alias("site_chars"))
    main = nodes.where("holds and parent is not null").join(rest, "site").where("2 * chars >= site_chars").select("parent").distinct()
    beside = judged.where(~F.col("fixed") if use_roles else F.lit(True)).join(main, "parent", "left_semi").join(rest, "site").where(F.col("chars") < LOW_IMPORTANCE * F.col("site_chars"))
    return repeated.select("site", "node").union(beside.select("site", "node")).distinct()


def extract_text(pages: DataFrame, use_roles: bool = True) -> DataFrame:
    """Add ``text``, the main text of ``html``, and ``n_chars`` to pages with url and html.

    Blocks stand in page order, joined by one space; white space inside a block is one
    space. Null and empty pages, and pages without main text, give an empty text. Pages
    without a host are merged as one site. A branch that holds most of the text of its pages
    is never cut, so a site of copies keeps its articles. Repeated rows get equal texts;
    an empty table stays empty. Without ``use_roles``, the style tree alone decides.
    """
    small_batches(pages.sparkSession, 200)
    hosted = pages.withColumn("site_", F.xxhash64(url_host(F.col("url"))))
    tree = site_style_tree(hosted.select(F.col("site_").alias("site"), F.xxhash64("site_", "html").alias("page"), "html"), use_roles)
    cut = small_enough(cut_lineage(tree.groupBy(F.col("site").alias("site_")).agg(F.collect_set("node").alias("cut_"))))

    @F.arrow_udf("string")
    def main_text(html: pa.Array, sites: pa.Array, cuts: pa.Array) -> pa.Array:
        rows = zip(html, sites.to_pylist(), cuts.to_pylist(), strict=True)
        return pa.array([" ".join(b.text for b in main_blocks(read_page(page.as_py() or "", site), nodes or (), use_roles)) for page, site, nodes in rows], pa.string())

    extracted = hosted.drop("cut_").join(cut, "site_", "left").withColumn("text", main_text("html", "site_", "cut_"))
    return extracted.withColumn("n_chars", F.length("text").cast("long")).drop("site_", "cut_")
