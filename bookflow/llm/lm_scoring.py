"""Score text with a word-pair language model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair
follows the context, how often the word occurs at all, and a uniform share for the
unseen. The weights depend on how frequent the context is. They are learned by
expectation-maximisation on deleted counts: every occurrence is predicted from the
counts of all others.

Counts cover the whole corpus and grow with it, so they are never gathered in one
place. Words with at least one in ``FREQUENT`` occurrences are numbered and broadcast;
by that definition there are at most ``FREQUENT`` of them. The same bound holds for
frequent pairs. All other pairs are dealt out by a hash. A part holds every occurrence
of its pairs, so it can count and score them, and sums the results per document. No
part grows with a frequent pair, as those are scored where the text is read.

Every context keeps its own count, however rare. Parts get the counts of the rare words
that their hash decides. A pair of two rare words needs two of them: the part of the
word counts the pair, and the part of the context completes it. Tokens travel as packed
number arrays, one row for each part and few million tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookflow.llm.text import small_batches
from bookflow.session import cut_lineage

FREQUENT = 1 << 21
#: Tokens that a worker gathers before it sends them on, and that one part holds on average.
CHUNK = 1_500_000
#: Bytes of text for each token, about.
TOKEN_BYTES = 6
#: Stands for the end of a text; no word holds a line break.
END = b"\n"
END_HASH = xxhash.xxh64_intdigest(END) >> 1
BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
#: Words of more bytes are hashed one by one.
LONG_WORD = 64
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Keeps the first 0 to 8 bytes of a number.
FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
#: Marks the code of a word that isn't frequent; the rest of the code is its hash.
RARE = np.uint64(1 << 63)
LOG_CELLS = 4
#: Bits for the number of a text in its chunk, and of a chunk in its partition; each text has a token.
ROW_BITS, CHUNK_BITS = 21, 22


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every token, text after text, and the number of tokens of each text.

    All texts are split at once: where a blank meets a letter, a word starts or stops.
    """
    whole = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
    data = END.join([b"", *whole, b""]).lower()
    blank = BLANK[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    ends = np.cumsum([len(text) + 1 for text in whole], dtype=np.int64)
    sizes = np.diff(np.searchsorted(starts, ends), prepend=0) + 1
    hashes = np.full(len(starts) + len(whole), END_HASH)
    is_word = np.ones(len(hashes), bool)
    is_word[np.cumsum(sizes) - 1] = False
    hashes[is_word] = word_hashes(data, starts, stops - starts)
    return hashes, sizes


def word_hashes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of 63 bits, mixed from eight letters of every word at a time."""
    padded = data + bytes(8)
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    found = sizes.astype(np.uint64) * MIX
    left = np.flatnonzero(sizes <= LONG_WORD)
    for at in range(0, LONG_WORD, 8):
        left = left[sizes[left] > at]
        mixed = (found[left] ^ eights[starts[left] + at] & FIRST_BYTES[np.minimum(sizes[left] - at, 8)]) * MIX
        found[left] = mixed ^ mixed >> np.uint64(32)
    for k in np.flatnonzero(sizes > LONG_WORD).tolist():
        found[k] = xxhash.xxh64_intdigest(data[starts[k] : starts[k] + sizes[k]])
    return (found >> np.uint64(1)).astype(np.int64)


def places(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted number in the sorted ``known`` ones, -1 for any other."""
    if not len(known):
        return np.full(len(wanted), -1)
    order = np.argsort(wanted)  # neighbours are then found in memory that was just read
    at = np.empty(len(wanted), np.int64)
    at[order] = np.minimum(np.searchsorted(known, wanted[order]), len(known) - 1)
    return np.where(known[at] == wanted, at, -1)


@dataclass
class Vocabulary:
    """Frequent words by hash, their counts (by number from 1), and the corpus totals."""

    hashes: np.ndarray  # sorted
    numbers: np.ndarray  # of the words in ``hashes``
    counts: np.ndarray  # counts[0] is unused
    total: int
    distinct: int
    texts: int

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """A number for each frequent word, a marked hash for any other."""
        at = places(self.hashes, hashes)
        codes = hashes.astype(np.uint64) | RARE
        codes[at >= 0] = self.numbers[at[at >= 0]]
        return codes

    def contexts(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The code of the word before each token; one past the last number for a text's start."""
        before = np.roll(codes, 1)
        before[starts] = len(self.counts)
        return before

    def context_counts(self, contexts: np.ndarray, part: pa.Table | None = None) -> np.ndarray:
        """How often each context occurs; ``part`` has the counts of rare ones, others are new."""
        found, rare = np.zeros(len(contexts), np.int64), contexts >= RARE
        found[~rare] = np.append(self.counts, self.texts)[contexts[~rare].astype(np.int64)]
        if part is not None and (listed := having(part, "counts")).num_rows:
            words, counts = unpacked(listed, "words", np.uint64), unpacked(listed, "counts", np.uint32)
            order = np.argsort(words)
            at = order[np.minimum(np.searchsorted(words, contexts[rare], sorter=order), len(words) - 1)]
            found[rare] = np.where(words[at] == contexts[rare], counts[at], 0)
        return found


def count_words(docs: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """Count the tokens of all texts; the counts of words that aren't frequent stay a table."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])

        for batch in batches:
            held.append(token_hashes(batch["text"])[0])
            if sum(map(len, held)) >= CHUNK:
                yield flush()
        yield flush()

    words = cut_lineage(docs.select("text").mapInArrow(partial, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    often = (F.col("n") * FREQUENT >= totals["total"]) | (F.col("word") == END_HASH)
    # The most frequent words get the smallest numbers, which take the least room.
    frequent = words.where(often).orderBy(F.desc("n"), "word").toArrow()
    hashes, counts = frequent["word"].to_numpy(), frequent["n"].to_numpy()
    texts = int(counts[hashes == END_HASH].sum())
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], (order + 1).astype(np.uint64), np.concatenate([[0], counts]), totals["total"], totals["distinct"], texts), words.where(~often)


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys * MIX) >> np.uint64(40)).astype(np.int64) % parts


def packed(parts: int, route: np.ndarray, arrays: dict[str, np.ndarray]) -> dict[int, dict[str, bytes]]:
    """Split parallel arrays by part and pack each piece as bytes."""
    where = part_of(route, parts)
    if parts <= 1 << 16:
        where = where.astype(np.uint16)  # short numbers are sorted in linear time
    order = np.argsort(where, kind="stable")
    ends = np.searchsorted(where[order], np.arange(parts + 1))
    sorted_arrays = {k: v[order] for k, v in arrays.items()}
    return {p: {k: to_bytes(v[a:b]) for k, v in sorted_arrays.items()} for p, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if b > a}


def to_bytes(numbers: np.ndarray) -> bytes:
    """Compressed numbers after their size in bytes.

    First bytes come first, then all second ones: the zeros of small numbers stand together.
    """
    plain = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(plain).to_bytes(8, "little") + pa.compress(plain, codec="zstd", asbytes=True)


def plain_size(data: bytes) -> int:
    return int.from_bytes(data[:8], "little")


def from_bytes(data: bytes, dtype: type) -> np.ndarray:
    plain = pa.decompress(memoryview(data)[8:], plain_size(data), codec="zstd")
    return np.frombuffer(np.frombuffer(plain, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.tobytes(), dtype)


def unpacked(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *(from_bytes(x, dtype) for x in table[column].to_pylist() if x)])


def having(table: pa.Table, column: str) -> pa.Table:
    return table.filter(pa.compute.is_valid(table[column]))


def deal_counts(rare: DataFrame, parts: int) -> DataFrame:
    """The counts of rare words, packed for the part that each word's code decides."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            words = table["word"].to_numpy().astype(np.uint64) | RARE
            out = packed(parts, words, {"words": words, "counts": table["n"].to_numpy().astype(np.uint32)})
            held.clear()
            return pa.RecordBatch.from_pylist([{"part": p} | x for p, x in out.items()], pa.schema([("part", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())]))

        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= CHUNK:
                yield flush()
                size = 0
        if held:
            yield flush()

    return cut_lineage(rare.mapInArrow(pack, "part long, words binary, counts binary"))


def gathered(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[tuple[list[dict], np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, word codes, contexts and the row of each token, for every ``CHUNK`` tokens."""
    rows: list[dict] = []
    hashes: list[np.ndarray] = []
    sizes: list[np.ndarray] = []

    def chunk() -> tuple[list[dict], np.ndarray, np.ndarray, np.ndarray]:
        words, each = vocabulary.encode(np.concatenate(hashes)), np.concatenate(sizes)
        return rows, words, vocabulary.contexts(words, np.cumsum(each) - each), np.repeat(np.arange(len(rows), dtype=np.uint32), each)

    held = 0
    for batch in batches:
        found, each = token_hashes(batch["text"])
        rows += batch.drop_columns("text").to_pylist()
        hashes.append(found)
        sizes.append(each)
        held += len(found)
        if held >= CHUNK:
            yield chunk()
            rows, hashes, sizes, held = [], [], [], 0
    if rows:
        yield chunk()


def pair_groups(words: np.ndarray, contexts: np.ndarray, n: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort occurrences by pair; return the order, each pair's start, and the counts of pair and word.

    All occurrences of a rare word are in one part, so its count comes from there.
    """
    order = np.argsort(contexts)
    order = order[np.argsort(words[order], kind="stable")]
    w, c, n = words[order], contexts[order], n[order]
    new_word = np.concatenate([[True], w[1:] != w[:-1]])
    new_pair = new_word | np.concatenate([[True], c[1:] != c[:-1]])
    starts, word_starts = np.flatnonzero(new_pair), np.flatnonzero(new_word)
    pairs = np.add.reduceat(n, starts)
    own = np.add.reduceat(n, word_starts)[np.cumsum(new_word)[starts] - 1]
    frequent = w[starts] < RARE
    own[frequent] = vocabulary.counts[w[starts][frequent].astype(np.int64)]
    return order, starts, pairs, own


def route(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """What decides the part: a rare word, else a rare context, else the pair."""
    return np.where(words >= RARE, words, np.where(contexts >= RARE, contexts, words << np.uint64(24) ^ contexts))


def filled(fields: pa.Schema, columns: dict[str, np.ndarray]) -> pa.Table:
    """A table of all ``fields``; those without a column are null."""
    size = len(next(iter(columns.values())))
    return pa.table([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in fields], schema=fields)


def bucket(context_count: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(context_count, 1)).astype(np.int64)


def deleted_cells(docs: DataFrame, vocabulary: Vocabulary, rare_counts: DataFrame, parts: int) -> tuple[pa.Table, pa.Table]:
    """How often each combination of deleted estimates occurs, and the frequent pairs."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    ddl = "part long, bucket long, pair long, word long, n long, words binary, contexts binary, pairs binary, own binary, counts binary"
    fields = pa.schema([(x.split()[0], pa.int64() if x.endswith("long") else pa.binary()) for x in ddl.split(", ")])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, contexts, _ in gathered(batches, shared.value):
            # Equal words stand together and compress well; should the keys of two pairs clash, a pair is sent in pieces.
            order = np.argsort(words << np.uint64(24) ^ contexts)
            w, c = words[order], contexts[order]
            starts = np.flatnonzero(np.concatenate([[True], (w[1:] != w[:-1]) | (c[1:] != c[:-1])]))
            n = np.diff([*starts, len(w)]).astype(np.uint32)
            w, c = w[starts], c[starts]
            out = packed(parts, route(w, c), {"words": w, "contexts": c, "pairs": n})
            yield pa.RecordBatch.from_pylist([{"part": p} | x for p, x in out.items()], fields)

    def cells(part: int, pair: np.ndarray, own: np.ndarray, context: np.ndarray) -> pa.Table:
        scale = lambda p: np.where(p > 0, np.round(LOG_CELLS * -np.log2(np.maximum(p, 1e-300))), -1).astype(np.int64)
        keys = np.stack([bucket(context), scale((pair - 1) / np.maximum(context - 1, 1)), scale((own - 1) / max(shared.value.total - 1, 1))])
        kinds, where = np.unique(keys, axis=1, return_inverse=True)
        n = np.bincount(where.ravel(), pair, kinds.shape[1]).astype(np.int64)
        return filled(fields, {"part": np.full(len(n), part), "bucket": kinds[0], "pair": kinds[1], "word": kinds[2], "n": n})

    def count(table: pa.Table) -> pa.Table:
        known, pieces = shared.value, having(table, "contexts")
        if not pieces.num_rows:
            return fields.empty_table()
        words, contexts, n = unpacked(pieces, "words", np.uint64), unpacked(pieces, "contexts", np.uint64), unpacked(pieces, "pairs", np.uint32).astype(np.int64)
        order, starts, pair, own = pair_groups(words, contexts, n, known)
        w, c = words[order][starts], contexts[order][starts]
        often = (pair * FREQUENT >= known.total) & (w < RARE)
        frequent = filled(fields, {"bucket": np.full(often.sum(), -1), "pair": (w[often] << np.uint64(24) ^ c[often]).astype(np.int64), "n": pair[often], "word": np.zeros(often.sum(), np.int64), "part": np.zeros(often.sum(), np.int64)})
        # The part of the context knows how often it occurs.
        later = (w >= RARE) & (c >= RARE)
        out = packed(parts, c[later], {"contexts": c[later], "pairs": pair[later].astype(np.uint32), "own": own[later].astype(np.uint32)})
        done = cells(table["part"][0].as_py(), pair[~later], own[~later], known.context_counts(c[~later], table))
        return pa.concat_tables([done, frequent, pa.Table.from_pylist([{"part": p} | x for p, x in out.items()], fields)])

    def complete(table: pa.Table) -> pa.Table:
        pieces = having(table, "contexts")
        pair, own = (unpacked(pieces, k, np.uint32).astype(np.int64) for k in ("pairs", "own"))
        found = cells(table["part"][0].as_py(), pair, own, shared.value.context_counts(unpacked(pieces, "contexts", np.uint64), table))
        return pa.concat_tables([having(table, "bucket"), found])

    with_counts = lambda pieces: pieces.unionByName(rare_counts, allowMissingColumns=True).groupBy("part")
    counted = with_counts(with_counts(docs.select("text").mapInArrow(pairs, ddl)).applyInArrow(count, ddl)).applyInArrow(complete, ddl)
    summed = cut_lineage(counted.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")))
    return summed.where("bucket >= 0").toArrow(), summed.where("bucket < 0").orderBy("pair").toArrow()


def learn_weights(cells: pa.Table, distinct: int, rounds: int = 60) -> np.ndarray:
    """Weights (pair, word, uniform) for each bucket of context counts, by expectation-maximisation."""
    buckets, n = cells["bucket"].to_numpy(), cells["n"].to_numpy().astype(float)
    value = lambda k: np.where(k < 0, 0.0, np.exp2(-k / LOG_CELLS))
    estimates = np.stack([value(cells["pair"].to_numpy()), value(cells["word"].to_numpy()), np.full(len(n), 1 / (distinct + 1))])
    weights = np.full((64, 3), 1 / 3)
    for b in np.unique(buckets):
        own, count = estimates[:, buckets == b], n[buckets == b]
        for _ in range(rounds):
            shares = weights[b][:, None] * own
            expected = (shares / shares.sum(0) * count).sum(1) + 0.01
            weights[b] = expected / expected.sum()
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text with a model of the texts whose ``train`` is true.

    Returns doc_id, train, n_tokens, n_known, train_tokens, base_score and score, one
    row for each input row. ``score`` is the log10 probability of the text;
    ``base_score`` is that of a plain word model with half a count added to each word.
    Null and blank texts are scored as a bare end. Rows may repeat and ids may be null.
    Other columns are ignored. An empty table, or one without training rows, gives
    scores of a uniform model.
    """
    small_batches(docs.sparkSession)
    training = docs.where("train")
    vocabulary, rare = count_words(training)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (TOKEN_BYTES * CHUNK)
    rare_counts = deal_counts(rare, parts)
    cells, frequent = deleted_cells(training, vocabulary, rare_counts, parts)
    weights = learn_weights(cells, vocabulary.distinct)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights, frequent["pair"].to_numpy(), frequent["n"].to_numpy()))

    def base(counts: np.ndarray, known: Vocabulary) -> np.ndarray:
        return np.log10((counts + 0.5) / (known.total + 0.5 * (known.distinct + 1)))

    def mixture(pair: np.ndarray, own: np.ndarray, context: np.ndarray, known: Vocabulary, mix: np.ndarray) -> np.ndarray:
        w = mix[bucket(context)]
        return np.log10(w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * own / max(known.total, 1) + w[:, 2] / (known.distinct + 1))

    # A row goes to a chunk of texts (to >= 0) or to a part (to < 0).
    ddl = "to long, row long, doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double, chunk long, words binary, contexts binary, rows binary, pairs binary, own binary, sums binary, counts binary"
    types = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(), "binary": pa.binary()}
    fields = pa.schema([(name, types[kind]) for name, kind in map(str.split, ddl.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, mix, pairs, pair_counts = shared.value
        for chunk, (rows, words, contexts, owner) in enumerate(gathered(batches, known), TaskContext.get().partitionId() << CHUNK_BITS):
            total = lambda where, values: np.bincount(owner[where], values, len(rows))
            frequent = words < RARE
            counts = known.counts[words[frequent].astype(np.int64)]
            keys = words << np.uint64(24) ^ contexts
            at = np.full(len(words), -1)
            known_words = np.flatnonzero(frequent & (contexts < RARE))
            at[known_words] = places(pairs, keys[known_words].astype(np.int64))
            done = at >= 0
            scores = mixture(pair_counts[at[done]], known.counts[words[done].astype(np.int64)], known.context_counts(contexts[done]), known, mix)
            own = {
                "chunk": np.full(len(rows), chunk), "row": np.arange(len(rows)), "doc_id": [r["doc_id"] for r in rows], "train": [r["train"] for r in rows], "n_tokens": np.bincount(owner, minlength=len(rows)),
                "n_known": total(frequent, counts > 0).astype(np.int64), "base_score": total(frequent, base(counts, known)), "score": total(done, scores),
            }
            own["to"] = -1 - (chunk + own["row"]) % parts
            yield from filled(fields, own).to_batches()
            left = ~done
            trained = np.array([r["train"] for r in rows])[owner[left]]
            # A row number and, in its lowest bit, whether the row trains the model.
            ref = owner[left] * np.uint32(2) + trained.astype(np.uint32)
            out = packed(parts, route(words[left], contexts[left]), {"words": words[left], "contexts": contexts[left], "rows": ref})
            yield pa.RecordBatch.from_pylist([{"to": -1 - p, "chunk": chunk} | x for p, x in out.items()], fields)

    def sums_by_chunk(rows: np.ndarray, values: np.ndarray) -> pa.Table:
        """Add up each text's values; one packed row for each chunk."""
        texts, where = np.unique(rows, return_inverse=True)
        sums = np.stack([np.bincount(where, v, len(texts)) for v in values])
        chunks, starts = np.unique(texts >> ROW_BITS, return_index=True)
        numbers = (texts & (1 << ROW_BITS) - 1).astype(np.uint32)
        return pa.Table.from_pylist([{"to": c, "rows": to_bytes(numbers[a:b]), "sums": to_bytes(sums[:, a:b].ravel())} for c, a, b in zip(chunks.tolist(), starts, [*starts[1:], len(texts)], strict=True)], fields)

    def score(table: pa.Table) -> pa.Table:
        """Score the pairs of a part, but for those of two rare words, which go on to the context's part."""
        known, mix, _, _ = shared.value
        texts, pieces = having(table, "row"), having(table, "contexts")
        results = [texts.set_column(0, fields.field("to"), texts["chunk"])]
        if pieces.num_rows:
            words, contexts, refs = unpacked(pieces, "words", np.uint64), unpacked(pieces, "contexts", np.uint64), unpacked(pieces, "rows", np.uint32)
            sizes = [plain_size(x) // 4 for x in pieces["rows"].to_pylist()]
            rows = np.repeat(pieces["chunk"].to_numpy() << ROW_BITS, sizes) + (refs >> np.uint32(1))
            order, starts, pair, own = pair_groups(words, contexts, (refs & np.uint32(1)).astype(np.int64), known)
            each = np.diff([*starts, len(order)])
            c, rare = contexts[order][starts], words[order][starts] >= RARE
            later = rare & (c >= RARE)
            scores = np.where(later, 0, mixture(pair, own, known.context_counts(c, table), known, mix))
            results.append(sums_by_chunk(rows[order], np.repeat(np.stack([scores, np.where(rare, base(own, known), 0), rare & (own > 0)]), each, axis=1)))
            pick = np.flatnonzero(np.repeat(later, each))
            pick = pick[np.argsort(rows[order[pick]])]
            of = np.repeat(np.arange(len(starts)), each)[pick]
            out = packed(parts, c[of], {"contexts": c[of], "pairs": pair[of].astype(np.uint32), "own": own[of].astype(np.uint32), "rows": rows[order[pick]]})
            results.append(pa.Table.from_pylist([{"to": -1 - p} | x for p, x in out.items()], fields))
        return pa.concat_tables(results)

    def combine(table: pa.Table) -> pa.Table:
        """Add the sums of all parts to the texts of one chunk."""
        texts = having(table, "row").sort_by("row")
        total = {k: texts[k].to_numpy().astype(float) for k in ("score", "base_score", "n_known")}
        for pack in having(table, "sums").select(["rows", "sums"]).to_pylist():
            rows = from_bytes(pack["rows"], np.uint32)
            for own, sums in zip(total.values(), from_bytes(pack["sums"], np.float64).reshape(-1, len(rows)), strict=False):
                own[rows] += sums
        for name, own in total.items():
            field = fields.field(name)
            texts = texts.set_column(fields.get_field_index(name), field, pa.array(own.astype(field.type.to_pandas_dtype()), field.type))
        return texts

    def complete(table: pa.Table) -> pa.Table:
        """Combine a chunk, or score a part's pairs of two rare words."""
        if table["to"][0].as_py() >= 0:
            return combine(table)
        known, mix, _, _ = shared.value
        pieces = having(table, "contexts")
        if not pieces.num_rows:
            return fields.empty_table()
        pair, own = (unpacked(pieces, k, np.uint32) for k in ("pairs", "own"))
        context = known.context_counts(unpacked(pieces, "contexts", np.uint64), table)
        return sums_by_chunk(unpacked(pieces, "rows", np.int64), mixture(pair, own, context, known, mix)[None])

    counts = rare_counts.select((-1 - F.col("part")).alias("to"), "words", "counts")
    with_counts = lambda pieces: pieces.unionByName(counts, allowMissingColumns=True).groupBy("to")
    pieces = docs.select(F.col("doc_id").cast("long"), "train", "text").mapInArrow(read, ddl)
    whole = with_counts(with_counts(pieces).applyInArrow(score, ddl)).applyInArrow(complete, ddl).groupBy("to").applyInArrow(combine, ddl)
    return whole.select("doc_id", "train", "n_tokens", "n_known", F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score")
