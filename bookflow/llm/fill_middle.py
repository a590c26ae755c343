"""Turn texts into fill-in-the-middle examples: a model sees both ends and writes the middle.

A text is cut at two characters, each drawn from a hash of its id, so every run cuts it
alike. The pieces are joined behind the marks ``<P>``, ``<S>`` and ``<M>``, in the order
prefix, suffix, middle or suffix, prefix, middle. A tenth of the texts stays plain, and so
do empty texts and texts that hold a mark, which could not be taken apart again.

Cuts count characters, but texts are stored as UTF-8. A whole Arrow batch is read as
64-bit words: arithmetic on a word marks each byte that ends a character, and counting
the marks gives running totals per word. A binary search finds the word of a cut, and a
select inside the word its byte. No text is decoded or read character by character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookflow.llm.text import small_batches

MARKS = r"<[PSM]>"
#: Shares of a hundred texts: those that are cut, and those of the cut ones with the suffix first.
CUT_SHARE, SUFFIX_FIRST_SHARE = 90, 20

LOW_BITS, HIGH_BITS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


def ending_marks(data: np.ndarray) -> np.ndarray:
    """The lowest bit of every byte that ends a character, for little-endian words of UTF-8.

    A byte ends a character if the next one doesn't continue it; continuing bytes start
    with the bits 10. The word after the last is taken to begin a character.
    """
    begins = ~(data >> np.uint64(7) & ~(data >> np.uint64(6))) & LOW_BITS
    after = np.append(begins[1:], LOW_BITS)
    return begins >> np.uint64(8) | after << np.uint64(56)


class CharacterIndex:
    """Finds characters in a buffer of UTF-8 by their number."""

    def __init__(self, data: np.ndarray) -> None:
        words = np.zeros(-(-len(data) // 8) + 1, np.uint64)
        words.view(np.uint8)[: len(data)] = data
        self.marks = ending_marks(words)
        self.ends = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)

    def count(self, at: np.ndarray) -> np.ndarray:
        """How many characters end before each byte offset."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        below = self.marks[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
        return self.ends[word] - np.bitwise_count(self.marks[word]) + np.bitwise_count(below)

    def offset(self, number: np.ndarray) -> np.ndarray:
        """The byte offset behind the character of each number, counted from 1; 0 for 0."""
        word = np.searchsorted(self.ends, number)
        marks = self.marks[word]
        rank = (number - self.ends[word] + np.bitwise_count(marks)).astype(np.uint64)
        # Each byte of the product holds the marks up to it; bytes with fewer than the rank lie before the cut.
        reached = ((marks * LOW_BITS | HIGH_BITS) - rank * LOW_BITS) & HIGH_BITS
        return np.where(number > 0, word * 8 + 9 - np.bitwise_count(reached), 0)


def cut_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> pa.StructArray:
    """Cut each text into prefix, middle and suffix, with their number of characters ``n``.

    The cuts are ``first`` and ``second`` modulo one more than the text's characters.
    """
    if not len(texts):
        return pa.array([], pa.struct([("n", pa.int64()), ("prefix", pa.string()), ("middle", pa.string()), ("suffix", pa.string())]))
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, buffer = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = bounds[0]
    index = CharacterIndex(np.frombuffer(buffer or b"", np.uint8)[start : bounds[-1]])
    before = index.count(bounds - start)
    n = np.diff(before)
    cuts = np.sort(np.stack([first % (n + 1), second % (n + 1)]), axis=0)
    # All pieces lie in the batch's buffer one after another, so three offsets a text describe them.
    at = np.empty(3 * len(texts) + 1, np.int64)
    at[0::3] = bounds
    for i, cut in enumerate(cuts, 1):
        inside = start + index.offset(before[:-1] + cut)
        at[i::3] = np.where(cut > 0, inside, bounds[:-1])
    pieces = pa.Array.from_buffers(pa.large_string(), 3 * len(texts), [None, pa.py_buffer(at), buffer])
    take = lambda i: pieces.take(pa.array(np.arange(i, len(pieces), 3))).cast(pa.string())
    columns = {"n": pa.array(n, pa.int64()), "prefix": take(0), "middle": take(1), "suffix": take(2)}
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def drawn(doc_id: Column, number: int, seed: int) -> Column:
    """One of eight numbers below 2**32 that a document's id draws; null ids draw as an empty text."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(key, 256), 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Add n, form, prefix_chars, middle_chars and output to documents with doc_id and text.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain. Null
    and empty texts give an empty plain output; plain texts have no piece lengths. Pieces
    may be empty, where a cut falls on an end of the text or both on one character. Equal
    rows are cut alike. Texts may be of any length, and an empty table stays empty.
    """
    small_batches(docs.sparkSession)

    @F.arrow_udf("n long, prefix string, middle string, suffix string")
    def cut_text(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return cut_texts(texts, first.to_numpy(), second.to_numpy())

    text = F.coalesce(F.col("text"), F.lit(""))
    draws = [drawn(F.col("doc_id"), i, seed) for i in range(4)]
    stays = (text == "") | text.rlike(MARKS) | (draws[2] % 100 >= CUT_SHARE)
    form = F.when(stays, "plain").when(draws[3] % 100 < SUFFIX_FIRST_SHARE, "spm").otherwise("psm")
    cut = docs.withColumns({"form": form, "cut_": cut_text(text, draws[0], draws[1])})
    prefix, middle, suffix = (F.col(f"cut_.{piece}") for piece in ("prefix", "middle", "suffix"))
    psm = F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle)
    spm = F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle)
    length = lambda piece: F.when(F.col("form") != "plain", F.length(piece).cast("long"))
    added = {
        "n": F.col("cut_.n"),
        "prefix_chars": length(prefix),
        "middle_chars": length(middle),
        "output": F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(text),
    }
    return cut.withColumns(added).drop("cut_")


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    piece = lambda i: F.get(F.split(output, MARKS), F.lit(i))
    psm, spm = F.concat(piece(1), piece(3), piece(2)), F.concat(piece(2), piece(3), piece(1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
