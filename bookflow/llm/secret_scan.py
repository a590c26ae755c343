"""Find secrets in text with rules and a linear-chain conditional random field.

Rules catch assignments, access keys and long hexadecimal digests. They also label the
examples from which the field learns to tag tokens as the begin of a secret, inside one or
outside. Its features are the shapes and words of a token and its neighbours, and a few
traits of the whole text. Features are dropped at random while it learns, so it also finds
values that no rule fits: shorter ones, or ones without a telling word before them.

Tags are decoded by Viterbi. Where a token's score for "outside" leads by more than any
change of transitions could make up, the best path must pass through it. Only the few
tokens between such anchors are searched, with the same result as a search of all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookflow.llm.text import small_batches

#: Rules by kind: pattern, group that holds the value, least characters of the value.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}
#: Kind of the spans that only the field finds.
LEARNED = "learned"

TOKEN = re.compile(r"\w+|[^\w\s]")
OUTSIDE, BEGIN, INSIDE = range(3)
#: A token's score depends on the tokens at these distances.
NEIGHBOURS = range(-4, 2)
#: Tokens of one training example.
WINDOW = 24
#: Texts and examples that training takes at most, about.
SAMPLE_TEXTS, SAMPLE_WINDOWS = 20_000, 6_000


def find_by_rules(text: str) -> list[tuple[int, str, int, int]]:
    """Matches of all rules in order: start, kind, end and the start of the value."""
    found = []
    for kind, (pattern, value, least) in RULES.items():
        for match in pattern.finditer(text):
            if match.end(value) - match.start(value) >= least:
                found.append((match.start(), kind, match.end(), match.start(value)))
    return sorted(found, key=lambda x: x[0])


def token_features(token: str) -> list[str]:
    """Traits of a token: its word, length, and the kinds of characters it mixes."""
    if not token[0].isalnum() and len(token) == 1:
        return [f"mark {token}"]
    kinds = [name for name, pattern in (("lower", "[^\\W\\d_A-Z]"), ("upper", "[A-Z]"), ("digit", "\\d"), ("other", "_")) if re.search(pattern, token)]
    length = f"length {min(len(token), 40) // 4}"
    shape = " ".join(kinds)
    mixed = "digit" in kinds and len(kinds) > 1
    return [length, shape, f"{shape} {length}", "hexadecimal" if mixed and re.fullmatch("[0-9a-f]+", token) else f"word {token.lower()}"]


def text_features(text: str, tokens: int) -> list[str]:
    """Traits of a whole text: how long its words and its lines are."""
    lines = text.count("\n") + 1
    return [f"text word {min(len(text) // max(tokens, 1), 12)}", f"text line {min(len(text) // lines // 40, 12)}"]


@dataclass
class Field:
    """Weights of a conditional random field over token tags."""

    names: dict[str, int]  # feature -> row; row 0 is any unknown feature, with weight 0
    weights: np.ndarray  # (neighbour or text, feature, tag)
    transitions: np.ndarray  # (tag, next tag)
    rows: dict[str, int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"rows": {}, "scores": []}

    def score_of(self, token: str) -> np.ndarray:
        """What a token adds to the scores of itself and its neighbours: (neighbour, tag)."""
        return self.weights[:-1, [self.names.get(f, 0) for f in token_features(token)]].sum(1)

    def emissions(self, texts: list[tuple[str, list[str]]]) -> np.ndarray:
        """Tag scores of the tokens of all texts, parted by gaps of outside tokens."""
        gap = [""] * max(-NEIGHBOURS[0], NEIGHBOURS[-1])
        sequence, ends = list(gap), []
        for _, tokens in texts:
            sequence += tokens
            sequence += gap
            ends.append(len(sequence))
        if len(self.rows) > 400_000:
            self.rows, self.scores = {}, []
        if not self.rows:
            self.rows[""] = 0
            self.scores.append(np.zeros((len(NEIGHBOURS), 3)))
        for token in set(sequence).difference(self.rows):
            self.rows[token] = len(self.rows)
            self.scores.append(self.score_of(token))
        scores = np.array(self.scores, np.float32)
        rows = np.fromiter(map(self.rows.__getitem__, sequence), np.int64, len(sequence))
        # Only outside a text does a sequence wrap around, and there the tag is fixed.
        total = sum(np.roll(scores[:, i][rows], -distance, axis=0) for i, distance in enumerate(NEIGHBOURS))
        start = len(gap)
        for (text, tokens), end in zip(texts, ends, strict=True):
            total[start : end - len(gap)] += self.weights[-1, [self.names.get(f, 0) for f in text_features(text, len(tokens))]].sum(0)
            total[end - len(gap) : end] = (1e6, 0, 0)
            start = end
        total[: len(gap)] = (1e6, 0, 0)
        return total

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """The best tags for a sequence that begins and ends outside."""
        t = self.transitions
        # The most that a path can gain on both sides of a token by another tag than "outside".
        gain = max(t[a, x] + t[x, b] - t[a, OUTSIDE] - t[OUTSIDE, b] for a in range(3) for b in range(3) for x in (BEGIN, INSIDE))
        lead = emissions[:, OUTSIDE] - emissions[:, BEGIN:].max(axis=1)
        open_ = np.flatnonzero(lead <= max(gain, 0))
        tags = np.zeros(len(emissions), np.int8)
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else ():
            tags[run] = self.best_path(emissions[run])
        return tags

    def best_path(self, emissions: np.ndarray) -> list[int]:
        """Viterbi between two outside tokens."""
        best, back = self.transitions[OUTSIDE] + emissions[0], []
        for own in emissions[1:]:
            ways = best[:, None] + self.transitions
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + own
        path = [int((best + self.transitions[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def label(tokens: Sequence[re.Match], spans: list[tuple[int, int]]) -> list[int]:
    """Tags of tokens from the (start, end) of values."""
    inside = lambda at: next((s for s in spans if s[0] <= at < s[1]), None)
    values = [inside(t.start()) for t in tokens]
    return [OUTSIDE if v is None else INSIDE if v == before else BEGIN for before, v in pairwise([None, *values])]


def examples(texts: DataFrame) -> list[dict]:
    """Windows of tokens with the tags that the rules give, from a sample of texts.

    Each text gives a window around every value, one around its most mixed other token and
    one at random. Texts are drawn by their hash, and equal windows count once.
    """
    parts = max(1, texts.count() // SAMPLE_TEXTS)
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == 0)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in filter(None, batch["text"].to_pylist()):
                tokens = list(TOKEN.finditer(text))
                tags = label(tokens, [(value, end) for _, _, end, value in find_by_rules(text)]) if len(tokens) else []
                mixed = max(range(len(tokens)), key=lambda i: (tags[i] == OUTSIDE, sum(map(str.isdigit, tokens[i][0][:40]))), default=0)
                middles = [i for i, tag in enumerate(tags) if tag == BEGIN] + [mixed, xxhash.xxh32_intdigest(text.encode("utf-8", "replace")) % max(len(tokens), 1)]
                for middle in middles[:200] if tokens else ():
                    cut = slice(max(0, middle - WINDOW // 2), middle + WINDOW // 2)
                    found.append({"tokens": [t[0][:100] for t in tokens[cut]], "tags": tags[cut], "traits": text_features(text, len(tokens))})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("tokens", pa.list_(pa.string())), ("tags", pa.list_(pa.int32())), ("traits", pa.list_(pa.string()))]))

    drawn = chosen.select("text").mapInArrow(windows, "tokens array<string>, tags array<int>, traits array<string>").distinct()
    # Half of the places go to windows with a value, if there are so many.
    rank = F.struct(F.xxhash64("tokens", "tags"), "tokens", "tags", "traits")
    return [row.asDict() for part in (F.exists("tags", lambda t: t > 0), ~F.exists("tags", lambda t: t > 0)) for row in drawn.where(part).orderBy(rank).limit(SAMPLE_WINDOWS // 2).collect()]


def learn(windows: list[dict], steps: int = 300, batch: int = 400) -> Field:
    """Fit a field to tagged windows by gradient descent on their conditional likelihood."""
    counts = Counter(f for w in windows for f in [*w["traits"], *(f for t in set(w["tokens"]) for f in token_features(t))])
    names = {name: i for i, name in enumerate(sorted(f for f, n in counts.items() if n >= 3), 1)}
    per_token, width = 4, len(names) + 1
    size = len(NEIGHBOURS) * per_token + 2
    # Flat index of every feature of every token; multiples of width are unknown features.
    features = np.zeros((len(windows), WINDOW, size), np.int64)
    tags, known = np.zeros((len(windows), WINDOW), np.int64), np.zeros((len(windows), WINDOW), bool)
    for w, window in enumerate(windows):
        own = [[names.get(f, 0) for f in token_features(t)] for t in window["tokens"]]
        n = len(own)
        tags[w, :n], known[w, :n] = window["tags"], True
        features[w, :, -2:] = [len(NEIGHBOURS) * width + names.get(f, 0) for f in window["traits"]]
        for i, distance in enumerate(NEIGHBOURS):
            for at in range(max(0, -distance), min(n, n - distance)):
                found = own[at + distance]
                features[w, at, i * per_token : i * per_token + len(found)] = [i * width + f for f in found]
    rng = np.random.default_rng(0)
    flat, transitions = np.zeros(((len(NEIGHBOURS) + 1) * width, 3)), np.zeros((3, 3))
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (flat, transitions)]
    for step in range(1, steps + 1 if windows else 1):
        pick = rng.integers(0, len(windows), batch)
        used = features[pick] * (rng.random((batch, 1, size)) > 0.3)
        gradients = likelihood_gradient(used, tags[pick], known[pick], flat, transitions)
        for x, g, (mean, square) in zip((flat, transitions), gradients, state, strict=True):
            g = g / batch - 1e-4 * x
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            x += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        flat[::width] = 0
    return Field(names, flat.reshape(-1, width, 3), transitions)


def likelihood_gradient(features: np.ndarray, tags: np.ndarray, known: np.ndarray, flat: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed less expected counts of features and transitions, by the forward-backward algorithm."""
    emissions = np.exp(np.clip(flat[features].sum(2), -30, 30)) * known[..., None] + ~known[..., None]
    moves = np.exp(transitions)
    length = emissions.shape[1]
    forward, backward = np.empty_like(emissions), np.ones_like(emissions)
    forward[:, 0] = moves[OUTSIDE] * emissions[:, 0]
    for i in range(1, length):
        forward[:, i] = (forward[:, i - 1] / forward[:, i - 1].sum(1, keepdims=True)) @ moves * emissions[:, i]
    for i in range(length - 2, -1, -1):
        after = (backward[:, i + 1] * emissions[:, i + 1]) @ moves.T
        backward[:, i] = after / after.sum(1, keepdims=True)
    chance = forward * backward
    chance /= chance.sum(2, keepdims=True)
    error = (np.eye(3)[tags] - chance) * known[..., None]
    own = np.stack([np.bincount(features.ravel(), np.repeat(error[..., k].ravel(), features.shape[2]), len(flat)) for k in range(3)], axis=1)
    pairs = forward[:, :-1, :, None] * moves * (emissions * backward)[:, 1:, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    both = known[:, 1:]
    observed = np.bincount((tags[:, :-1] * 3 + tags[:, 1:])[both], minlength=9).reshape(3, 3)
    return own, observed - pairs[both].sum(0)


def train(texts: DataFrame) -> Field:
    """Learn a field from texts; without any value found by the rules it finds none."""
    return learn(examples(texts))


def tagged_spans(model: Field, texts: list[str]) -> list[list[tuple[int, int]]]:
    """Start and end of every value that the field tags, for each text."""
    tokens = [TOKEN.findall(text) for text in texts]
    tags = model.decode(model.emissions(list(zip(texts, tokens, strict=True))))
    gap = max(-NEIGHBOURS[0], NEIGHBOURS[-1])
    found, start = [], gap
    for text, own in zip(texts, tokens, strict=True):
        hits = np.flatnonzero(tags[start : start + len(own)])
        spans: list[tuple[int, int]] = []
        if len(hits):
            wanted = dict(zip(hits.tolist(), tags[start + hits].tolist(), strict=True))
            for i, match in enumerate(islice(TOKEN.finditer(text), int(hits[-1]) + 1)):
                if wanted.get(i) == INSIDE and spans and i - 1 in wanted:
                    spans[-1] = (spans[-1][0], match.end())
                elif i in wanted:
                    spans.append(match.span())
        found.append(spans)
        start += len(own) + gap
    return found


def scan(docs: DataFrame, model: Field) -> DataFrame:
    """Add ``secrets`` to documents with a text: an array of kind, start and end in characters.

    All matches of the rules are kept, ordered by start and then by kind as in ``RULES``.
    Spans that only the field finds have the kind ``learned``; those that touch a match
    are left out. Null and empty texts have none. Texts are read whole, whatever their
    length, and equal texts get equal spans. An empty table stays empty.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def secrets(texts: pa.Array) -> pa.Array:
        values = [text or "" for text in texts.to_pylist()]
        results = []
        for text, learned in zip(values, tagged_spans(shared.value, values), strict=True):
            spans = [(start, kind, end) for start, kind, end, _ in find_by_rules(text)]
            new = [(a, LEARNED, b) for a, b in learned if all(b <= start or end <= a for start, _, end in spans)]
            results.append([{"kind": kind, "start": start, "end": end} for start, kind, end in sorted(spans + new, key=lambda x: x[0])])
        return pa.array(results, kinds)

    return docs.withColumn("secrets", secrets("text"))
