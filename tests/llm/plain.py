"""Plain Python versions of the text operators, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import xxhash


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def quality_measures(text):
    words = split(text)
    lines = [x for x in (text or "").split("\n") if split(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def leaks(text, items):
    tokens = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    words, hit, found = tokens(text), set(), set()
    for item, own in items:
        own = tokens(own)
        n = min(10, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def simhash(text):
    words = split(lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def simhash_components(rows):
    """doc_id -> (fingerprint, smallest reachable id), by comparing all pairs."""
    prints = [simhash(t) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group[root(i)] = root(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            ids[root(i)] = min(ids.get(root(i), doc), doc)
    return [(doc, f"{prints[i]:016x}", ids.get(root(i))) for i, (doc, _) in enumerate(rows)]


def word_scores(rows):
    """rows: (doc_id, text, train) -> (doc_id, n_tokens, n_known, total, base score)."""
    tokens = lambda t: [*split(lower(t)), "\n"]
    counts = Counter(w for _, t, train in rows if train for w in tokens(t))
    total = sum(counts.values())
    base = lambda w: math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1)))
    return [(d, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total, sum(map(base, tokens(t)))) for d, t, _ in rows]


RULES = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}


def rule_spans(text):
    """kind:start:end of all matches with a long enough value."""
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (rule, group, least)) in enumerate(RULES.items()) for m in rule.finditer(text or "") if len(m[group]) >= least]
    return [x[2] for x in sorted(found)]


def fill_middle(doc_id, text):
    """n, form, length of prefix and middle, output."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    pieces = {"P": text[:a], "M": text[a:b], "S": text[b:]}
    order = "SPM" if h[3] % 100 < 20 else "PSM"
    return len(text), order.lower(), a, b - a, "".join(f"<{k}>{pieces[k]}" for k in order)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def merkle_leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def merkle_tree(leaves):
    """The root over some digests, and for each the (left, right) siblings of every level."""
    level, paths, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[i : i + 16] for i in range(0, len(level), 16)]
        for path, i in zip(paths, at, strict=True):
            run, own = runs[i // 16], i % 16
            path.append(("".join(run[:own]), "".join(run[own + 1 :])))
        level, at = [sha("".join(run)) for run in runs], [i // 16 for i in at]
    return level[0], paths


def merkle_audit(rows):
    """rows: (doc_id, source, lang, n_chars, text, current text) -> doc_id, leaf, subroot, root, proof, folded root, verified."""
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row, merkle_leaf(*row[:5])))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    for tree in trees.values():
        tree.sort(key=lambda x: (x[0][0] is not None, x[0][0] or 0, x[1]))
    built = [merkle_tree([leaf for _, leaf in trees[s]]) for s in order]
    root, tops = merkle_tree([subroot for subroot, _ in built])
    found = []
    for source, (subroot, paths), top in zip(order, built, tops, strict=True):
        for (row, leaf), path in zip(trees[source], paths, strict=True):
            folded = merkle_leaf(*row[:4], row[5])
            for left, right in path + top:
                folded = sha(left + folded + right)
            found.append((row[0], leaf, subroot, root, sha("".join(a + b for a, b in path + top)), folded, folded == root))
    return found


def interpolated_scores(rows):
    """rows: (text, train) -> log10 probability of each text under deleted interpolation."""
    tokens = lambda t: [*split(lower(t)), "\n"]
    pairs = lambda t: list(zip([None, *tokens(t)], tokens(t), strict=False))
    counts = Counter(w for t, train in rows if train for w in tokens(t))
    seen = Counter(p for t, train in rows if train for p in pairs(t))
    total, uniform = sum(counts.values()), 1 / (len(counts) + 1)
    before = lambda c: sum(train for _, train in rows) if c is None else counts[c]
    bucket = lambda c: int(math.log2(max(before(c), 1)))
    # Estimates without the occurrence itself are rounded to quarter powers of two.
    rounded = lambda p: 2 ** (-round(-4 * math.log2(p)) / 4) if p > 0 else 0
    deleted = {}
    for (c, w), n in seen.items():
        estimates = rounded((n - 1) / max(before(c) - 1, 1)), rounded((counts[w] - 1) / max(total - 1, 1)), uniform
        deleted.setdefault(bucket(c), []).append((n, estimates))
    weights = {}
    for b, cells in deleted.items():
        mix = [1 / 3] * 3
        for _ in range(60):
            expected = [0.01] * 3
            for n, estimates in cells:
                shares = [m * e for m, e in zip(mix, estimates, strict=True)]
                expected = [x + n * s / sum(shares) for x, s in zip(expected, shares, strict=True)]
            mix = [x / sum(expected) for x in expected]
        weights[b] = mix
    score = lambda c, w: sum(m * e for m, e in zip(weights.get(bucket(c), [1 / 3] * 3), (seen[c, w] / max(before(c), 1), counts[w] / max(total, 1), uniform), strict=True))
    return [sum(math.log10(score(*p)) for p in pairs(t)) for t, _ in rows]
