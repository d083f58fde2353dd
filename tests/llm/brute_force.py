"""Brute-force reference implementations of the operators, on lists of (id, text)."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def encoded(text: str | None) -> bytes:
    return (text or "").encode()


def shingles(text: str | None, size: int) -> set:
    words = encoded(text).lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def near_duplicates(docs, shingle_size: int, threshold: str) -> list[tuple]:
    sets = [shingles(text, shingle_size) for _, text in docs]
    min_jaccard = Fraction(threshold)
    groups = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        n_shared = len(sets[a] & sets[b])
        if n_shared and n_shared >= min_jaccard * (
            len(sets[a]) + len(sets[b]) - n_shared
        ):
            merged = groups[a] | groups[b]
            for row in merged:
                groups[row] = merged
    results = []
    for (doc_id, _), doc_shingles, group in zip(docs, sets, groups):
        min_id = min(
            (docs[row][0] for row in group if docs[row][0] is not None), default=None
        )
        results.append((doc_id, len(doc_shingles), min_id, doc_id == min_id))
    return results


def contamination(docs, items, window: int) -> list[tuple]:
    def tokenize(text):
        return tuple(
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encoded(text).lower())
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(item_id)
    widths, results = set(map(len, ngram_index)), []
    for doc_id, text in docs:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if ids := ngram_index.get(words[start : start + width]):
                    hits.update(range(start, start + width))
                    matched_ids |= ids
        ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (doc_id, len(words), len(hits), ids, 20 * len(hits) >= max(len(words), 1))
        )
    return results


def repeats(docs, width: int) -> list[tuple]:
    texts = [encoded(text) for _, text in docs]
    counts = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    results = []
    for (doc_id, _), text in zip(docs, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                mask[i : i + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (doc_id, spans, bytes(b for b, masked in zip(text, mask) if not masked))
        )
    return results


def mix_targets(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped
