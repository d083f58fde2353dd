"""TF-IDF vectors over terms that discriminate between labelled classes.

A word's terms are the word itself and its stems (short byte prefixes), which match inflected forms
without language-specific rules. Cosine similarity over all words mostly measures language and
topic, so feature selection is applied first, as is usual for nearest-neighbour text classifiers
(Yang and Pedersen, "A Comparative Study on Feature Selection in Text Categorization", 1997).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, row_indices
from flagfall.llm.block_max import SparseVectors
from flagfall.llm.tasks import Batches, map_batches
from flagfall.llm.texts import PUNCTUATION_TABLE, Texts, Words, iter_text_slices
from flagfall.sources.scratch import materialize_to_parquet

STEM_BYTES = (4, 5, 6, 7, 8)

_PREFILTER_BITS = 20
_COUNT_SLICE_BYTES = 2**21


class Vocabulary:
    """A set of terms, with ids assigned in the order of their 64-bit keys."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.sort(keys)
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[_prefilter_slots(keys)] = True

    def __len__(self) -> int:
        return len(self._keys)

    def count(self, texts: Texts) -> tuple[SparseVectors, np.ndarray]:
        """Return each text's term counts and the fraction of its words that match a term."""
        words = Words(texts, PUNCTUATION_TABLE)
        keys, word_idx = _term_keys(words)
        candidates = np.flatnonzero(self._sieve[_prefilter_slots(keys)])
        term_ids = np.searchsorted(self._keys, keys[candidates])
        in_vocabulary = self._keys.take(term_ids, mode="clip") == keys[candidates]
        term_ids = term_ids[in_vocabulary]
        word_idx = word_idx[candidates[in_vocabulary]]
        word_to_text = row_indices(words.per_text)

        text_term_keys, counts = np.unique(
            word_to_text[word_idx] << 32 | term_ids, return_counts=True
        )
        text_idx, term_ids = np.divmod(text_term_keys, 1 << 32)
        offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
        n_covered = np.bincount(word_to_text[np.unique(word_idx)], minlength=len(texts))
        return SparseVectors(term_ids, counts, offsets), n_covered / np.maximum(
            words.per_text, 1
        )


def tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Return sublinear TF-IDF vectors, L2-normalised so dot products are cosine similarities."""
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    row_idx = row_indices(np.diff(counts.offsets))
    norms = np.sqrt(np.bincount(row_idx, weights**2))
    return SparseVectors(counts.terms, weights / norms[row_idx], counts.offsets)


def select_vocabulary(
    examples: DataFrame, min_ratio: float, max_terms: int, max_postings: int
) -> Vocabulary:
    """Select terms of `text` at least `min_ratio` times as frequent under one `label` (0 or 1).

    A term's likelihood ratio must also exceed the number of terms tested, so that almost none are
    selected by chance. The highest-scoring terms are kept, up to `max_terms` terms or
    `max_postings` total occurrences in the examples, which bounds the index size.
    """
    partial_counts = map_batches(
        examples, _count_by_label, "key bigint, n0 bigint, n1 bigint"
    )
    counts = materialize_to_parquet(
        partial_counts.groupBy("key").agg(
            *(F.sum(name).alias(name) for name in ("n0", "n1"))
        )
    )
    n_terms, total0, total1 = counts.agg(F.count("*"), F.sum("n0"), F.sum("n1")).first()
    if not total0 or not total1:
        return Vocabulary(np.empty(0, np.uint64))

    n0, n1 = F.col("n0"), F.col("n1")
    rates = (n0 / total0, n1 / total1)
    pooled_rate = (n0 + n1) / (total0 + total1)

    def log_likelihood_ratio(count: Column, rate: Column) -> Column:
        return F.when(count > 0, count * F.log(rate / pooled_rate)).otherwise(0.0)

    top_terms = (
        counts.filter(F.greatest(*rates) >= min_ratio * F.least(*rates))
        .select(
            "key",
            (n0 + n1).alias("n"),
            sum(map(log_likelihood_ratio, (n0, n1), rates)).alias("evidence"),
        )
        .filter(F.col("evidence") > math.log(n_terms))
        .orderBy(F.desc("evidence"), "key")
        .limit(max_terms)
        .toArrow()
    )
    within_limit = np.cumsum(top_terms["n"].to_numpy()) <= max_postings
    return Vocabulary(top_terms["key"].to_numpy()[within_limit].view(np.uint64))


def inverse_document_frequencies(
    corpus: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Compute the smoothed IDF of each term over the `text` column of the corpus."""
    broadcast_vocabulary = corpus.sparkSession.sparkContext.broadcast(vocabulary)
    total_docs_idx = len(vocabulary)

    def count_doc_freqs(batches: Batches) -> Batches:
        doc_freqs = np.zeros(total_docs_idx + 1, np.int64)
        for batch in batches:
            doc_freqs[total_docs_idx] += len(batch)
            for _, texts in iter_text_slices(batch["text"]):
                np.add.at(
                    doc_freqs, broadcast_vocabulary.value.count(texts)[0].terms, 1
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    totals = (
        map_batches(corpus, count_doc_freqs, "term bigint, n bigint")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    doc_freqs = np.zeros(total_docs_idx + 1)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return 1 + np.log(
        (1 + doc_freqs[total_docs_idx]) / (1 + doc_freqs[:total_docs_idx])
    )


def _term_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and source word index of every term, with whole words before stems."""
    prefixes = words.heads()
    keys = [words.hashes()]
    word_indices = [np.arange(len(prefixes))]
    for length in STEM_BYTES:
        word_indices.append(np.flatnonzero(words.lengths > length))
        keys.append(prefixes[word_indices[-1]] & np.uint64(2 ** (8 * length) - 1))
    return np.concatenate(keys), np.concatenate(word_indices)


def _prefilter_slots(keys: np.ndarray) -> np.ndarray:
    return (keys * GOLDEN_RATIO_64 >> (64 - _PREFILTER_BITS)).view(np.int64)


def _count_by_label(batches: Batches) -> Batches:
    """Count term occurrences per label.

    Words are deduplicated within each example, so one repetitive text cannot get a term selected.
    """
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], _COUNT_SLICE_BYTES):
            words = Words(texts, PUNCTUATION_TABLE)
            (keys, word_idx), word_to_text = _term_keys(words), row_indices(
                words.per_text
            )
            dedup_keys = keys[: len(word_to_text)] + word_to_text.astype(np.uint64)
            is_first = np.zeros(len(word_to_text), bool)
            is_first[np.unique(dedup_keys, return_index=True)[1]] = True
            keys, word_idx = keys[is_first[word_idx]], word_idx[is_first[word_idx]]

            keys, term_ids = np.unique(keys, return_inverse=True)
            labels = batch["label"][rows].to_numpy()[word_to_text[word_idx]]
            n0, n1 = (
                np.bincount(term_ids[labels == label], minlength=len(keys))
                for label in (0, 1)
            )
            yield pa.record_batch({"key": keys.view(np.int64), "n0": n0, "n1": n1})
