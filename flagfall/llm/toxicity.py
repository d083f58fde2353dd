"""Toxicity scoring with a k-nearest-neighbour classifier.

A text's neighbours are the labelled examples with the highest TF-IDF cosine similarity, found by
exact search in a block-max index. Each votes for its label, weighted by its squared similarity. A
logistic regression, fitted on the examples' leave-one-out votes, converts the vote odds into a
probability. Vocabulary coverage is a second feature, since similarity only reflects covered words.

Fitting scans the corpus twice and scoring once; only the bounded set of examples is ever shuffled.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.arrays import list_array, struct_array, flatten_lists
from flagfall.llm.block_max import BlockMaxIndex, SparseVectors
from flagfall.llm.minhash import Banding, ShingleSets
from flagfall.llm.rows import column, unpack_row, utf8_bytes
from flagfall.llm.tasks import make_arrow_udf
from flagfall.llm.terms import (
    Vocabulary,
    inverse_document_frequencies,
    select_vocabulary,
    tf_idf,
)
from flagfall.llm.texts import Texts, iter_text_slices
from flagfall.sources.scratch import materialize_to_parquet

# Additive smoothing for votes and coverage, so that a text with no matches has finite log-odds.
_VOTE_SMOOTHING = 0.1
_COVERAGE_SMOOTHING = 0.001

_NEAR_DUPLICATE_BANDS = Banding(n_bands=8, n_rows=3)
_NEAR_DUPLICATE_SHINGLE_WORDS = 3


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for `fit_toxicity`.

    `max_examples_per_label`, `max_terms` and `max_postings` bound the size of the broadcast model.
    Labels with too many documents are sampled deterministically, and the calibration is reweighted
    to the original class proportions. See `select_vocabulary` for `min_ratio`.
    """

    n_neighbours: int = 15
    max_examples_per_label: int = 15_000
    max_terms: int = 50_000
    max_postings: int = 2_000_000
    min_ratio: float = 20.0


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples and the coefficients that calibrate their votes."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    coefficients: np.ndarray | None = None

    def poll(
        self, texts: Texts, exclude_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the calibration features and nearest neighbours of each text.

        `exclude_ids` gives one example id to exclude per text, for leave-one-out voting.
        """
        counts, coverage = self.vocabulary.count(texts)
        vectors = tf_idf(counts, self.idf)
        k = self.n_neighbours
        example_idx = np.zeros((len(texts), k), np.int64)
        cosines = np.zeros((len(texts), k))
        for text_idx in np.flatnonzero(coverage):
            matches, scores = self.index.nearest(
                *vectors[text_idx], k + (exclude_ids is not None)
            )
            if exclude_ids is not None:
                keep_mask = self.example_ids[matches] != exclude_ids[text_idx]
                matches = matches[keep_mask][:k]
                scores = scores[keep_mask][:k]
            example_idx[text_idx, : len(matches)], cosines[text_idx, : len(matches)] = (
                matches,
                scores,
            )

        text_idx, ranks = np.nonzero(cosines)
        example_idx = example_idx[text_idx, ranks]
        cosines = cosines[text_idx, ranks]
        labels = self.labels[example_idx]
        votes = (
            np.bincount(2 * text_idx + labels, cosines**2, 2 * len(texts))
            + _VOTE_SMOOTHING
        )
        features = np.log(
            [votes[1::2] / votes[::2], 1 + coverage / _COVERAGE_SMOOTHING]
        )
        neighbours = struct_array(
            id=self.example_ids[example_idx], label=labels, cosine=cosines
        )
        return features, list_array(
            neighbours, np.bincount(text_idx, minlength=len(texts))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on documents whose integer id is labelled 0 or 1, with IDF over all documents.

    Null ids and labels are ignored. An id with both labels is treated as toxic, and an id with
    several texts uses the lexicographically smallest. Duplicates and near-duplicates with the same
    label count as one example. If no term discriminates between the labels, every text is scored
    with the smoothed class prior, which is 0.5 when there are no labels.
    """
    corpus = docs.select(
        column(id_column).cast("bigint").alias("id"),
        utf8_bytes(text_column).alias("text"),
    )
    labels = labels.select(
        column(id_column).cast("bigint").alias("id"),
        column(label_column).cast("int").alias("label"),
    )
    sampled_labels, label_weights = _sample_labels(
        labels, settings.max_examples_per_label
    )
    grouped_docs = corpus.join(F.broadcast(sampled_labels), "id").groupBy("id", "label")
    examples = _deduplicate_examples(
        materialize_to_parquet(grouped_docs.agg(F.min("text").alias("text")))
    )

    vocabulary = select_vocabulary(
        examples, settings.min_ratio, settings.max_terms, settings.max_postings
    )
    idf = inverse_document_frequencies(corpus.select("text"), vocabulary)
    model = _index_examples(examples, vocabulary, idf, settings.n_neighbours)
    return replace(model, coefficients=_calibrate(examples, model, label_weights))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1, and `neighbours`, the voting examples, nearest first.

    Scores depend only on the text, so identical texts get identical scores. Ties are broken by the
    smaller example id. A text that is null, empty or entirely out of vocabulary has no neighbours
    and gets the calibrated baseline score for such examples.
    """
    predictions = _predict_toxicity(docs, model, text_column)
    return unpack_row(
        predictions, {name: F.col("verdict")[name] for name in ("score", "neighbours")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, unchanged."""
    return unpack_row(
        _predict_toxicity(docs, model, text_column).filter(
            F.col("verdict.score") < threshold
        )
    )


def _predict_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(values):
        for _, texts in iter_text_slices(values):
            features, neighbours = broadcast_model.value.poll(texts)
            scores = _logistic(broadcast_model.value.coefficients, features)
            yield struct_array(score=scores, neighbours=neighbours)

    neighbour_type = "struct<id: bigint, label: int, cosine: double>"
    return_type = f"struct<score: double, neighbours: array<{neighbour_type}>>"
    prediction = make_arrow_udf(docs.sparkSession, predict_batch, return_type)(
        utf8_bytes(text_column)
    )
    return docs.select(F.struct("*").alias("row"), prediction.alias("verdict"))


def _sample_labels(
    labels: DataFrame, max_per_label: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a sample of up to `max_per_label` ids per label, and each label's sampling weight."""
    valid_labels = labels.filter("id IS NOT NULL AND label IN (0, 1)")
    valid_labels = materialize_to_parquet(
        valid_labels.groupBy("id").agg(F.max("label").alias("label"))
    )
    label_conditions = [F.col("label") == label for label in (0, 1)]
    clean, toxic = (
        valid_labels.filter(condition).orderBy(F.xxhash64("id")).limit(max_per_label)
        for condition in label_conditions
    )
    label_counts = np.array(
        valid_labels.agg(*map(F.count_if, label_conditions)).first()
    )
    return clean.union(toxic), np.maximum(label_counts / max_per_label, 1)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates per label, keeping examples with the lowest id in all their MinHash bands.

    Otherwise every word of a heavily duplicated toxic text would look toxic, and duplicates would
    leak labels into the leave-one-out calibration.
    """
    banding = _NEAR_DUPLICATE_BANDS

    def compute_band_keys(values):
        for _, texts in iter_text_slices(values):
            shingle_sets = ShingleSets.of(texts, _NEAR_DUPLICATE_SHINGLE_WORDS)
            keys = banding.keys(shingle_sets.samples(banding.n_bands * banding.n_rows))
            yield list_array(keys.ravel(), np.full(len(texts), banding.n_bands))

    bands = make_arrow_udf(examples.sparkSession, compute_band_keys, "array<bigint>")(
        "text"
    )
    canonical_ids = (
        examples.select("id", "label", bands.alias("bands"))
        .select("id", "label", F.explode("bands").alias("band"))
        .groupBy("label", "band")
        .agg(F.min("id").alias("id"))
        .groupBy("id")
        .count()
        .filter(F.col("count") == banding.n_bands)
    )
    return examples.join(
        F.broadcast(materialize_to_parquet(canonical_ids)), "id", "left_semi"
    )


def _index_examples(
    examples: DataFrame, vocabulary: Vocabulary, idf: np.ndarray, n_neighbours: int
) -> ToxicityModel:
    broadcast_vocabulary = examples.sparkSession.sparkContext.broadcast(vocabulary)

    def count_terms(values):
        for _, texts in iter_text_slices(values):
            counts, _ = broadcast_vocabulary.value.count(texts)
            sizes = np.diff(counts.offsets)
            yield struct_array(
                terms=list_array(counts.terms, sizes),
                counts=list_array(counts.weights, sizes),
            )

    return_type = "struct<terms: array<bigint>, counts: array<bigint>>"
    vector_col = make_arrow_udf(examples.sparkSession, count_terms, return_type)("text")
    table = (
        examples.withColumn("of", vector_col)
        .select("id", "label", "of.*")
        .toArrow()
        .sort_by("id")
    )
    terms, offsets = flatten_lists(table["terms"].combine_chunks())
    counts, _ = flatten_lists(table["counts"].combine_chunks())
    index = BlockMaxIndex(
        tf_idf(SparseVectors(terms, counts, offsets), idf), len(vocabulary)
    )
    ids = table["id"].to_numpy()
    labels = table["label"].to_numpy()
    return ToxicityModel(vocabulary, idf, index, ids, labels, n_neighbours)


def _calibrate(
    examples: DataFrame, model: ToxicityModel, label_weights: np.ndarray
) -> np.ndarray:
    """Fit the calibration coefficients on the examples' leave-one-out votes and coverage."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def compute_leave_one_out_features(values, ids):
        for rows, texts in iter_text_slices(values):
            features, _ = broadcast_model.value.poll(texts, ids[rows].to_numpy())
            yield struct_array(odds=features[0], coverage=features[1])

    return_type = "struct<odds: double, coverage: double>"
    features_col = make_arrow_udf(
        examples.sparkSession, compute_leave_one_out_features, return_type
    )("text", "id")
    table = (
        examples.withColumn("of", features_col)
        .select("id", "of.*")
        .toArrow()
        .sort_by("id")
    )
    features = np.array([table["odds"].to_numpy(), table["coverage"].to_numpy()])
    return _fit_logistic(features, model.labels, label_weights[model.labels])


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with damped Newton steps.

    Platt's soft targets and a small ridge penalty keep the coefficients finite on separable data.
    """
    n_clean, n_toxic = np.bincount(labels, minlength=2)
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.vstack([np.ones(len(labels)), features])
    coefficients = np.zeros(len(design))
    ridge = 0.1 * np.eye(len(design))
    for _ in range(100):
        scores = _logistic(coefficients, features)
        gradient = design @ (weights * (scores - targets)) + ridge @ coefficients
        step = np.linalg.solve(
            design * (weights * scores * (1 - scores)) @ design.T + ridge, gradient
        )
        coefficients -= step / max(1, 2 * np.abs(step).max())
    return coefficients


def _logistic(coefficients: np.ndarray, features: np.ndarray) -> np.ndarray:
    log_odds = coefficients[0] + (coefficients[1:, None] * features).sum(axis=0)
    return np.exp(-np.logaddexp(0, -log_odds))
