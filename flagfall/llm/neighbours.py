"""Approximate nearest neighbour search with an inverted multi-index and exact reranking.

Each vector is assigned to a cell, and consecutive cells are grouped into shards of roughly equal
size; a large cell is split across as many shards as it spans. A query traverses cells in order of
distance until it has enough candidates, and is routed only to the shards containing those cells.
The candidate count is calibrated against a brute-force search on a sample of the indexed rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm.arrays import list_array, lengths_to_offsets, concat_ranges, find_runs
from flagfall.llm.multi_index import Codebooks, euclidean_distances
from flagfall.llm.rows import column
from flagfall.llm.tasks import (
    Batches,
    split_batches_by_key,
    map_batches,
    repartition_for_compute,
)
from flagfall.sources.scratch import materialize_to_parquet

# Maximum number of vector components per shard, since a task loads a whole shard into memory.
SHARD_VALUES = 2**22

_MATCH_SCHEMA = (
    "query_id bigint, query_hash bigint, id bigint, cell bigint, distance double"
)


@dataclass(frozen=True)
class CellLayout:
    """Mapping of cells to row ranges: cell `c` spans `offsets[c]` to `offsets[c + 1]`."""

    codebooks: Codebooks
    offsets: np.ndarray
    shard_rows: int

    def walk(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield each non-empty cell, nearest first, with the row count of all preceding cells."""
        n_preceding, get_offset = 0, self.offsets.item
        for cell in self.codebooks.traverse(query):
            if size := get_offset(cell + 1) - get_offset(cell):
                yield cell, n_preceding
                n_preceding += size

    def visits(
        self, query: np.ndarray, n_candidates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shards and cells to probe for `n_candidates`. Cells are read in full."""
        cells = []
        for cell, n_preceding in self.walk(query):
            if n_preceding >= n_candidates:
                break
            cells.append(cell)
        cells = np.sort(np.array(cells, np.int64))
        first_shard = self.offsets[cells] // self.shard_rows
        n_shards = (self.offsets[cells + 1] - 1) // self.shard_rows - first_shard + 1
        return concat_ranges(first_shard, n_shards), np.repeat(cells, n_shards)


@dataclass(frozen=True)
class VectorIndex:
    """Sharded vector index. `entries` holds each valid row's `id`, `vector`, `cell` and `shard`."""

    entries: DataFrame
    layout: CellLayout
    dimension: int

    def candidates_for_recall(
        self, k: int, recall: float = 0.98, n_trials: int = 200
    ) -> int:
        """Estimate the number of candidates per query needed to reach the target recall at `k`."""
        sample = _sample_by_hash(self.entries, n_trials)
        queries = _to_matrix(sample["vector"].combine_chunks(), self.dimension)
        ground_truth = _brute_force_search(
            self.entries, sample["id"].to_numpy(), queries, k
        ).toArrow()
        query_indices = ground_truth["query_id"].to_numpy()
        true_cells = ground_truth["cell"].to_numpy()
        required_counts = [0]
        for query_idx, query in enumerate(queries):
            cells, traversal = true_cells[
                query_indices == query_idx
            ].tolist(), self.layout.walk(query)
            while cells:
                cell, n_preceding = next(traversal)
                if cell in cells:
                    required_counts += [n_preceding + 1] * cells.count(cell)
                    cells = [other for other in cells if other != cell]
        # Rows with the query's id are excluded from the results but still count as candidates.
        max_rows_per_id = (
            self.entries.groupBy("id").count().agg(F.max("count")).first()[0] or 0
        )
        return max(
            int(np.quantile(required_counts, recall, method="higher")),
            k + max_rows_per_id,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_candidates: int | None = None,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each query's `k` nearest candidates as `query_id`, `rank`, `id` and `distance`.

        Ranks start at 1. Distances are exact Euclidean distances in double precision, with ties
        broken by the smaller id. Rows with the query's id are excluded; other duplicate rows count
        as separate candidates. Queries are deduplicated, and any that would be invalid as index
        entries are dropped.
        """
        n_candidates = n_candidates or self.candidates_for_recall(k)
        queries = _filter_valid_vectors(queries, id_column, vector_column)
        queries = queries.filter(F.size("vector") == self.dimension).distinct()
        probes = self._route(
            queries.withColumn("hash", F.xxhash64("vector")), n_candidates
        )
        dimension = self.dimension

        def rerank(batches: Batches) -> Batches:
            current_shard, entry_batches = None, []
            for (shard, is_probe), batch in split_batches_by_key(
                batches, "shard", "is_probe"
            ):
                if shard != current_shard:
                    current_shard, entry_batches = shard, []
                if not is_probe:
                    entry_batches.append(batch)
                elif entry_batches:
                    yield _rerank(pa.concat_batches(entry_batches), batch, dimension, k)

        # Sort each shard's entries before its probes so that any number of probes can be streamed.
        combined = self.entries.unionByName(probes, allowMissingColumns=True)
        combined = combined.withColumn("is_probe", F.col("cell").isNull()).repartition(
            "shard"
        )
        matches = map_batches(
            combined.sortWithinPartitions("shard", "is_probe", "cell"),
            rerank,
            _MATCH_SCHEMA,
        )
        return _select_top_k(matches, k).select("query_id", "rank", "id", "distance")

    def _route(self, queries: DataFrame, n_candidates: int) -> DataFrame:
        """Return one probe row per query and shard, listing the `cells` to scan in that shard."""
        layout_bc = queries.sparkSession.sparkContext.broadcast(self.layout)
        dimension = self.dimension

        def build_probes(query: pa.RecordBatch) -> pa.RecordBatch:
            (vector,) = _to_matrix(query["vector"], dimension)
            shards, cells = layout_bc.value.visits(vector, n_candidates)
            starts, n_cells = find_runs(shards)
            probes = query.take(np.zeros_like(starts)).append_column(
                "shard", shards[starts]
            )
            return probes.append_column("cells", list_array(cells, n_cells))

        def route(batches: Batches) -> Batches:
            return (
                build_probes(batch[i : i + 1])
                for batch in batches
                for i in range(len(batch))
            )

        schema = "id bigint, vector array<double>, hash bigint, shard bigint, cells array<bigint>"
        return map_batches(
            repartition_for_compute(queries, "id", "hash"), route, schema
        )


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_rows: int = 20_000,
    max_centroids: int = 1024,
    rows_per_cell: int = 8,
) -> VectorIndex:
    """Build a vector index, fitting the codebooks on at most `sample_rows` rows.

    The centroid count targets about `rows_per_cell` rows per cell and is capped at `max_centroids`.
    The broadcast table of cell sizes has at most `max_centroids ** 2` entries.

    A row is dropped if its integer id is null, if its vector is null, empty, all zeros or contains
    a null or non-finite component, or if the vector's dimension is not the most common one.
    """
    spark = df.sparkSession
    df = _filter_valid_vectors(df, id_column, vector_column)
    length_counts = df.groupBy(F.size("vector").alias("length")).count()
    dimension, n_rows = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    df = df.filter(F.size("vector") == dimension)

    sample = _to_matrix(
        _sample_by_hash(df, sample_rows)["vector"].combine_chunks(), dimension
    )
    n_centroids = min(math.isqrt(n_rows // rows_per_cell) + 1, max_centroids)
    codebooks = Codebooks.fit(
        sample if n_rows else np.zeros((1, dimension)), n_centroids
    )

    def quantise(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "cell", codebooks.cells(_to_matrix(batch["vector"], dimension))
            )

    entries = map_batches(df, quantise, "id bigint, vector array<double>, cell bigint")
    entries = materialize_to_parquet(
        entries.withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.n_cells, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    rows_per_shard = (
        min(SHARD_VALUES // dimension, n_rows // spark.sparkContext.defaultParallelism)
        + 1
    )
    layout = CellLayout(codebooks, lengths_to_offsets(cell_sizes), rows_per_shard)

    cells = cell_counts.append_column(
        "start", [layout.offsets[cell_counts["cell"].to_numpy()]]
    )
    cells = spark.createDataFrame(cells)
    shard = F.floor((F.col("start") + F.pmod("draw", "count")) / rows_per_shard).alias(
        "shard"
    )
    entries = entries.join(F.broadcast(cells), "cell").select(
        "id", "vector", "cell", shard
    )
    return VectorIndex(entries, layout, dimension)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda v: v != 0)
    )


def _sample_by_hash(df: DataFrame, size: int) -> pa.Table:
    """Deterministically sample up to `size` rows, prefiltering by hash to avoid a full shuffle."""
    row_hash = F.pmod(F.xxhash64("id", "vector"), F.lit(2**40))
    scale = 2**40 / max(df.count(), 1)
    candidates = df.select("id", "vector").filter(row_hash < 2 * size * scale)
    return (
        candidates.orderBy(row_hash).limit(size).toArrow()
        or df.orderBy(row_hash).limit(size).toArrow()
    )


def _to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy("distance", "id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _rerank(entries: pa.RecordBatch, probes: pa.RecordBatch, dimension: int, k: int):
    """Return each probe's `k` nearest candidates within one shard, by exact distance."""
    ids = entries["id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["vector"], dimension)
    top_indices = []
    top_distances = []
    queries = _to_matrix(probes["vector"], dimension)
    for query_id, query, probe_cells in zip(
        probes["id"].to_numpy(), queries, probes["cells"]
    ):
        starts, ends = (
            np.searchsorted(cells, probe_cells.values, side)
            for side in ("left", "right")
        )
        candidates = concat_ranges(starts, ends - starts)
        candidates = candidates[ids[candidates] != query_id]
        distances = euclidean_distances(vectors[candidates], query)
        nearest = np.flatnonzero(distances <= np.sort(distances)[:k].max(initial=0))
        nearest = nearest[
            np.lexsort((ids[candidates[nearest]], distances[nearest]))[:k]
        ]
        top_indices.append(candidates[nearest])
        top_distances.append(distances[nearest])
    query_keys = probes.select(["id", "hash"]).take(
        np.repeat(range(len(top_indices)), list(map(len, top_indices)))
    )
    top_indices = np.concatenate(top_indices)
    return _build_match_batch(
        *query_keys.columns,
        ids[top_indices],
        cells[top_indices],
        np.concatenate(top_distances),
    )


def _brute_force_search(
    entries: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    """Find exact neighbours for a few queries in one scan; `query_id` is the index in `queries`."""
    queries_bc = entries.sparkSession.sparkContext.broadcast(queries)

    def search_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            ids = batch["id"].to_numpy()
            cells = batch["cell"].to_numpy()
            vectors = _to_matrix(batch["vector"], queries_bc.value.shape[1])
            # Omit the query's squared norm, which does not affect the ranking.
            sq_distances = (
                np.square(vectors).sum(axis=1) - 2 * queries_bc.value @ vectors.T
            )
            sq_distances[query_ids[:, None] == ids] = np.inf
            rows = np.argpartition(sq_distances, min(k, len(ids)) - 1, axis=1)[:, :k]
            query_idx, match_idx = np.nonzero(
                np.isfinite(np.take_along_axis(sq_distances, rows, axis=1))
            )
            rows = rows[query_idx, match_idx]
            yield _build_match_batch(
                query_idx,
                query_idx,
                ids[rows],
                cells[rows],
                sq_distances[query_idx, rows],
            )

    return _select_top_k(map_batches(entries, search_batches, _MATCH_SCHEMA), k)


def _build_match_batch(*columns) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), ["query_id", "query_hash", "id", "cell", "distance"]
    )
