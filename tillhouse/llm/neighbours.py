"""Approximate nearest neighbour search by inner product, using a sharded inverted multi-index.

Codebooks are fitted on a bounded sample, and every vector is assigned to a cell. The cells are
concatenated and split into equal-sized shards, so a large cell spans several shards. Each query
probes its nearest cells, is routed only to their shards, and reranks their entries by exact score.

The search budget depends on the data, so it is calibrated: brute-force search provides the ground
truth for a sample of queries, and the budget is set high enough to reach the target recall on it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count_if,
    desc,
    exists,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm import arrays
from tillhouse.llm.documents import checkpoint_to_parquet
from tillhouse.llm.hashing import mix64
from tillhouse.llm.multi_index import Codebooks
from tillhouse.sources.literals import create_empty_df

# Limits the cell size table sent to tasks to about a million entries.
MAX_CENTROIDS = 1024

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATES_SCHEMA = "query_id long, vec_id long, cell long, score double"
_CELL_ENTRIES, _BLOCK_QUERIES = 16, 8192


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.95,
    sample_size: int = 20_000,
    calibration_queries: int = 200,
    shard_entries: int = 32_768,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` inner products found per query.

    ``vectors`` must have ``vec_id`` and ``embedding`` columns. Each row where ``is_query`` is true
    is searched against all other rows. Scores are exact doubles, and ties go to the smaller ID.
    ``recall`` is the fraction of true neighbours that the search must find for a sample of
    ``calibration_queries`` queries.

    A row is excluded if its ID is null, or its vector is null, all zeros or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by ID, keeping the
    lexicographically greatest vector. Other columns are ignored, and the result is empty if there
    are no queries.
    """
    spark = vectors.sparkSession
    valid_vectors = checkpoint_to_parquet(
        _select_valid_vectors(vectors, is_query), "vectors"
    )
    n_vectors, n_queries, n_dimensions = valid_vectors.agg(
        F.count("*"), count_if("is_query"), F.max(size("vector"))
    ).first()
    if not n_queries:
        return create_empty_df(spark, StructType.fromDDL(_RESULT_SCHEMA))
    padding = array_repeat(lit(0.0), n_dimensions - size("vector"))
    valid_vectors = valid_vectors.withColumn("vector", concat("vector", padding))
    queries = valid_vectors.filter("is_query")

    n_centroids = min(math.isqrt(n_vectors // _CELL_ENTRIES) + 1, MAX_CENTROIDS)
    codebooks = Codebooks.fit(
        _to_matrix(_sample_rows(valid_vectors, sample_size)), n_centroids
    )
    entry_schema = "vec_id long, vector array<double>, cell long"
    entries = checkpoint_to_parquet(
        valid_vectors.mapInArrow(partial(_file, codebooks), entry_schema), "multi-index"
    )
    index = _IndexMetadata(
        codebooks, _cell_sizes(entries, codebooks.cell_count), shard_entries
    )
    search_budget = _calibrate_search_budget(
        index, entries, _sample_rows(queries, calibration_queries), k, recall
    )

    # Blocks limit the number of queries per task. A shard is replicated to each block probing it.
    block = pmod(xxhash64("vec_id"), lit(math.ceil(n_queries / _BLOCK_QUERIES)))
    probe_schema = "vec_id long, vector array<double>, shard long, cells array<long>"
    probes = queries.repartition(spark.sparkContext.defaultParallelism, "vec_id")
    probes = probes.mapInArrow(
        partial(index.route, search_budget), probe_schema
    ).withColumn("block", block)
    probes = checkpoint_to_parquet(probes, "probes")
    probed_shards = probes.select("shard", "block").distinct()
    shards = entries.mapInArrow(index.place, f"{entry_schema}, shard long").join(
        probed_shards, "shard"
    )
    candidates = (
        probes.groupBy("shard", "block")
        .cogroup(shards.toDF(*shards.columns).groupBy("shard", "block"))
        .applyInArrow(
            lambda probes, shard: _rerank(k, probes, shard), _CANDIDATES_SCHEMA
        )
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _IndexMetadata:
    """Index metadata sent to every task: the codebooks and the layout of cells across shards."""

    codebooks: Codebooks
    sizes: np.ndarray
    shard_entries: int

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add a ``shard`` column by hashing each entry to a slot within its cell."""
        cell_offsets = arrays.sizes_to_offsets(self.sizes)
        for entries in batches:
            cells = entries["cell"].to_numpy()
            hashes = mix64(entries["vec_id"].to_numpy().view(np.uint64)).view(np.int64)
            slots = cell_offsets[cells] + hashes % self.sizes[cells]
            yield entries.append_column("shard", pa.array(slots // self.shard_entries))

    def route(
        self, search_budget: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per query and shard, listing the ``cells`` to probe in that shard."""
        cell_offsets = arrays.sizes_to_offsets(self.sizes)
        cell_sizes = self.sizes.tolist()
        for queries in filter(len, batches):
            for row, query in enumerate(_to_matrix(queries)):
                cells = np.sort(self.codebooks.probe(query, cell_sizes, search_budget))
                first_shards = cell_offsets[cells] // self.shard_entries
                shard_counts = (
                    (cell_offsets[cells + 1] - 1) // self.shard_entries
                    - first_shards
                    + 1
                )
                shards, list_offsets = np.unique(
                    arrays.concat_ranges(first_shards, shard_counts), return_index=True
                )
                cells_by_shard = pa.ListArray.from_arrays(
                    np.append(list_offsets, shard_counts.sum()),
                    np.repeat(cells, shard_counts),
                )
                query_copies = queries.select(["vec_id", "vector"]).take(
                    np.full(len(shards), row)
                )
                yield query_copies.append_column(
                    "shard", pa.array(shards)
                ).append_column("cells", cells_by_shard)


def _select_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    vector = col("vector")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return (
        vectors.select(
            col("vec_id").cast("long"),
            col("embedding").cast("array<double>").alias("vector"),
            is_query.alias("is_query"),
        )
        .filter(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.max(vector).alias("vector"), F.max("is_query").alias("is_query"))
    )


def _sample_rows(df: DataFrame, count: int) -> pa.Table:
    """Collect a deterministic pseudo-random sample of at most ``count`` rows."""
    return df.orderBy(xxhash64("vec_id"), "vec_id").limit(count).toArrow()


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)


def _file(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        cells = pa.array(codebooks.cells(_to_matrix(batch)))
        yield batch.select(["vec_id", "vector"]).append_column("cell", cells)


def _cell_sizes(entries: DataFrame, cell_count: int) -> np.ndarray:
    counts_by_cell = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(cell_count, np.int64)
    sizes[counts_by_cell["cell"].to_numpy()] = counts_by_cell["count"].to_numpy()
    return sizes


def _calibrate_search_budget(
    index: _IndexMetadata, entries: DataFrame, sample: pa.Table, k: int, recall: float
) -> int:
    """Return the number of entries a query must scan to reach the target ``recall``.

    The minimum is ``k + 1``, which allows for ``k`` neighbours plus the query itself.
    """
    query_ids = sample["vec_id"].to_numpy()
    queries = _to_matrix(sample)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _best(k, query_ids, queries, batch, [slice(None)] * len(query_ids))

    ground_truth = _select_top_k(
        entries.mapInArrow(brute_force_search, _CANDIDATES_SCHEMA), k
    ).toArrow()
    truth_query_ids = ground_truth["query_id"].to_numpy()
    truth_cells = ground_truth["cell"].to_numpy()
    cell_sizes = index.sizes.tolist()
    search_depths = [1]
    for query_id, query in zip(query_ids, queries, strict=True):
        remaining_by_cell = Counter(truth_cells[truth_query_ids == query_id].tolist())
        n_scanned = 0
        cells = index.codebooks.traverse(query)
        while remaining_by_cell:
            cell = next(cells)
            search_depths += [n_scanned + 1] * remaining_by_cell.pop(cell, 0)
            n_scanned += cell_sizes[cell]
    return max(int(np.quantile(search_depths, recall, method="higher")), k + 1)


def _rerank(k: int, probes: pa.Table, shard: pa.Table) -> pa.Table:
    if not len(probes) or not len(shard):
        return pa.table(_to_candidate_batch([], [], [], []))
    shard = shard.sort_by("cell")
    entry_cells = shard["cell"].to_numpy()

    def find_rows_in_cells(cells: pa.ListScalar) -> np.ndarray:
        starts, ends = (
            np.searchsorted(entry_cells, cells.values, side)
            for side in ("left", "right")
        )
        return arrays.concat_ranges(starts, ends - starts)

    rows_per_query = map(find_rows_in_cells, probes["cells"])
    return pa.table(
        _best(k, probes["vec_id"].to_numpy(), _to_matrix(probes), shard, rows_per_query)
    )


def _best(
    k: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    entries: pa.Table | pa.RecordBatch,
    rows_per_query: Iterable[np.ndarray | slice],
) -> pa.RecordBatch:
    """Return each query's top ``k`` entries among its candidate rows, excluding itself."""
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries)
    results = []
    for query_id, query, rows in zip(query_ids, queries, rows_per_query, strict=True):
        # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie.
        scores = np.einsum("ij,j->i", vectors[rows], query)
        candidate_ids = ids[rows]
        score_threshold = (
            np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
        )
        top_indices = np.flatnonzero(
            (scores >= score_threshold) & (candidate_ids != query_id)
        )
        top_indices = top_indices[
            np.lexsort((candidate_ids[top_indices], -scores[top_indices]))[:k]
        ]
        results.append(
            (
                np.full(len(top_indices), query_id),
                candidate_ids[top_indices],
                cells[rows][top_indices],
                scores[top_indices],
            )
        )
    return _to_candidate_batch(*map(np.concatenate, zip(*results, strict=True)))


def _to_candidate_batch(*columns: Sequence) -> pa.RecordBatch:
    column_types = {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "cell": pa.int64(),
        "score": pa.float64(),
    }
    return pa.record_batch(list(columns), schema=pa.schema(column_types))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k)
