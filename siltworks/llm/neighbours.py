"""Approximate cosine nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised with its own codebook, and the pair of centroids is the
vector's cell. A query uses a heap to probe cells in order of summed distance until it has enough
candidates, which are then reranked by exact cosine similarity. The search depth is calibrated
against brute-force search, since it depends on how clustered the vectors are.

Entries are partitioned into equal-sized pages, so a large cell spans many pages. Each task processes
one page and a bounded number of the queries that probe it.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    floor,
    forall,
    lit,
    pmod,
    xxhash64,
)

from siltworks.llm.broadcasts import broadcast_by_value
from siltworks.llm.rows import sample_by_hash, select_as
from siltworks.llm.words import find_runs, expand_spans
from siltworks.operators.frames import explode_range
from siltworks.operators.joins import broadcast_if_small
from siltworks.operators.keyed import top_n_per_key
from siltworks.scratch import pin_as_table

PAGE_ENTRIES = 4096

_ENTRIES_PER_CELL = 8
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 12
_ROWS_PER_BATCH = 4096
_QUERIES_PER_TASK = 2048
_CALIBRATION_QUERIES = 256

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the unit vectors."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the squared vector-to-centroid distances for each half, up to a per-vector constant."""
        halves = np.hsplit(
            _pad_or_truncate(_l2_normalise(vectors), 2 * self.first.shape[1]), 2
        )
        return [
            _centroid_distances(half, centroids)
            for half, centroids in zip(halves, (self.first, self.second))
        ]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = (
            distances.argmin(axis=1) for distances in self.distances(vectors)
        )
        return first * len(self.second) + second


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: stored `entries` (`vec_id`, `embedding`, `cell`, `page`), codebooks and cell sizes."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    page_entries: int

    def search(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` among at least `depth` candidates.

        Queries are cleaned by `filter_valid_vectors`. The entry with the query's own id is excluded.
        If there are at most `k` other entries, all are returned. Ties are broken by the smaller id.
        """
        return self._nearest(filter_valid_vectors(queries), k, depth).select(
            "query_id", "rank", "vec_id", "score"
        )

    def depth_for(self, recall: float, k: int) -> int:
        """Estimate how many entries a search must scan to reach the target `recall` at `k`.

        The ground truth comes from an exhaustive search for a fixed-size, hash-based sample of entries.
        """
        total = int(self.cell_sizes.sum())
        queries = pin_as_table(
            sample_by_hash(self.entries, "vec_id", total, _CALIBRATION_QUERIES)
        ).rows
        ground_truth = (
            self._nearest(queries, k, total)
            .groupBy("query_id")
            .agg(collect_list("cell").alias("cells"))
        )
        depths = []
        for query in (
            queries.join(ground_truth, col("vec_id") == col("query_id"))
            .select("embedding", "cells")
            .collect()
        ):
            first, second = self.codebooks.distances(np.array([query.embedding]))
            cell_distances = np.add.outer(first[0], second[0]).ravel()
            depths += [
                self.cell_sizes[cell_distances <= cell_distances[cell]].sum()
                for cell in query.cells
            ]
        return int(np.quantile(depths or [total], recall, method="higher"))

    def _nearest(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        layout = broadcast_by_value(
            queries.sparkSession, (self.codebooks, self.cell_sizes, self.page_entries)
        )
        probes = queries.select("vec_id", "embedding").mapInArrow(
            partial(_plan_probes, layout, max(depth, k + 1)),
            "query_id bigint, query array<double>, page bigint, cells array<bigint>",
        )
        probes = pin_as_table(probes).rows
        salt_counts = probes.groupBy("page").agg(
            ceil(count("*") / _QUERIES_PER_TASK).alias("lanes")
        )
        salt_counts = broadcast_if_small(*pin_as_table(salt_counts))
        salted_probes = probes.join(salt_counts, "page").withColumn(
            "lane", pmod(xxhash64("query_id"), col("lanes"))
        )
        replicated_entries = explode_range(
            self.entries.join(salt_counts, "page"), lit(0), col("lanes") - 1, "lane"
        )
        pages = (
            salted_probes.drop("lanes")
            .groupBy("page", "lane")
            .cogroup(replicated_entries.drop("lanes").groupBy("page", "lane"))
        )
        candidates = pages.applyInArrow(
            lambda page_probes, entries: _rerank(k, page_probes, entries),
            "query_id bigint, vec_id bigint, cell bigint, score double",
        )
        return top_n_per_key(
            candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and a double-precision `embedding` for rows with a finite, nonzero vector.

    Rows are dropped if the id is null or the vector is null, empty, zero or contains a null or
    non-finite value. Duplicate ids keep the vector that sorts first. Other columns are ignored.
    Vectors of different lengths are compared as if the shorter were zero-padded.
    """
    rows = select_as(
        vectors,
        vec_id=col("vec_id").cast("bigint"),
        embedding=col("embedding").cast("array<double>"),
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = rows.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def build_index(
    vectors: DataFrame,
    max_training_rows: int = 32_768,
    page_entries: int = PAGE_ENTRIES,
    seed: int = 0,
) -> MultiIndex:
    """Index the output of `filter_valid_vectors`, training codebooks on at most `max_training_rows` hash-sampled rows.

    Empty input produces an index whose searches return no rows.
    """
    spark = vectors.sparkSession
    valid_vectors, total = pin_as_table(filter_valid_vectors(vectors))
    sample = _l2_normalise(
        _to_matrix(
            sample_by_hash(valid_vectors, "vec_id", total, max_training_rows).toArrow()[
                "embedding"
            ]
        )
    )
    num_centroids = max(
        1, min(math.isqrt(total // _ENTRIES_PER_CELL), len(sample), _MAX_CENTROIDS)
    )
    halves = np.hsplit(
        _pad_or_truncate(sample, sample.shape[1] + sample.shape[1] % 2), 2
    )
    codebooks = Codebooks(*(_kmeans(half, num_centroids, seed) for half in halves))
    quantiser = broadcast_by_value(spark, codebooks)

    def assign_cells(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            yield batch.append_column(
                "cell", pa.array(quantiser.value.cells(_to_matrix(batch["embedding"])))
            )

    entries = pin_as_table(
        valid_vectors.mapInArrow(
            assign_cells, "vec_id bigint, embedding array<double>, cell bigint"
        )
    ).rows
    # Collects at most _MAX_CENTROIDS ** 2 rows, which also bounds the broadcast below.
    nonempty_cells = entries.groupBy("cell").count().toArrow().sort_by("cell")
    counts = nonempty_cells["count"].to_numpy()
    cell_sizes = np.zeros(num_centroids**2, np.int64)
    cell_sizes[nonempty_cells["cell"].to_numpy()] = counts
    cells = spark.createDataFrame(
        nonempty_cells.append_column("start", pa.array(np.cumsum(counts) - counts))
    )
    page = floor((col("start") + pmod(xxhash64("vec_id"), col("count"))) / page_entries)
    with_pages = entries.join(broadcast(cells), "cell").select(
        "vec_id", "embedding", "cell", page.alias("page")
    )
    return MultiIndex(with_pages, codebooks, cell_sizes, page_entries)


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.98
) -> DataFrame:
    """Index `vectors` and return each query's `k` nearest neighbours, with the search depth calibrated to `recall`."""
    index = build_index(vectors)
    return index.search(queries, k, index.depth_for(recall, k))


def iter_cells_by_distance(
    first_distances: np.ndarray, second_distances: np.ndarray
) -> Iterator[int]:
    """Lazily yield all cells in ascending order of the sum of their two centroid distances.

    With both halves sorted, a pair is pushed only after its predecessor in the row is popped, and a
    row starts only after the previous one has. The heap therefore holds at most one pair per row.
    """
    row_order = np.argsort(first_distances, kind="stable")
    column_order = np.argsort(second_distances, kind="stable")
    rows = first_distances[row_order].tolist()
    columns = second_distances[column_order].tolist()
    row_cells = (row_order * len(second_distances)).tolist()
    column_cells = column_order.tolist()
    heap = [(rows[0] + columns[0], 0, 0)]
    while heap:
        _, row, column = heapq.heappop(heap)
        yield row_cells[row] + column_cells[column]
        if column + 1 < len(columns):
            heapq.heappush(heap, (rows[row] + columns[column + 1], row, column + 1))
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(heap, (rows[row + 1] + columns[0], row + 1, 0))


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a zero-padded matrix of vectors, each scaled exactly by a power of two so squaring cannot overflow."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), lengths.max(initial=1)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return _rescale_rows(rows)


def _rescale_rows(rows: np.ndarray) -> np.ndarray:
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _pad_or_truncate(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, [(0, 0), (0, max(0, width - rows.shape[1]))])[:, :width]


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    rows = _rescale_rows(rows)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, num_centroids: int, seed: int) -> np.ndarray:
    if not len(points):
        return np.zeros((num_centroids, points.shape[1]))
    centroids = np.random.default_rng(seed).choice(points, num_centroids, replace=False)
    for _ in range(_KMEANS_ITERATIONS):
        chunks = np.array_split(points, math.ceil(len(points) / _ROWS_PER_BATCH))
        labels = np.concatenate(
            [_centroid_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.stack(
            [np.bincount(labels, coordinate, num_centroids) for coordinate in points.T],
            axis=1,
        )
        sizes = np.bincount(labels, minlength=num_centroids)[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _plan_probes(layout: Broadcast, depth: int, batches: Batches) -> Batches:
    """Yield one row per query and probed page, listing the cells to scan on that page."""
    codebooks, cell_sizes, page_entries = layout.value
    ends = np.cumsum(cell_sizes)
    sizes = cell_sizes.tolist()
    first_pages = (ends - cell_sizes) // page_entries
    page_counts = (ends - 1) // page_entries - first_pages + 1

    def select_cells(
        first_distances: np.ndarray, second_distances: np.ndarray
    ) -> np.ndarray:
        if depth >= ends[-1]:
            return np.flatnonzero(cell_sizes)
        cells, num_candidates = [], 0
        for cell in filter(
            sizes.__getitem__, iter_cells_by_distance(first_distances, second_distances)
        ):
            cells.append(cell)
            num_candidates += sizes[cell]
            if num_candidates >= depth:
                break
        return np.sort(cells)

    for queries in _slice_batches(batches):
        for row, distances in enumerate(
            zip(*codebooks.distances(_to_matrix(queries["embedding"])))
        ):
            cells = select_cells(*distances)
            pages = expand_spans(first_pages[cells], page_counts[cells])
            starts, _ = find_runs(pages)
            offsets = np.append(starts, len(pages)).astype(np.int32)
            cells_by_page = pa.ListArray.from_arrays(
                offsets, np.repeat(cells, page_counts[cells])
            )
            query = queries.take(np.full(len(starts), row))
            yield pa.record_batch(
                [*query.columns, pages[starts], cells_by_page],
                ["query_id", "query", "page", "cells"],
            )


def _rerank(k: int, probes: pa.Table, entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("vec_id")
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["embedding"])
    queries = _to_matrix(probes["query"])
    norms = np.linalg.norm(vectors, axis=1)
    query_norms = np.linalg.norm(queries, axis=1)
    query_ids = probes["query_id"].to_numpy()
    queries = _pad_or_truncate(queries, vectors.shape[1])
    results = []
    for query_id, query, norm, probed_cells in zip(
        query_ids, queries, query_norms, probes["cells"]
    ):
        rows = np.flatnonzero(
            np.isin(cells, probed_cells.values.to_numpy()) & (ids != query_id)
        )
        # Unlike a matrix product, this sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors[rows], query) / (norms[rows] * norm)
        candidates = np.flatnonzero(scores >= np.sort(scores)[-k:].min(initial=np.inf))
        top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[rows[top_k]],
                cells[rows[top_k]],
                scores[top_k],
            )
        )
    columns = (
        map(np.concatenate, zip(*results))
        if results
        else [ids[:0], ids[:0], cells[:0], norms[:0]]
    )
    return pa.table(list(columns), ["query_id", "vec_id", "cell", "score"])
