"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification of shingle sets.

Documents with identical shingle sets collapse into one node. Nodes that match in a band of MinHash
samples are candidates. Each node's samples are also hashed into a parity bitmap, its odd sketch
(Mitzenmacher, Pagh and Pham, 2014): shared samples cancel in the XOR of two sketches, so its
population count gives an accurate estimate at high similarity. Candidates that pass this filter
form clusters, and only their shingle sets are ever materialized or shuffled.

Within a cluster, pairs are compared in tiles of bounded size, first by sketch and then on the full
sets. A task emits one link per node rather than every matching pair. Large clusters take two passes:
a linear pass links most nodes to a few anchors, and a second compares the rest against all others.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from siltworks.llm.batches import small_batches
from siltworks.llm.rows import (
    DOCUMENT_KEY,
    document_key_columns,
    select_as,
    unnest_row,
    nest_row,
)
from siltworks.llm.words import (
    mix64,
    find_runs,
    expand_spans,
    split_words,
    split_text_batches,
)
from siltworks.operators.frames import coalesce_for_rows, union_all, explode_range
from siltworks.operators.graphs import connected_components
from siltworks.operators.joins import broadcast_if_small, lookup_join
from siltworks.operators.keyed import first_per_key, latest_per_key, top_n_per_key
from siltworks.scratch import MaterializedResult, Workspace, pin_as_table, workspace

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1024

# Probability that LSH banding misses a pair exactly at the threshold. The sketch filter has the same budget.
FALSE_NEGATIVE_RATE = 1e-6

# Approximate capacity of one side of a tile.
TILE_NODES = 1024
_TILE_SHINGLES = 1 << 20
_ANCHORS = 16

_MULTIPLIERS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLES_PER_CHUNK = 256
_LINKS_SCHEMA = "node bigint, label bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent < 100:
            raise ValueError(
                "Shingles need a word, and odd sketches suit similarities from 50 to 99 percent."
            )

    def banding(self) -> tuple[int, int]:
        """Return the band count and the largest band width that meets `FALSE_NEGATIVE_RATE` with the available samples."""
        bands_by_width = {
            width: math.ceil(
                math.log(FALSE_NEGATIVE_RATE)
                / math.log1p(-((self.percent / 100) ** width))
            )
            for width in range(1, 33)
        }
        width = max(
            width
            for width, num_bands in bands_by_width.items()
            if num_bands * width <= NUM_PERMUTATIONS
        )
        return bands_by_width[width], width

    def sketch_radius(self) -> int:
        """Return the Hamming distance that a pair at the threshold exceeds with probability at most `FALSE_NEGATIVE_RATE`.

        Each sample differs with probability 1 - similarity, and a differing sample flips two random bits.
        """
        set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

        def apply_bit_flip(probs: np.ndarray) -> np.ndarray:
            return np.roll(probs * (1 - set_bit_fraction), 1) + np.roll(
                probs * set_bit_fraction, -1
            )

        probs, match_prob = (set_bit_fraction == 0).astype(float), self.percent / 100
        for _ in range(NUM_PERMUTATIONS):
            probs = match_prob * probs + (1 - match_prob) * apply_bit_flip(
                apply_bit_flip(probs)
            )
        return int(np.searchsorted(np.cumsum(probs), 1 - FALSE_NEGATIVE_RATE))


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Fewer than `width` words form a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    counts = np.bincount(words.owners, minlength=len(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * width] = words.hashes()
    shingles = padded[:-width]
    for offset in range(1, width):
        shingles = mix64(shingles) + padded[offset : offset - width]
    shingles = mix64(shingles)
    starts = np.cumsum(counts + width) - (counts + width)
    sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + size]) for start, size in zip(starts, sizes)
    )
    return [hashes[find_runs(hashes)[0]] for hashes in sorted_shingles]


def minhash_samples(shingles: np.ndarray) -> np.ndarray:
    """Return a set's minimum under each of `NUM_PERMUTATIONS` permutations, hashed with the permutation index."""
    values = shingles.astype(np.uint32) | 1
    minima = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_CHUNK):
        np.minimum(
            minima,
            (values[start : start + _SHINGLES_PER_CHUNK, None] * _MULTIPLIERS).min(
                axis=0
            ),
            out=minima,
        )
    return mix64(np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << 32 | minima)


def odd_sketch(samples: np.ndarray) -> bytes:
    """Return the parity bitmap built by flipping one bit per sample."""
    counts = np.bincount(
        (samples % SKETCH_BITS).astype(np.int64), minlength=SKETCH_BITS
    )
    return np.packbits(counts & 1).tobytes()


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (smallest id in the connected component) and `kept` for every row.

    Texts are tokenized on ASCII whitespace with A-Z lowercased, and are never truncated. Null texts
    and texts without words match nothing. Rows with the same id and text get the same result. Null
    ids sort last, and ties between different texts with the same id in a component are broken
    deterministically. Other columns are ignored, and empty input returns no rows.
    """
    return _flag_near_duplicates(docs, similarity, tile_nodes).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows kept by `find_near_duplicates`, deduplicated by id and text unless they have no words."""
    flags = (
        _flag_near_duplicates(docs, similarity, TILE_NODES)
        .filter("n_shingles > 0")
        .groupBy(*DOCUMENT_KEY, "kept")
        .count()
    )
    duplicates = pin_as_table(flags.filter("not kept or count > 1").drop("count"))
    rows = lookup_join(
        nest_row(docs, **document_key_columns()),
        broadcast_if_small(*duplicates),
        DOCUMENT_KEY,
    )
    unique = rows.filter(col("kept").isNull())
    if duplicates.rows.filter("kept").isEmpty():
        return unnest_row(unique)
    return unnest_row(
        unique.unionByName(rows.filter("kept").dropDuplicates(list(DOCUMENT_KEY)))
    )


def _flag_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    texts = select_as(docs, **document_key_columns(), text=col("text"))
    signatures = texts.mapInArrow(
        partial(_compute_signatures, similarity),
        "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, bands array<bigint>, sketch binary",
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    with workspace(docs.sparkSession) as work, small_batches(docs.sparkSession):
        signatures, row_count = work.store(signatures)
        distinct = first_per_key(
            signatures.filter("n_shingles > 0"), ["digest"], DOCUMENT_KEY
        )
        nodes = work.store(
            distinct.withColumn("node", monotonically_increasing_id())
        ).rows
        clusters = connected_components(
            _find_candidate_links(work, nodes, similarity, tile_nodes)
        )
        members = _with_shingles(
            work,
            nodes.join(clusters.toDF("node", "cluster"), "node"),
            texts,
            similarity,
        )
        components = connected_components(
            _verify_candidate_links(work, members, similarity, tile_nodes)
        )
        digest_components = nodes.join(components, "node", "left").select(
            "digest", coalesce("component", "node").alias("component")
        )
        doc_components = lookup_join(
            signatures.drop("bands", "sketch"), digest_components, ["digest"]
        ).drop("digest")
        doc_components = work.store(coalesce_for_rows(doc_components, row_count)).rows
        canonical_docs = (
            doc_components.dropna(subset=["component"])
            .groupBy("component")
            .agg(F.min(sort_key).alias("first"))
        )
        canonical_key = coalesce("first", sort_key)
        flags = lookup_join(doc_components, canonical_docs, ["component"]).select(
            *DOCUMENT_KEY,
            "n_shingles",
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == sort_key).alias("kept"),
        )
        return pin_as_table(coalesce_for_rows(flags, row_count)).rows


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_bands, width = similarity.banding()
    for batch in split_text_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        samples = np.stack(list(map(minhash_samples, shingle_sets)))
        band_keys = (
            samples[:, : num_bands * width]
            .reshape(len(shingle_sets), num_bands, width)
            .sum(axis=2)
            .view(np.int64)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": list(map(len, shingle_sets)),
                "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "bands": list(band_keys),
                "sketch": list(map(odd_sketch, samples)),
            }
        )


def _find_candidate_links(
    work: Workspace, nodes: DataFrame, similarity: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    """Return links connecting all nodes that share an LSH bucket and pass the sketch filter.

    Buckets too large for one task are linked without filtering; their pairs are verified later, in tiles.
    """
    entries = nodes.select("node", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("label")
    )
    shared_buckets = work.store(buckets.filter("size > 1"))
    candidates = work.store(
        entries.join(broadcast_if_small(*shared_buckets), "bucket")
    ).rows
    with_sketches = candidates.filter(col("size") <= tile_nodes).join(
        nodes.select("node", "sketch"), "node"
    )
    grouped = with_sketches.groupBy("bucket").agg(
        sort_array(collect_list(struct("node", "sketch"))).alias("members")
    )
    screened_links = grouped.select("members").mapInArrow(
        partial(_screen_buckets, similarity.sketch_radius()), _LINKS_SCHEMA
    )
    return screened_links.union(
        candidates.filter(col("size") > tile_nodes).select("node", "label")
    )


def _screen_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        nodes = members.field("node").to_numpy()
        sketches = _sketch_matrix(members.field("sketch"))
        labels = nodes.copy()
        for unvisited in np.split(
            np.arange(len(nodes)),
            np.cumsum(batch["members"].value_lengths().to_numpy()),
        ):
            stack = []
            while len(unvisited) > (not stack):
                if not stack:
                    stack, unvisited = [unvisited[0]], unvisited[1:]
                current = stack.pop()
                in_radius = _within_hamming_radius(
                    radius, sketches[current], sketches[unvisited]
                )
                labels[unvisited[in_radius]] = labels[current]
                stack.extend(unvisited[in_radius])
                unvisited = unvisited[~in_radius]
        yield pa.record_batch({"node": nodes, "label": labels}).filter(nodes != labels)


def _with_shingles(
    work: Workspace, members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> MaterializedResult:
    """Materialize `cluster`, `node`, `n_shingles`, `sketch` and `shingles` for each cluster member."""
    candidates = work.store(
        members.select(*DOCUMENT_KEY, "cluster", "node", "n_shingles", "sketch")
    )
    # A row with a sketch is about three times the size of a narrow row.
    candidate_texts = lookup_join(
        texts,
        broadcast_if_small(candidates.rows, 3 * candidates.counted),
        DOCUMENT_KEY,
        "inner",
    )

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingle_sets = [
                hashes.tobytes()
                for hashes in build_shingle_sets(
                    batch["text"], similarity.shingle_words
                )
            ]
            yield batch.drop_columns(["text"]).append_column(
                "shingles", pa.array(shingle_sets, pa.binary())
            )

    deduplicated = candidate_texts.dropDuplicates(["node"]).select(
        "cluster", "node", "n_shingles", "sketch", "text"
    )
    schema = (
        "cluster bigint, node bigint, n_shingles bigint, sketch binary, shingles binary"
    )
    return work.store(deduplicated.mapInArrow(compute_shingles, schema))


def _verify_candidate_links(
    work: Workspace,
    candidates: MaterializedResult,
    similarity: SimilarityConfig,
    tile_nodes: int,
) -> DataFrame:
    """Return links that give each cluster's connected components under exact Jaccard similarity."""
    members, row_count = candidates
    link_tile = partial(_link_tile, similarity.percent, similarity.sketch_radius())

    def compute_links(tiles: DataFrame) -> DataFrame:
        rows = tiles.select(
            "cluster", "tile", "node", "label", "asks", "answers", "sketch", "shingles"
        )
        return rows.groupBy("cluster", "tile").applyInArrow(
            lambda tile: link_tile(tile), f"cluster bigint, {_LINKS_SCHEMA}"
        )

    def count_partitions(condition: Column) -> Column:
        shingles = F.sum(when(condition, col("n_shingles")))
        required = ceil(
            greatest(count_if(condition) / tile_nodes, shingles / _TILE_SHINGLES)
        )
        return least(required, count_if(condition))

    def assign_partition(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    true_lit, false_lit = lit(True), lit(False)
    sizes = work.store(
        coalesce_for_rows(
            members.groupBy("cluster").agg(count_partitions(true_lit).alias("parts")),
            row_count,
        ),
        col("parts") > 1,
    )
    members = lookup_join(members, sizes.rows, ["cluster"], "inner")
    tiles = members.withColumn("tile", assign_partition("parts"))
    role_columns = {"label": col("node"), "asks": true_lit, "answers": true_lit}
    if not sizes.counted:
        return compute_links(tiles.withColumns(role_columns)).drop("cluster")

    large_clusters = members.filter("parts > 1")
    anchors = top_n_per_key(large_clusters, ["cluster"], ["node"], _ANCHORS, "place")
    replicated_anchors = explode_range(
        anchors, lit(0), col("parts") - 1, "tile"
    ).filter(col("tile") != assign_partition("parts"))
    first_pass_links = work.store(
        compute_links(union_all([tiles, replicated_anchors]).withColumns(role_columns))
    ).rows

    labels = first_pass_links.groupBy("cluster", "node").agg(
        F.min("label").alias("label")
    )
    core_labels = latest_per_key(
        labels.groupBy("cluster", "label").count(), ["cluster"], ["count", "label"]
    )
    with_core = lookup_join(
        labels,
        core_labels.select("cluster", col("label").alias("core")),
        ["cluster"],
        "inner",
    )
    non_core_flags = work.store(
        coalesce_for_rows(
            with_core.selectExpr("node", "label", "label != core as loose"), row_count
        )
    )
    large_clusters = large_clusters.join(broadcast_if_small(*non_core_flags), "node")
    non_core_sizes = work.store(
        coalesce_for_rows(
            large_clusters.groupBy("cluster").agg(
                count_partitions(col("loose")).alias("loose_parts")
            ),
            row_count,
        )
    )
    large_clusters = lookup_join(
        large_clusters, broadcast_if_small(*non_core_sizes), ["cluster"], "inner"
    )
    query_side = explode_range(
        large_clusters.filter("loose"), lit(0), col("parts") - 1, "other"
    ).withColumns(
        {
            "tile": assign_partition("loose_parts") * col("parts") + col("other"),
            "asks": true_lit,
            "answers": false_lit,
        }
    )
    target_side = explode_range(
        large_clusters, lit(0), col("loose_parts") - 1, "other"
    ).withColumns(
        {
            "tile": col("other") * col("parts") + assign_partition("parts"),
            "asks": false_lit,
            "answers": true_lit,
        }
    )
    return first_pass_links.union(
        compute_links(query_side.unionByName(target_side))
    ).drop("cluster")


def _link_tile(percent: int, radius: int, tile: pa.Table) -> pa.Table:
    """Compare each query node with target nodes that have a different label, merging matches under the lowest label."""
    shingle_sets = [
        np.frombuffer(buffer, np.uint64) for buffer in tile["shingles"].to_pylist()
    ]
    sizes = np.array(list(map(len, shingle_sets)))
    starts = np.cumsum(sizes) - sizes
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    in_query = np.zeros(len(encoded.dictionary), bool)
    sketches = _sketch_matrix(tile["sketch"])
    labels = tile["label"].to_numpy().copy()
    targets = np.flatnonzero(tile["answers"].to_numpy())
    for node in np.flatnonzero(tile["asks"].to_numpy()):
        candidates = targets[labels[targets] != labels[node]]
        candidates = candidates[
            _within_hamming_radius(radius, sketches[node], sketches[candidates])
        ]
        if not len(candidates):
            continue
        query_codes = codes[starts[node] : starts[node] + sizes[node]]
        lengths = sizes[candidates]
        in_query[query_codes] = True
        hits = in_query[codes[expand_spans(starts[candidates], lengths)]]
        in_query[query_codes] = False
        overlap = np.add.reduceat(hits, np.cumsum(lengths) - lengths, dtype=np.int64)
        merged = labels[
            np.append(
                candidates[
                    100 * overlap >= percent * (len(query_codes) + lengths - overlap)
                ],
                node,
            )
        ]
        labels[np.isin(labels, merged)] = merged.min()
    return pa.table({"cluster": tile["cluster"], "node": tile["node"], "label": labels})


def _sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(
        -1, SKETCH_BITS // 64
    )


def _within_hamming_radius(
    radius: int, sketch: np.ndarray, others: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(others ^ sketch).sum(axis=1) <= radius
