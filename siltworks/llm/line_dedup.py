"""Corpus-wide removal of exact and near-duplicate lines.

A line is normalised to its lower-cased runs of letters and digits. Lines are linked if their word-level
edit distance is small enough, and only the first occurrence in each connected component is kept.

A line's SimHash (Charikar, 2002) is split into blocks: by the pigeonhole principle, two lines whose
hashes differ in fewer bits than there are blocks share at least one block. Lines are bucketed by block
and first compared with the line with the lowest hash in their bucket, which resolves a large cluster of
near-duplicates in linear time. An exact join on word segments then finds all similar pairs that are
still in different clusters, regardless of their hashes. Everything runs in the JVM.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    explode,
    expr,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    lpad,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from siltworks.llm.rows import (
    DOCUMENT_KEY,
    document_key_columns,
    select_as,
    unnest_row,
    nest_row,
)
from siltworks.llm.segments import (
    allowed_edits,
    index_segments,
    is_candidate_pair,
    compute_line_signatures,
)
from siltworks.operators.frames import coalesce_for_rows, with_columns_once
from siltworks.operators.graphs import connected_components
from siltworks.operators.joins import broadcast_if_small, lookup_join
from siltworks.scratch import MaterializedResult, Workspace, pin_as_table, workspace

TILE_LINES = 512

_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
_OCCURRENCE_KEYS = [*DOCUMENT_KEY, "line_number"]

# One sum accumulates the votes for several bits, packed into lanes of a double's mantissa. Integer sums
# would be several times slower, because every addition is checked for overflow.
_EXACT_BITS = 52
_NARROW_LANE, _WIDE_LANE = 13, 26

# Chunk size, in words, for the initial comparison of two lines.
_WORDS_PER_CHUNK = 32


@dataclass(frozen=True)
class LineMatchConfig:
    """Matching settings: lines are duplicates if their word-level edit similarity is at least `percent`.

    The SimHash has `blocks` blocks of `block_bits` bits. These only affect how early a match is found, not the result.
    """

    percent: int = 80
    blocks: int = 6
    block_bits: int = 26

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and self.blocks > 0
            and 0 < self.block_bits <= _EXACT_BITS
        ):
            raise ValueError(
                f"Give a percentage, at least one block, and 1 to {_EXACT_BITS} bits for each."
            )


def normalised_words(line: Column) -> Column:
    """Return a line's runs of letters and digits, lower-cased."""
    return array_remove(split(lower(line), _WORD_SEPARATOR), "")


def compute_line_simhashes(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `line_number`, the hash `line`, `length` and `blocks` for each line with words.

    Each distinct word is weighted by its length, so that short common words do not make all long
    lines look similar. Long lines need wider lanes for their votes; lane width does not affect the hash.
    """
    texts = select_as(docs, **document_key_columns(), text=col("text"))
    line_cols = [
        *DOCUMENT_KEY,
        posexplode(split("text", "\n")).alias("line_number", "content"),
    ]
    # Lower-casing never doubles a line's byte length.
    byte_limit = 2**_NARROW_LANE // 2
    short_lines = texts.select(line_cols).filter(octet_length("content") < byte_limit)
    long_lines = (
        texts.filter(octet_length("text") >= byte_limit)
        .select(line_cols)
        .filter(octet_length("content") >= byte_limit)
    )
    return _compute_simhashes(short_lines, config, _NARROW_LANE).union(
        _compute_simhashes(long_lines, config, _WIDE_LANE)
    )


def _compute_simhashes(
    lines: DataFrame, config: LineMatchConfig, lane_bits: int
) -> DataFrame:
    """Hash lines whose words total under 2 ** `lane_bits` bytes. Repartitioning first avoids shuffling the votes."""
    blocks_per_hash = _EXACT_BITS // config.block_bits
    hash_indices = range(math.ceil(config.blocks / blocks_per_hash))
    bits = range(lane_bits - 1, -1, -1)
    lane_mask = sum(1 << start for start in range(0, _EXACT_BITS, lane_bits))
    group_cols = [*_OCCURRENCE_KEYS, "line", "length"]
    tokenized = lines.repartition(*_OCCURRENCE_KEYS).withColumn(
        "words", normalised_words(col("content"))
    )
    keyed = tokenized.withColumns({"line": xxhash64("words"), "length": size("words")})
    word_hashes = keyed.select(
        *group_cols, explode(array_distinct("words")).alias("word")
    ).select(
        *group_cols,
        octet_length("word").cast("double").alias("weight"),
        *(
            xxhash64("word", lit(hash_idx)).alias(f"hash_{hash_idx}")
            for hash_idx in hash_indices
        ),
    )
    # The sums are never null. Marking them non-nullable keeps the generated code small enough for the JVM to compile.
    votes = word_hashes.groupBy(*group_cols).agg(
        # After adding this bias, the top bit of each lane indicates whether its votes are a majority.
        expr(
            f"nvl(({2 ** (lane_bits - 1) - 1}D - floor(sum(weight) / 2)) * {lane_mask}, 0)"
        ).alias("bias"),
        *(
            expr(
                f"nvl(sum((hash_{hash_idx} >> {bit} & {lane_mask}) * weight), 0)"
            ).alias(f"votes_{hash_idx}_{bit}")
            for hash_idx in hash_indices
            for bit in bits
        ),
    )

    def pack_majority_bits(hash_idx: int) -> Column:
        bit_exprs = (
            f"((floor(votes_{hash_idx}_{bit} + bias) >> {lane_bits - 1} & {lane_mask}) << {bit})"
            for bit in bits
        )
        return expr(" | ".join(bit_exprs))

    def extract_block(block_idx: int) -> Column:
        hash_idx, offset = divmod(block_idx, blocks_per_hash)
        return shiftright(
            col("simhash")[hash_idx], offset * config.block_bits
        ).bitwiseAND(2**config.block_bits - 1)

    hashed = with_columns_once(
        votes, array(*map(pack_majority_bits, hash_indices)).alias("simhash")
    )
    return hashed.select(
        *group_cols, array(*map(extract_block, range(config.blocks))).alias("blocks")
    )


def find_duplicate_lines(
    docs: DataFrame,
    config: LineMatchConfig = LineMatchConfig(),
    tile_lines: int = TILE_LINES,
) -> MaterializedResult:
    """Return the materialized `doc_id`, `text_hash` and 0-based `line_number` of each duplicate of an earlier line."""
    with workspace(docs.sparkSession) as work:
        occurrences = work.store(compute_line_simhashes(docs, config)).rows
        lines = work.store(occurrences.groupBy("line", "length", "blocks").count()).rows
        encoded_lines = work.store(_encode_line_words(docs, config)).rows
        clusters = _LineClusterer(
            work,
            lines,
            encoded_lines,
            work.store(compute_line_signatures(encoded_lines)).rows,
            config,
            tile_lines,
        ).groups()
        duplicates = lines.join(broadcast_if_small(*clusters), "line", "left").filter(
            "count > 1 or group is not null"
        )
        duplicates = work.store(
            duplicates.select("line", coalesce("group", "line").alias("group"))
        )
        members = occurrences.join(broadcast_if_small(*duplicates), "line").select(
            "group", *_OCCURRENCE_KEYS
        )
        members, num_members = work.store(members)
        first_occurrences = members.groupBy("group").agg(
            F.min(_occurrence_order()).alias("stays")
        )
        joined = lookup_join(members, first_occurrences, ["group"], "inner")
        return pin_as_table(
            coalesce_for_rows(
                joined.filter(_occurrence_order() != col("stays")).select(
                    *_OCCURRENCE_KEYS
                ),
                num_members,
            )
        )


def _occurrence_order() -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), *_OCCURRENCE_KEYS)


def remove_duplicate_lines(
    docs: DataFrame,
    config: LineMatchConfig = LineMatchConfig(),
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Return every row with duplicate lines removed from `text` and their line numbers in `removed_lines`.

    Lines are split on line feeds and may be of any length. The occurrence with the smallest `doc_id`
    (nulls last) and then the smallest line number is kept; a hash breaks ties between different texts
    with the same id. Lines without letters or digits are always kept, so null and empty texts are unchanged.
    A text with all its lines removed becomes empty. Rows with the same id and text count as one document
    and get the same result. Other columns pass through, and empty input produces empty output.
    """
    duplicates = find_duplicate_lines(docs, config, tile_lines)
    removed_by_doc = duplicates.rows.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("line_number")).alias("removed")
    )
    joined = lookup_join(
        nest_row(docs, **document_key_columns()),
        broadcast_if_small(removed_by_doc, duplicates.counted),
        DOCUMENT_KEY,
    )
    has_duplicates = col("removed").isNotNull()
    joined = with_columns_once(
        joined, when(has_duplicates, split("row.text", "\n")).alias("lines")
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduplicated_text = array_join(
        transform(retained_indices, lambda idx: col("lines")[idx]), "\n"
    )
    text = when(has_duplicates, deduplicated_text).otherwise(col("row.text"))
    return unnest_row(joined, text=text, removed_lines=coalesce("removed", array()))


def _allows_edits(length: Column, config: LineMatchConfig) -> Column:
    """Check whether a line can have near-duplicates: one inserted word must stay within the similarity threshold."""
    return length.cast("bigint") * (100 - config.percent) >= config.percent


def _encode_line_words(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each distinct `line` long enough for fuzzy matching, with its `words` hashed to integers below 2 ** 20."""
    lines = docs.select(explode(split("text", "\n")).alias("content"))
    lines = with_columns_once(lines, normalised_words(col("content")).alias("words"))
    word_ids = transform("words", lambda word: pmod(xxhash64(word), 2**20).cast("int"))
    eligible_lines = lines.filter(_allows_edits(size("words"), config))
    return select_as(
        eligible_lines, line=xxhash64("words"), words=word_ids
    ).dropDuplicates(["line"])


def _edit_distance_upper_bound(left_col: str, right_col: str) -> Column:
    """Return an upper bound on the edit distance of two string-encoded lines by summing per-chunk distances.

    This takes linear time, whereas the exact distance is quadratic in the length, even with a low threshold.
    """

    def compute_chunk_distance(left: Column, right: Column) -> Column:
        non_null_chunks = (coalesce(chunk, lit("")) for chunk in (left, right))
        return when(left == right, 0).otherwise(levenshtein(*non_null_chunks))

    chunks = (
        regexp_extract_all(column, lit(f".{{1,{_WORDS_PER_CHUNK}}}"), 0)
        for column in (left_col, right_col)
    )
    return aggregate(
        zip_with(*chunks, compute_chunk_distance),
        lit(0),
        lambda acc, distance: acc + distance,
    )


@dataclass(frozen=True)
class _LineClusterer:
    """Clusters distinct `lines` using the word ids (`worded`) and signatures (`outlined`) of those that allow edits."""

    work: Workspace
    lines: DataFrame
    worded: DataFrame
    outlined: DataFrame
    match: LineMatchConfig
    tile_lines: int

    def groups(self) -> MaterializedResult:
        """Return `line` and its cluster id `group` for each line that has a near-duplicate."""
        index = index_segments(self.work, self.worded, self.match.percent)
        clusters = self._connected(
            *self._confirmed(self._bucket_pairs().union(index.crowd_pairs()))
        )
        num_words = self.outlined.agg(F.sum("length")).first()[0] or 0
        candidates = index.scattered_pairs(num_words)
        for side in "ab":
            cluster_lookup = broadcast_if_small(
                clusters.rows.toDF(side, f"{side}_group"), clusters.counted
            )
            candidates = candidates.join(cluster_lookup, side, "left")
        cross_cluster_pairs = candidates.filter(
            "nvl(a_group, a) != nvl(b_group, b)"
        ).select("a", "b")
        new_edges, num_new_edges = self._confirmed(
            cross_cluster_pairs.union(
                index.open_pairs(num_words, self.outlined, clusters, self.tile_lines)
            )
        )
        return (
            self._connected(
                clusters.rows.union(new_edges), clusters.counted + num_new_edges
            )
            if num_new_edges
            else clusters
        )

    def _bucket_pairs(self) -> DataFrame:
        """Pair each line with the lowest line hash in each of its SimHash block buckets."""
        eligible_lines = self.lines.filter(_allows_edits(col("length"), self.match))
        blocks = eligible_lines.select(
            "line", posexplode("blocks").alias("number", "block")
        )
        entries = blocks.select("line", xxhash64("number", "block").alias("bucket"))
        agg_exprs = [
            count("*").alias("size"),
            F.min("line").alias("lowest"),
            F.max("line").alias("highest"),
        ]
        buckets = entries.groupBy("bucket").agg(*agg_exprs).filter("size > 1")
        buckets, num_large_buckets = self.work.store(buckets, col("size") > 2)
        # Buckets of size two need no join, as their min and max are their only lines.
        members = entries.join(
            broadcast_if_small(
                buckets.filter("size > 2").drop("highest"), num_large_buckets
            ),
            "bucket",
        )
        size_two_pairs = buckets.filter("size = 2").select("lowest", "highest")
        return (
            members.filter("line != lowest")
            .select("lowest", "line")
            .union(size_two_pairs)
        )

    def _connected(self, edges: DataFrame, num_edges: int) -> MaterializedResult:
        return self.work.store(
            coalesce_for_rows(
                connected_components(edges).toDF("line", "group"), num_edges
            )
        )

    def _confirmed(self, pairs: DataFrame) -> MaterializedResult:
        """Return the candidate pairs whose word-level edit distance is within the threshold.

        Pairs whose signatures already differ by more than that are pruned before their words are fetched.
        """
        pairs = select_as(
            pairs.toDF("a", "b"), a_line=least("a", "b"), b_line=greatest("a", "b")
        ).distinct()
        signatures = self.outlined.select("line", struct("length", "marks"))
        for side in "ab":
            pairs = lookup_join(
                pairs, signatures.toDF(f"{side}_line", side), [f"{side}_line"], "inner"
            )
        max_edits = allowed_edits(greatest("a.length", "b.length"), self.match.percent)
        candidates = pairs.filter(
            (max_edits > 0) & is_candidate_pair(self.match.percent)
        )
        pairs = self.work.store(
            select_as(candidates, a=col("a_line"), b=col("b_line"), edits=max_edits)
        )
        if not pairs.counted:
            return MaterializedResult(pairs.rows.drop("edits"), 0)
        joined = pairs.rows
        line_strings = self._spelled(pairs)
        for side in "ab":
            joined = joined.join(line_strings.toDF(side, f"{side}_words"), side)
        # Try tighter bounds first: runtime grows with the bound, and most similar lines are well within it.
        distance_checks = (
            f"levenshtein(a_words, b_words, {bound}) >= 0"
            for bound in ("edits >> 5", "edits >> 2", "edits")
        )
        is_definite_match = _edit_distance_upper_bound("a_words", "b_words") <= col(
            "edits"
        )
        matches = joined.filter(
            is_definite_match | expr(" or ".join(distance_checks))
        ).select("a", "b")
        return self.work.store(coalesce_for_rows(matches, pairs.counted))

    def _spelled(self, pairs: MaterializedResult) -> DataFrame:
        """Encode each line in `pairs` with one character per word, so that Levenshtein distance counts word edits."""
        line_ids = broadcast_if_small(
            pairs.rows.select(explode(array("a", "b")).alias("line")), 2 * pairs.counted
        )
        lines = self.worded.join(line_ids, "line", "left_semi")

        def to_code_point(word_id: Column) -> Column:
            # Map to one of the 2 ** 20 code points above U+FFFF.
            return lpad(F.hex(word_id + 2**16), 8, "0")

        line_string = decode(
            unhex(array_join(transform("words", to_code_point), "")), "UTF-32"
        )
        return self.work.store(
            coalesce_for_rows(
                lines.select("line", line_string.alias("words")), pairs.counted
            )
        ).rows
