"""Generate all candidate pairs of lines that may be within a small word-level edit distance.

If k edits turn a line into one of equal or shorter length, at least one of any k + 1 disjoint segments is
unchanged and appears as an n-gram of the other line (Li, Deng, Wang and Feng, "Pass-Join", 2011).
Each line is split into slightly more segments than that, and the k + 1 rarest are used as probes and
joined against the n-grams of all lines. The choice of probes affects only the cost, not the result.

Lines that share a long passage must use it as a probe, which creates a hot bucket (a `crowd`). If many
of its lines differ, prefix filtering is applied: with words sorted by ascending frequency, two similar
lines share one of their first k + 1 words (Chaudhuri, Ganti and Kaushik, 2006). Those lines are then
joined on their rare words rather than on the shared passage.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from siltworks.llm.passes import Pass, passes_for
from siltworks.operators.frames import (
    coalesce_for_rows,
    union_all,
    with_columns_once,
    explode_range,
)
from siltworks.operators.joins import broadcast_if_small, lookup_join
from siltworks.scratch import MaterializedResult, Workspace

_SPARE_SEGMENTS = 2

# Segments with at most _RARE occurrences are not worth ranking. More than _CROWD equal probes form a hot bucket.
_RARE, _CROWD = 3, 32

# Number of 64-bit integers in a line's bitmap signature (`marks`). Each word sets one bit.
_SIGNATURE_SIZE = 8

# Maximum words per task for a shuffle hash join, because the hash table of probes cannot spill to disk.
_HASHED_WORDS = 2_000_000

# A word is frequent in a hot bucket if it appears in more than 1 / _FREQUENCY_THRESHOLD of its lines.
_FREQUENCY_THRESHOLD = 128

# Approximate lines per word-counting batch (`pool`), enough for a frequent word to appear several times.
_POOLED_LINES = 4 * _FREQUENCY_THRESHOLD

# Maximum occurrences of a word within one line that are encoded as distinct tokens.
_REPEATS = 8

_MEMBER_COLUMNS = ("line", "probes", "group", "length", "marks")


def allowed_edits(length: Column, percent: int) -> Column:
    """Return the maximum word edit distance for `percent` similarity, given the length of the longer line."""
    return floor(length.cast("bigint") * (100 - percent) / 100).cast("int")


def compute_line_signatures(lines: DataFrame) -> DataFrame:
    """Return each `line` with its `length` and the bitmap signature (`marks`) of its `words`."""
    words = lines.select("line", explode("words").alias("word"))
    bitmaps = (
        expr(
            f"bit_or(if((word >> 6) % {_SIGNATURE_SIZE} = {n}, 1L << (word & 63), 0L))"
        )
        for n in range(_SIGNATURE_SIZE)
    )
    return words.groupBy("line").agg(
        count("*").cast("int").alias("length"), array(*bitmaps).alias("marks")
    )


def is_candidate_pair(percent: int) -> Column:
    """Return a predicate that is true where the signatures of `a` and `b` do not rule out a match.

    Each bit missing from the other signature represents a word that requires an edit. The shorter
    line also needs insertions to make up the length difference.
    """
    max_length = greatest("a.length", "b.length")

    def is_within_edit_limit(side: str, other_side: str) -> Column:
        missing_bits = expr(
            " + ".join(
                f"bit_count({side}.marks[{n}] & ~{other_side}.marks[{n}])"
                for n in range(_SIGNATURE_SIZE)
            )
        )
        return missing_bits + max_length - col(f"{side}.length") <= allowed_edits(
            max_length, percent
        )

    return is_within_edit_limit("a", "b") & is_within_edit_limit("b", "a")


@dataclass(frozen=True)
class SegmentIndex:
    """Probe index for `lines`: all segments not in `common`, plus the selected common segments.

    Selected segments are in `crowded` if they belong to a hot bucket, and in `scattered` otherwise. Each
    hot bucket is looked up only once, through its row in `crowds`, and is identified by its shortest line.
    """

    work: Workspace
    lines: DataFrame
    percent: int
    common: DataFrame
    scattered: DataFrame
    crowds: DataFrame
    crowded: MaterializedResult
    _found: list[DataFrame] = field(default_factory=list)

    def crowd_pairs(self) -> DataFrame:
        """Pair each line with its hot bucket's lowest-id line and shortest line, which has the least unshared text."""
        anchors = explode(array("lowest", "crowd")).alias("anchor")
        return self.crowded.rows.select(anchors, "line").filter("line != anchor")

    def scattered_pairs(self, words: int) -> DataFrame:
        """Pair each probe outside the hot buckets with lines that contain it at an offset within the edit limit."""
        return self._matches(words).filter("not crowded").select("a", "b")

    def open_pairs(
        self,
        words: int,
        signatures: DataFrame,
        groups: MaterializedResult,
        tile_lines: int,
    ) -> DataFrame:
        """Pair each probing line with candidates from other `groups` in its hot bucket, using a tiled join.

        Lines in a bucket's largest group are never compared with each other, so an already merged group takes
        linear time. If the remaining lines exceed one tile, only lines that share a rare word are compared.
        """
        if not self.crowded.counted:
            return self.crowd_pairs()
        members, member_count = self._members(words, signatures, groups, tile_lines)
        group_sizes = members.groupBy("key", "group").agg(
            count("*").alias("held"), count_if("probes").alias("probing")
        )
        key_stats = group_sizes.groupBy("key").agg(
            F.max(struct("probing", "held", "group")).alias("core"),
            *(F.sum(name).alias(name) for name in ("probing", "held")),
        )
        key_stats = key_stats.filter("probing > 0 and held > core.held")
        members = self.work.store(
            coalesce_for_rows(
                lookup_join(members, key_stats, ["key"], "inner"), member_count
            )
        ).rows

        def join_tiles(
            probe_filter: str,
            candidate_filter: str,
            probe_count_sql: str,
            candidate_count_sql: str,
        ) -> DataFrame:
            grid_shape = {
                "rows": ceil(expr(probe_count_sql) / tile_lines),
                "columns": ceil(expr(candidate_count_sql) / tile_lines),
            }
            with_grid = members.withColumns(grid_shape)
            probes = _assign_tiles(
                with_grid.filter("probes").filter(probe_filter), "rows", "columns", "a"
            )
            candidates = _assign_tiles(
                with_grid.filter(candidate_filter), "columns", "rows", "b"
            )
            pairs = probes.join(candidates.hint("merge"), ["key", "rows", "columns"])
            pair_filter = (
                expr("a.group != b.group")
                & _longer_first()
                & is_candidate_pair(self.percent)
            )
            return pairs.filter(
                pair_filter & _may_be_first_shared(self.percent)
            ).select("a.line", "b.line")

        non_core_pairs = join_tiles(
            "group != core.group", "true", "probing - core.probing", "held"
        )
        return non_core_pairs.union(
            join_tiles(
                "group = core.group",
                "group != core.group",
                "core.probing",
                "held - core.held",
            )
        )

    def _matches(self, words: int) -> DataFrame:
        """Return all probe matches, computed once: line `b` contains a probe of line `a`, or of hot bucket `a` if `crowded`."""
        if not self._found:
            passes = passes_for(words)
            num_tasks = len(passes) * int(
                self.lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            method = "shuffle_hash" if words <= num_tasks * _HASHED_WORDS else "merge"
            self._found.extend(
                [
                    self.work.store(self._matches_of(part, method)).rows
                    for part in passes
                ]
            )
        return union_all(self._found)

    def _matches_of(self, part: Pass, method: str) -> DataFrame:
        rare_segments = (
            _split_into_segments(self.lines, self.percent)
            .filter(part.takes("ends"))
            .join(self.common, "key", "left_anti")
        )
        probes = rare_segments.unionByName(
            union_all([self.scattered, self.crowds]).filter(part.takes("ends"))
        )
        ngrams = _runs(self.lines, self.percent).filter(part.takes("ends"))
        matches = probes.alias("a").hint(method).join(ngrams.alias("b"), "key")
        min_edits = expr(
            "abs(a.start - b.start) + abs(a.length - a.start - b.length + b.start)"
        )
        position_filter = _longer_first() & (
            min_edits <= allowed_edits(col("a.length"), self.percent)
        )
        # A hot bucket's probe has a null start and the length of the bucket's longest line.
        is_hot_bucket = col("a.start").isNull()
        matches = matches.filter(
            when(is_hot_bucket, expr("a.length >= b.length")).otherwise(position_filter)
        )
        return matches.select("a.line", "b.line", is_hot_bucket).toDF(
            "a", "b", "crowded"
        )

    def _members(
        self,
        words: int,
        signatures: DataFrame,
        groups: MaterializedResult,
        tile_lines: int,
    ) -> MaterializedResult:
        """Return the lines of hot buckets that span multiple groups, with one row per line and join `key`."""
        matched_lines = (
            self._matches(words)
            .filter("crowded")
            .selectExpr("a as crowd", "b as line", "false as probes")
        )
        members = matched_lines.union(
            self.crowded.rows.select("crowd", "line", lit(True))
        )
        members = members.groupBy("crowd", "line").agg(F.max("probes").alias("probes"))
        members = members.join(broadcast_if_small(*groups), "line", "left")
        members, member_count = self.work.store(
            members.withColumn("group", coalesce("group", "line"))
        )
        bucket_sizes = members.groupBy("crowd", "group").count().groupBy("crowd")
        bucket_sizes = bucket_sizes.agg(
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("loose"),
        )
        members = lookup_join(
            members, bucket_sizes.filter("loose > 0"), ["crowd"], "inner"
        ).join(signatures, "line")
        needs_split = col("loose") > tile_lines
        members, num_to_split = self.work.store(
            coalesce_for_rows(members, member_count), needs_split
        )
        unsplit_members = members.filter(~needs_split).selectExpr(
            "crowd as key", *_MEMBER_COLUMNS, "0 as rank", "array() as earlier"
        )
        if not num_to_split:
            return MaterializedResult(unsplit_members, member_count)
        split_members = self._by_rarest_words(
            broadcast_if_small(members.filter(needs_split), 3 * num_to_split)
        )
        return MaterializedResult(
            split_members.rows.union(unsplit_members),
            member_count + split_members.counted,
        )

    def _by_rarest_words(self, members: DataFrame) -> MaterializedResult:
        """Materialize a join `key` for each of a line's k + 1 rarest tokens, with its `rank` and a few `earlier` tokens."""
        member_lines = self.lines.join(members, "line", "left_semi").repartition("line")
        member_lines = with_columns_once(
            member_lines, sort_array("words").alias("ordered")
        )
        members = member_lines.select(
            "line", _number_repeated_words("ordered").alias("tokens")
        ).join(members, "line")
        members = self.work.store(
            members.select("crowd", "size", *_MEMBER_COLUMNS, "tokens")
        ).rows
        token_counts = (
            _count_shared_tokens(members)
            .groupBy("crowd", "size", "token")
            .agg(F.sum("count").alias("count"))
        )
        frequent_counts = token_counts.filter(f"count * {_FREQUENCY_THRESHOLD} > size")
        tokens_by_frequency = sort_array(collect_list(struct("count", "token")))[
            "token"
        ]
        members = lookup_join(
            members,
            frequent_counts.groupBy("crowd").agg(tokens_by_frequency.alias("frequent")),
            ["crowd"],
        )
        frequent_tokens = coalesce("frequent", array())
        sorted_tokens = concat(
            array_except("tokens", frequent_tokens),
            array_intersect(frequent_tokens, "tokens"),
        )
        prefix = F.slice(
            sorted_tokens, 1, allowed_edits(col("length"), self.percent) + 1
        )
        ranked = members.select(
            "crowd", *_MEMBER_COLUMNS, prefix.alias("rarest")
        ).repartition("line")
        ranked = ranked.select("*", posexplode("rarest").alias("rank", "token"))
        preceding_tokens = expr(
            "slice(rarest, greatest(rank - 7, 1), least(rank, 8))"
        ).alias("earlier")
        join_key = xxhash64("crowd", "token").alias("key")
        return self.work.store(
            ranked.select(join_key, *_MEMBER_COLUMNS, "rank", preceding_tokens)
        )


def index_segments(work: Workspace, lines: DataFrame, percent: int) -> SegmentIndex:
    """Build the probe index for materialized, distinct lines, each with a `line` hash and integer-encoded `words`."""
    segments = _split_into_segments(lines, percent)
    common, common_count = work.store(
        segments.groupBy("key").count().filter(col("count") > _RARE)
    )
    rank = row_number().over(Window.partitionBy("line").orderBy(desc("count"), "start"))
    ranked = segments.join(broadcast_if_small(common, common_count), "key").withColumn(
        "rank", rank
    )
    length = col("length")
    spare_count = (
        floor(length / _width(length, percent)) - allowed_edits(length, percent) - 1
    )
    probes, probe_count = work.store(
        ranked.filter(col("rank") > spare_count).select(segments.columns)
    )
    hot_buckets = probes.groupBy("key", "ends").agg(
        count("*").alias("size"),
        F.min(struct("length", "line"))["line"].alias("crowd"),
        F.min("line").alias("lowest"),
        F.max("length").alias("longest"),
    )
    hot_buckets = work.store(
        coalesce_for_rows(hot_buckets.filter(col("size") > _CROWD), probe_count)
    )
    hot_keys = broadcast_if_small(
        hot_buckets.rows.select("key", "crowd", "lowest"), hot_buckets.counted
    )
    bucket_members = work.store(
        coalesce_for_rows(
            probes.join(hot_keys, "key").select("crowd", "line", "lowest").distinct(),
            probe_count,
        )
    )
    regular_probes = probes.join(hot_keys, "key", "left_anti")
    bucket_probes = hot_buckets.rows.selectExpr(
        "key", "crowd as line", "longest as length", "ends"
    )
    return SegmentIndex(
        work,
        lines,
        percent,
        broadcast_if_small(common.select("key"), common_count),
        regular_probes,
        bucket_probes,
        bucket_members,
    )


def _width(length: Column, percent: int) -> Column:
    """Return the segment width in words for a line of this length. Width never decreases as length grows."""
    length = length.cast("bigint")
    width = floor(
        length * 100 / (length * (100 - percent) + 100 * (1 + _SPARE_SEGMENTS))
    )
    return greatest(width, lit(1)).cast("int")


def _split_into_segments(lines: DataFrame, percent: int) -> DataFrame:
    eligible_lines = lines.filter(allowed_edits(size("words"), percent) > 0)
    return _extract_segments(
        eligible_lines.withColumn("width", _width(size("words"), percent)), col("width")
    )


def _runs(lines: DataFrame, percent: int) -> DataFrame:
    """Return all word n-grams for each segment width that a similar line of equal or greater length could have."""
    max_length = floor(size("words").cast("bigint") * 100 / percent)
    widths = sequence(_width(size("words"), percent), _width(max_length, percent))
    return _extract_segments(
        lines.withColumn("width", explode(widths)).filter("width <= size(words)"),
        lit(1),
    )


def _extract_segments(lines: DataFrame, stride: Column) -> DataFrame:
    segments = lines.withColumn(
        "start", explode(sequence(lit(1), size("words") - col("width") + 1, stride))
    )
    key = xxhash64(F.slice("words", "start", "width"))
    # Derive the pass from the first and last word, so each pass only has to hash its own n-grams.
    pass_hash = expr("shiftleft(2L * words[start - 1] + words[start + width - 2], 32)")
    return segments.select(
        key.alias("key"),
        "line",
        size("words").alias("length"),
        "start",
        pass_hash.alias("ends"),
    )


def _longer_first() -> Column:
    return expr("a.length > b.length or a.length = b.length and a.line < b.line")


def _number_repeated_words(sorted_words_col: str) -> Column:
    """Encode sorted words as ascending tokens, numbering repeats. An edit removes at most one token and adds at most one."""
    occurrence_sql = " + ".join(
        f"int(get({sorted_words_col}, place - {lag}) <=> word)"
        for lag in range(1, _REPEATS)
    )
    return array_distinct(
        expr(
            f"transform({sorted_words_col}, (word, place) -> word * {_REPEATS} + {occurrence_sql})"
        )
    )


def _count_shared_tokens(members: DataFrame) -> DataFrame:
    """Split each hot bucket's lines into batches, and return the `count` of each token that repeats within a batch.

    A shared passage then produces rows per batch rather than per line, and words unique to a line produce none.
    Each token is undercounted by at most one per batch, which may change the token order but never drops a pair.
    """
    batched_members = members.withColumn(
        "pool", pmod("line", ceil(col("size") / _POOLED_LINES))
    )
    batches = batched_members.repartition("crowd", "pool").groupBy(
        "crowd", "pool", "size"
    )
    batches = batches.agg(sort_array(flatten(collect_list("tokens"))).alias("pooled"))
    run_ends = expr(
        "filter(sequence(1, size(pooled)), place -> not (get(pooled, place) <=> pooled[place - 1]))"
    )
    counts_sql = "transform(ends, (upto, n) -> struct(pooled[upto - 1] as token, upto - nvl(get(ends, n - 1), 0) as count))"
    batches = with_columns_once(batches, run_ends.alias("ends"))
    return batches.selectExpr(
        "crowd", "size", f"inline(filter({counts_sql}, counted -> counted.count > 1))"
    )


def _may_be_first_shared(percent: int) -> Column:
    """Return a predicate that keeps a pair only at what may be its first shared token. Each earlier token costs an edit."""
    within_edit_limit = expr("b.rank + a.length - b.length") <= allowed_edits(
        col("a.length"), percent
    )
    return within_edit_limit & ~arrays_overlap("a.earlier", "b.earlier")


def _assign_tiles(
    lines: DataFrame, partition_axis: str, every: str, alias: str
) -> DataFrame:
    tiles = explode_range(lines, lit(0), col(every) - 1, "other")
    tiles = tiles.withColumns(
        {partition_axis: pmod("line", col(partition_axis)), every: col("other")}
    )
    return tiles.select(
        "key", "rows", "columns", "line", "group", "length", "marks", "rank", "earlier"
    ).alias(alias)
