"""A sharded trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Every unigram, bigram and trigram in the training corpus is a row keyed by a 64-bit hash, so the model
grows with the corpus. A token's log probability is that of an unseen word, plus the gain of its unigram,
bigram and trigram over the next lower order, plus the backoff weights of its contexts. Applying a
context's backoff weight one word early leaves a document's total unchanged, so each n-gram has a single
weight, and a document's score is the sum of its n-gram weights.

The full set of weights is several times larger than the training corpus, so it is never on disk at
once. Each window of four words `u v w x` is assigned to a pass by `v`. That pass computes the weights of
`v`, `v w` and `u v w`, looks them up for the texts being scored, and then releases them.

Texts are split into two folds by hash, and each fold has its own counts. A text is scored with the
counts of the other fold, so training texts and their duplicates get no advantage from having been seen.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    octet_length,
    rint,
    struct,
    try_divide,
)

from siltworks.llm.batches import small_batches, without_dictionaries
from siltworks.llm.broadcasts import broadcast_by_value
from siltworks.llm.buckets import (
    Batches,
    Records,
    to_numpy_columns,
    bucket_schema,
    group_by_bucket,
    bucket_records,
    numbered,
    find_first_indices,
    records,
)
from siltworks.llm.ngrams import (
    END,
    START,
    TOKEN_TYPE,
    hash_ngrams,
    find_hot_ngrams,
    is_boundary_marker,
    filter_interior_positions,
    skew_aware_key,
    iter_token_batches,
    tokenize_texts,
)
from siltworks.llm.passes import (
    WORDS_PER_PASS,
    Pass,
    passes_for,
    shuffles_for_pass,
    coalesce_for_pass,
)
from siltworks.llm.rows import select_as
from siltworks.llm.words import hash_texts, split_text_batches
from siltworks.operators.frames import union_all
from siltworks.operators.joins import MAX_BROADCAST_ROWS
from siltworks.scratch import pin_as_table, workspace

RECORDS_PER_BUCKET = 300_000

# Each scoring pass rereads the texts and keeps its share of the weights and n-grams on disk.
DEFAULT_MAX_PASSES = 12

# Log probabilities are summed as fixed-point integers, so results do not depend on summation order.
_UNITS_PER_NAT = 1 << 16

# Estimate used to size passes and buckets. It does not affect results.
_BYTES_PER_WORD = 6

# `count` is an n-gram's continuation count (its number of distinct preceding words). For a context, `total`
# sums the counts of the following words, and `once`, `twice` and `more` are how many have a count of 1, 2 and 3+.
_STAT_COLUMNS = ("count", "total", "once", "twice", "more")

# Row types emitted by the counting stage. In a spectrum (count-of-counts) row, `count` n-grams were seen `w` times.
_WORD, _HOT_PAIR, _PAIR_SPECTRUM, _TRIGRAM_SPECTRUM = range(4)
_PARTIAL_STAT_COLUMNS = ("kind", "v", "w", *_STAT_COLUMNS)

# Sentinel n-grams whose `times` carry a text's token count and map-side weight sum through the shuffle.
_TOKEN, _WEIGHT = 4, 6

_TRIGRAM_TYPES = dict.fromkeys(["u", "v", "w"], "bigint") | {"times": "int"}
_WINDOW_TYPES = _TRIGRAM_TYPES | {"x": "bigint"}
_CONTEXT_TYPES = _WINDOW_TYPES | {
    "uv_freed": "double",
    "v_freed": "double",
    "v_total": "bigint",
}

# Rare n-gram weights are stored in their lookup buckets. Each frequent n-gram has its own row with a null bucket.
_WEIGHTS_SCHEMA = (
    bucket_schema(gram="bigint", weight="int")
    + ", frequent struct<gram bigint, weight int>"
)

# Nearly every n-gram to look up occurs once in its text. Those rows leave `times` null.
_LOOKUP_SCHEMA = bucket_schema(gram="bigint", key="bigint", times="bigint")

_HASH_COLUMN_PATHS = ("tokens", "w", "w.list.element", "gram.list.element")


@dataclass(frozen=True)
class _SmoothingParams:
    """Parameters every task needs to compute n-gram weights: discounts and statistics for `hot` words and bigrams.

    The records of a hot word or bigram span many buckets, so no single task can compute these statistics.
    Most words have a count of 1. These singletons share one probability per fold, `lone`, and need no lookup.
    """

    of_pairs: np.ndarray
    of_trigrams: np.ndarray
    lone: np.ndarray
    hot: np.ndarray
    hot_words: Records
    hot_pairs: Records

    def of_words(self, bucket: pa.Table, wanted: np.ndarray) -> Records:
        """Look up statistics for words that are hot or in this vocabulary bucket."""
        word_stats = {
            name: np.append(values, self.hot_words[name])
            for name, values in records(bucket).items()
        }
        indices = find_first_indices(word_stats.pop("w"), wanted)
        return {name: values[indices] for name, values in word_stats.items()}

    def chances(self, bucket: pa.Table, wanted: np.ndarray) -> np.ndarray:
        """Look up probabilities for training words that are hot, in this vocabulary bucket, or else singletons."""
        word_stats = {
            name: np.append(values, self.hot_words[name])
            for name, values in records(bucket).items()
        }
        indices = find_first_indices(word_stats["w"], wanted)
        return np.append(self.lone, word_stats["chance"])[
            np.where(indices < 0, wanted & 1, indices + 2)
        ]

    def completed(self, bigrams: np.ndarray, stats: Records) -> Records:
        """Replace a bucket's partial statistics for hot bigrams with their global statistics."""
        indices = find_first_indices(
            hash_ngrams(self.hot_pairs["v"], self.hot_pairs["w"]), bigrams
        )
        hot_idx = np.flatnonzero(indices >= 0)
        for name, values in stats.items():
            values[hot_idx] = self.hot_pairs[name][indices[hot_idx]]
        return stats


@dataclass(frozen=True)
class TrigramModel:
    """A trained model: `size` materialized `tokens`, vocabulary `words`, and the `unseen` word probability per fold."""

    tokens: DataFrame
    size: int
    words: DataFrame
    unseen: Sequence[float]
    smoothing: Broadcast
    words_per_pass: int
    records_per_bucket: int

    @property
    def weights(self) -> DataFrame:
        """Return every `gram` with its `weight`."""
        full_pass = Pass(0, 1)
        weights = self._weights(full_pass, self._chances(full_pass), 1)
        return weights.selectExpr(
            "inline(if(bucket is null, array(frequent), arrays_zip(gram, weight)))"
        ).distinct()

    def perplexities(
        self, texts: DataFrame, most_passes: int = DEFAULT_MAX_PASSES
    ) -> DataFrame:
        """Score rows with a non-null `key` and a `text`; return `key`, `tokens` and `perplexity`.

        The end of a text counts as a token, and texts with the same key are scored together. Each pass
        rereads `texts`, so fewer passes take less time and more disk space but give the same result.
        """
        spark = texts.sparkSession
        texts = select_as(texts, key=col("key").cast("bigint"), text=col("text"))
        size = (
            self.size
            + (texts.agg(F.sum(octet_length("text"))).first()[0] or 0)
            // _BYTES_PER_WORD
        )
        with workspace(spark) as work, small_batches(spark), without_dictionaries(
            spark, *_HASH_COLUMN_PATHS
        ):
            partial_sums = []
            passes = passes_for(size, self.words_per_pass, most_passes)
            word_probs = work.store(
                coalesce_for_pass(self._chances(passes[0]), self.size, passes[0])
            ).rows
            for part in passes:
                with workspace(spark) as pass_work, shuffles_for_pass(
                    spark, size, part
                ):
                    buckets = _get_num_buckets(size, part, self.records_per_bucket)
                    weights = pass_work.store(
                        self._weights(part, word_probs, buckets)
                    ).rows
                    frequent = (
                        weights.where("bucket is null").select("frequent.*").distinct()
                    )
                    frequent = to_numpy_columns(frequent.toArrow())
                    frequent = broadcast_by_value(
                        spark, pd.Series(frequent["weight"], frequent["gram"])
                    )
                    lookups = coalesce_for_pass(texts, size - self.size, part)
                    lookups = lookups.mapInArrow(
                        partial(
                            _build_ngram_lookups, frequent, self.unseen, part, buckets
                        ),
                        _LOOKUP_SCHEMA,
                    )
                    rare_weights = weights.where("bucket is not null").drop("frequent")
                    partial_sums.append(
                        work.store(_sums_by_key(lookups, rare_weights, buckets)).rows
                    )
                    frequent.destroy()
            perplexity = exp(-col("weight") / col("tokens") / _UNITS_PER_NAT).alias(
                "perplexity"
            )
            return pin_as_table(
                _sum_by_key(union_all(partial_sums), "key").select(
                    "key", "tokens", perplexity
                )
            ).rows

    def _chances(self, part: Pass) -> DataFrame:
        """Return the probability (`chance`) of each non-singleton word `w`, in the buckets shared by all passes of a run."""
        words = self.words.where("count != 1").select("w", "chance")
        return group_by_bucket(
            words, _get_num_buckets(self.size, part, self.records_per_bucket)
        )

    def _weights(
        self, part: Pass, word_probs: DataFrame, lookup_buckets: int
    ) -> DataFrame:
        """Return one pass's weights as `_WEIGHTS_SCHEMA` rows. Hot bigrams may be duplicated."""
        smoothing = self.smoothing
        buckets = _get_num_buckets(self.size, part, self.records_per_bucket)
        # The counts of each n-gram order sum to at most `size`, which bounds the number of frequent n-grams.
        max_rare_count = max(3 * self.size / part.count / MAX_BROADCAST_ROWS, 16)
        words = coalesce_for_pass(self.words.where(part.takes("w")), self.size, part)
        tokens = coalesce_for_pass(self.tokens, self.size, part)
        windows = tokens.mapInArrow(
            partial(_count_windows, smoothing, part, buckets),
            bucket_schema(**_WINDOW_TYPES),
        )
        contexts = group_by_bucket(words.select("w", "total", "freed"), buckets)
        by_prefix = windows.groupBy("bucket").cogroup(contexts.groupBy("bucket"))
        windows = by_prefix.applyInArrow(
            lambda left, right: _add_context_stats(
                smoothing.value, buckets, left, right
            ),
            bucket_schema(**_CONTEXT_TYPES),
        )
        by_suffix = windows.groupBy("bucket").cogroup(word_probs.groupBy("bucket"))
        higher_order_weights = by_suffix.applyInArrow(
            lambda left, right: _compute_ngram_weights(
                smoothing.value, max_rare_count, lookup_buckets, left, right
            ),
            _WEIGHTS_SCHEMA,
        )
        is_frequent = greatest("count", "total") > max_rare_count
        weight_cols = (col("w").alias("gram"), "weight")
        rare_weights = group_by_bucket(
            words.where(~is_frequent).select(*weight_cols), lookup_buckets
        )
        return union_all(
            [
                higher_order_weights,
                rare_weights,
                words.where(is_frequent).select(struct(*weight_cols).alias("frequent")),
            ]
        )


def train_model(
    corpus: DataFrame,
    *,
    words_per_pass: int = WORDS_PER_PASS,
    records_per_bucket: int = RECORDS_PER_BUCKET,
) -> TrigramModel:
    """Train a trigram model on the `text` column, without vocabulary or count pruning.

    Words are split on ASCII whitespace and keep their case and punctuation. A word repeated n times
    in a row is a different token for each n, so that repetition is not rewarded with the probability
    of a frequent word. Pass and bucket sizes do not affect results.
    """
    spark = corpus.sparkSession
    with workspace(spark) as work, small_batches(spark), without_dictionaries(
        spark, *_HASH_COLUMN_PATHS
    ):
        tokens = pin_as_table(
            corpus.select("text").mapInArrow(
                _tokenize_batches, "tokens binary, length int"
            )
        ).rows
        size = tokens.agg(F.sum("length")).first()[0] or 0
        hot = find_hot_ngrams(tokens, size, records_per_bucket / 8)
        partial_stats = []
        for part in passes_for(size, 2 * words_per_pass):
            buckets = _get_num_buckets(size, part, records_per_bucket)
            trigrams = coalesce_for_pass(tokens, size, part)
            trigrams = trigrams.mapInArrow(
                partial(_count_trigrams, hot, part, buckets),
                bucket_schema(**_TRIGRAM_TYPES),
            )
            schema = ", ".join(f"{name} bigint" for name in _PARTIAL_STAT_COLUMNS)
            bucket_stats = trigrams.groupBy("bucket").applyInArrow(
                lambda bucket: _compute_bucket_stats(hot, bucket), schema
            )
            with shuffles_for_pass(spark, size, part):
                partial_stats.append(work.store(bucket_stats).rows)

        def select_stats(kind: int) -> DataFrame:
            return union_all(partial_stats).where(col("kind") == kind).drop("kind")

        hot_bigrams = work.store(_sum_by_key(select_stats(_HOT_PAIR), "v", "w")).rows
        words = work.store(
            _sum_by_key(
                select_stats(_WORD)
                .drop("v")
                .unionByName(_compute_word_stats(hot_bigrams)),
                "w",
            )
        ).rows
        unigram_discounts = estimate_discounts(_compute_count_of_counts(words))
        bigram_discounts = estimate_discounts(
            _compute_count_of_counts(hot_bigrams)
            + _compute_count_of_counts(select_stats(_PAIR_SPECTRUM), "w", "count")
        )
        trigram_discounts = estimate_discounts(
            _compute_count_of_counts(select_stats(_TRIGRAM_SPECTRUM), "w", "count")
        )

        totals, unseen = _compute_unigram_params(words, unigram_discounts)
        unseen_prob = _get_fold_value(unseen, col("w"))
        discounted_count = (
            col("count") - lit(unigram_discounts.tolist())[least("count", lit(3))]
        )
        prob = discounted_count / _get_fold_value(totals, col("w")) + unseen_prob
        backoff_mass = _backoff_mass(words, bigram_discounts)
        backoff = coalesce(try_divide(backoff_mass, "total"), lit(1.0))
        weight = rint(log(prob / unseen_prob * backoff) * _UNITS_PER_NAT).cast("int")
        words = words.withColumns(
            {"chance": prob, "freed": backoff_mass, "weight": weight}
        )
        words = pin_as_table(words.drop("once", "twice", "more")).rows
        hot_words = words.join(
            broadcast(spark.createDataFrame(pa.table({"w": hot}))), "w", "left_semi"
        )
        hot_stats = (to_numpy_columns(df.toArrow()) for df in (hot_words, hot_bigrams))
        smoothing = _SmoothingParams(
            bigram_discounts,
            trigram_discounts,
            (1 - unigram_discounts[1]) / np.array(totals) + unseen,
            hot,
            *hot_stats,
        )
    return TrigramModel(
        tokens,
        size,
        words,
        unseen,
        broadcast_by_value(spark, smoothing),
        words_per_pass,
        records_per_bucket,
    )


def estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the numbers of n-grams seen 1 to 4 times.

    A discount falls back to half the count when there is too little data to estimate it.
    """
    counts = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        base_discount = count_of_counts[0] / (
            count_of_counts[0] + 2 * count_of_counts[1]
        )
        estimates = (
            counts
            - (counts + 1) * base_discount * count_of_counts[1:] / count_of_counts[:3]
        )
    return np.append(
        0.0, np.where((estimates > 0) & (estimates < counts), estimates, counts / 2)
    )


def assign_folds(texts: pa.Array) -> np.ndarray:
    """Return the fold, 0 or 1, of each text."""
    return (hash_texts(texts.fill_null("")) & 1).astype(np.int64)


def _tokenize_batches(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        token_lists, _ = tokenize_texts(batch["text"], assign_folds(batch["text"]))
        token_arrays = np.split(
            token_lists.flatten().to_numpy().astype(TOKEN_TYPE),
            token_lists.offsets.to_numpy()[1:-1],
        )
        yield pa.record_batch(
            {
                "tokens": [tokens.tobytes() for tokens in token_arrays],
                "length": token_lists.value_lengths(),
            }
        )


def _count_trigrams(
    hot: np.ndarray, part: Pass, buckets: int, batches: Batches
) -> Batches:
    """Count the trigrams in each batch and bucket them by their last two words."""
    for tokens in iter_token_batches(batches):
        positions = filter_interior_positions(tokens, part.places(tokens))
        positions = positions[~is_boundary_marker(tokens[positions + 1], START)]
        trigrams = hash_ngrams(*(tokens[positions + offset] for offset in (-1, 0, 1)))
        codes, first_idx = numbered(trigrams)
        u, v, w = (tokens[positions[first_idx] + offset] for offset in (-1, 0, 1))
        counts = np.bincount(codes).astype(np.int32)
        yield bucket_records(
            skew_aware_key(hot, w, hash_ngrams(v, w), trigrams[first_idx]),
            buckets,
            u=u,
            v=v,
            w=w,
            times=counts,
        )


def _compute_bucket_stats(hot: np.ndarray, bucket: pa.Table) -> pa.Table:
    """Compute partial word statistics, hot bigram statistics and count-of-counts for one bucket of trigrams."""
    trigrams = records(bucket)
    trigram_codes, first_idx = numbered(
        hash_ngrams(trigrams["u"], trigrams["v"], trigrams["w"])
    )
    trigram_counts, (u, v, w) = _sum_by_index(trigram_codes, trigrams["times"]), (
        trigrams[name][first_idx] for name in "uvw"
    )
    hot_uv_idx = np.flatnonzero(find_first_indices(hot, hash_ngrams(u, v)) >= 0)
    context_codes, first_idx = numbered(hash_ngrams(u[hot_uv_idx], v[hot_uv_idx]))
    rows = [
        _build_stat_rows(
            _HOT_PAIR,
            v=u[hot_uv_idx[first_idx]],
            w=v[hot_uv_idx[first_idx]],
            **_compute_context_stats(context_codes, trigram_counts[hot_uv_idx]),
        )
    ]

    bigram_codes, first_idx = numbered(hash_ngrams(v, w))
    bigram_counts = np.bincount(bigram_codes)
    v = v[first_idx]
    w = w[first_idx]
    is_complete = find_first_indices(hot, hash_ngrams(v, w)) < 0
    rows.append(
        _build_stat_rows(
            _HOT_PAIR,
            v=v[~is_complete],
            w=w[~is_complete],
            count=bigram_counts[~is_complete],
        )
    )
    bigram_counts = bigram_counts[is_complete]
    words = np.append(v[is_complete], w[is_complete])
    word_codes, first_idx = numbered(words)
    continuation_counts = np.bincount(
        word_codes[len(bigram_counts) :], minlength=len(first_idx)
    )
    rows.append(
        _build_stat_rows(
            _WORD,
            w=words[first_idx],
            count=continuation_counts,
            **_compute_context_stats(
                word_codes, np.append(bigram_counts, 0 * bigram_counts)
            ),
        )
    )
    for kind, counts in (
        (_PAIR_SPECTRUM, bigram_counts),
        (_TRIGRAM_SPECTRUM, trigram_counts),
    ):
        rows.append(
            _build_stat_rows(
                kind, w=np.arange(5), count=np.bincount(counts[counts < 5], minlength=5)
            )
        )
    return pa.concat_tables(rows)


def _build_stat_rows(kind: int, **columns: np.ndarray) -> pa.Table:
    zeros = np.zeros(len(columns["w"]), np.int64)
    return pa.table(
        dict.fromkeys(_PARTIAL_STAT_COLUMNS, zeros) | {"kind": zeros + kind} | columns
    )


def _compute_word_stats(bigrams: DataFrame) -> DataFrame:
    """Return each fully aggregated bigram's contribution to the statistics of its two words."""
    word_rows_expr = "inline(array(struct(w, 1L as count, 0L as total), struct(v as w, 0L as count, count as total)))"
    indicator_exprs = [
        "bigint(total = 1) as once",
        "bigint(total = 2) as twice",
        "bigint(total > 2) as more",
    ]
    return (
        bigrams.where("count > 0")
        .selectExpr(word_rows_expr)
        .selectExpr("*", *indicator_exprs)
    )


def _compute_count_of_counts(
    ngrams: DataFrame, count_col: str = "count", number: str = "1"
) -> np.ndarray:
    sum_exprs = (
        f"nvl(sum({number}) filter (where {count_col} = {count}), 0)"
        for count in range(1, 5)
    )
    return np.array(ngrams.selectExpr(*sum_exprs).first())


def _compute_unigram_params(
    words: DataFrame, taken: np.ndarray
) -> tuple[list[float], list[float]]:
    """Return the sum of the unigram counts and the unseen word probability for each fold."""
    count_bins = words.groupBy(expr("w & 1"), least("count", lit(3))).agg(
        F.sum("count"), F.count("*")
    )
    totals, backoff_mass = np.zeros(2), np.zeros(2)
    for fold, count_bin, total, num_words in sorted(count_bins.collect()):
        totals[fold] += total
        backoff_mass[fold] += taken[count_bin] * num_words
    vocab_size = (
        words.selectExpr("w & -2 as word")
        .where(~col("word").isin(START, END))
        .distinct()
        .count()
    )
    # The backoff mass is spread uniformly over the vocabulary, the unknown word and the end-of-text marker.
    unseen = np.where(totals > 0, backoff_mass / np.maximum(totals, 1), 1.0) / (
        vocab_size + 2
    )
    return np.maximum(totals, 1).tolist(), unseen.tolist()


def _count_windows(
    smoothing: Broadcast, part: Pass, buckets: int, batches: Batches
) -> Batches:
    """Count the `u v w x` windows in each batch and bucket them by their first two words."""
    hot = smoothing.value.hot
    for tokens in iter_token_batches(batches):
        positions = filter_interior_positions(tokens, part.places(tokens))
        u, v, w, x = (
            tokens.take(positions + offset, mode="wrap") for offset in (-1, 0, 1, 2)
        )
        # Words following a hot bigram are already counted. Masking them reduces a hot trigram to one record per batch.
        x[find_first_indices(hot, hash_ngrams(v, w)) >= 0] = END
        codes, first_idx = numbered(hash_ngrams(u, v, w, x))
        u = u[first_idx]
        v = v[first_idx]
        w = w[first_idx]
        x = x[first_idx]
        counts = np.bincount(codes).astype(np.int32)
        uv = hash_ngrams(u, v)
        yield bucket_records(
            skew_aware_key(hot, v, uv, hash_ngrams(uv, w)),
            buckets,
            u=u,
            v=v,
            w=w,
            times=counts,
            x=x,
        )


def _add_context_stats(
    smoothing: _SmoothingParams, buckets: int, bucket: pa.Table, words: pa.Table
) -> pa.Table:
    """Add the statistics of contexts `u v` and `v` to each window, then rebucket the windows by `v w`."""
    windows = records(bucket)
    uv = hash_ngrams(windows["u"], windows["v"])
    uvw = hash_ngrams(uv, windows["w"])
    (uv_codes, uv_idx), (uvw_codes, uvw_idx) = numbered(uv), numbered(uvw)
    trigram_counts = _sum_by_index(
        uvw_codes, windows["times"] * ~is_boundary_marker(windows["w"], START)
    )
    uv_stats = smoothing.completed(
        uv[uv_idx], _compute_context_stats(uv_codes[uvw_idx], trigram_counts)
    )
    v_stats = smoothing.of_words(words, windows["v"])
    windows.update(
        uv_freed=_backoff_mass(uv_stats, smoothing.of_trigrams)[uv_codes],
        v_freed=v_stats["freed"],
        v_total=v_stats["total"],
    )
    keys = skew_aware_key(
        smoothing.hot, windows["w"], hash_ngrams(windows["v"], windows["w"]), uvw
    )
    return pa.Table.from_batches([bucket_records(keys, buckets, **windows)])


def _compute_ngram_weights(
    smoothing: _SmoothingParams,
    max_rare_count: float,
    buckets: int,
    bucket: pa.Table,
    words: pa.Table,
) -> pa.Table:
    """Compute weights for bigrams `v w` and trigrams `u v w`. `START` is never predicted, and nothing follows `END`."""
    windows = records(bucket)
    w, window_counts = windows["w"], windows["times"]
    vw = hash_ngrams(windows["v"], w)
    uvw = hash_ngrams(windows["u"], windows["v"], w)
    (vw_codes, vw_idx), (uvw_codes, uvw_idx), (vwx_codes, vwx_idx) = (
        numbered(vw),
        numbered(uvw),
        numbered(hash_ngrams(vw, windows["x"])),
    )
    trigram_counts = _sum_by_index(
        uvw_codes, window_counts * ~is_boundary_marker(w, START)
    )
    stats = _compute_context_stats(
        vw_codes[vwx_idx],
        _sum_by_index(vwx_codes, window_counts * ~is_boundary_marker(w, END)),
    )
    stats = smoothing.completed(
        vw[vw_idx],
        stats | {"count": _sum_by_index(vw_codes[uvw_idx], trigram_counts > 0)},
    )
    bigram_counts = stats["count"]
    totals = stats["total"]

    lower_order_mass = windows["v_freed"][vw_idx] * smoothing.chances(words, w[vw_idx])
    mass = _apply_discounts(bigram_counts, smoothing.of_pairs) + lower_order_mass
    bigram_probs = mass / windows["v_total"][vw_idx]
    backoff = np.divide(
        _backoff_mass(stats, smoothing.of_trigrams),
        totals,
        out=np.ones(len(vw_idx)),
        where=totals > 0,
    )
    bigram_factors = mass / lower_order_mass * backoff

    uvw_idx = uvw_idx[trigram_counts > 0]
    trigram_counts = trigram_counts[trigram_counts > 0]
    lower_order_mass = windows["uv_freed"][uvw_idx] * bigram_probs[vw_codes[uvw_idx]]
    trigram_factors = (
        _apply_discounts(trigram_counts, smoothing.of_trigrams) + lower_order_mass
    ) / lower_order_mass
    ngrams = np.append(vw[vw_idx], uvw[uvw_idx])
    weights = _quantize_log(np.append(bigram_factors, trigram_factors))
    is_rare = (
        np.append(np.maximum(bigram_counts, totals), trigram_counts) <= max_rare_count
    )
    bucketed = pa.table(
        bucket_records(
            ngrams[is_rare], buckets, gram=ngrams[is_rare], weight=weights[is_rare]
        )
    )
    frequent = pa.StructArray.from_arrays(
        [ngrams[~is_rare], weights[~is_rare]], ["gram", "weight"]
    )
    return pa.concat_tables(
        [bucketed, pa.table({"frequent": frequent})], promote_options="default"
    )


def _build_ngram_lookups(
    frequent: Broadcast,
    unseen: Sequence[float],
    part: Pass,
    buckets: int,
    batches: Batches,
) -> Batches:
    """Sum the weights of each text's `frequent` n-grams, and bucket the rest with their counts in `times`."""
    frequent_ngrams = frequent.value.index
    weights = np.append(frequent.value, 0.0)
    for batch in split_text_batches(batches):
        keys, folds = batch["key"].to_numpy(), 1 - assign_folds(batch["text"])
        token_lists, word_counts = tokenize_texts(batch["text"], folds, part)
        tokens, starts = (
            token_lists.flatten().to_numpy(),
            token_lists.offsets.to_numpy(),
        )
        positions = part.places(tokens)
        interior = filter_interior_positions(tokens, positions)
        row_idx = np.arange(len(keys))
        text_idx, interior_text_idx = (
            np.repeat(row_idx, np.diff(np.searchsorted(pos, starts)))
            for pos in (positions, interior)
        )
        # Only the last start marker is the context of a word.
        is_scored = positions - starts[text_idx] >= 2
        u, v, w = (tokens[interior + offset] for offset in (-1, 0, 1))
        ngrams = np.concatenate(
            [tokens[positions[is_scored]], hash_ngrams(v, w), hash_ngrams(u, v, w)]
        )
        text_idx = np.concatenate(
            [text_idx[is_scored], interior_text_idx, interior_text_idx]
        )

        weight_idx = find_first_indices(frequent_ngrams, ngrams)
        sums = {
            _WEIGHT: np.bincount(text_idx, weights[weight_idx], len(keys)).astype(
                np.int64
            )
        }
        if part.number == 0:
            sums[_TOKEN] = word_counts + 1
            sums[_WEIGHT] += sums[_TOKEN] * _quantize_log(np.array(unseen))[folds]
        counted_lookups = [
            (hash_ngrams(keys, keys), np.full(len(keys), sentinel), keys, totals)
            for sentinel, totals in sums.items()
        ]
        rare_idx = np.flatnonzero(weight_idx < 0)
        ngrams, keys = ngrams[rare_idx], keys[text_idx[rare_idx]]
        codes, first_idx = numbered(hash_ngrams(ngrams, keys))
        counts = np.bincount(codes)
        singleton_idx = first_idx[counts == 1]
        repeated_idx = first_idx[counts > 1]
        singletons = bucket_records(
            ngrams[singleton_idx],
            buckets,
            gram=ngrams[singleton_idx],
            key=keys[singleton_idx],
        )
        yield singletons.append_column(
            "times", pa.nulls(len(singletons), singletons["key"].type)
        )
        counted_lookups.append(
            (
                ngrams[repeated_idx],
                ngrams[repeated_idx],
                keys[repeated_idx],
                counts[counts > 1],
            )
        )
        hashes, ngrams, keys, counts = map(np.concatenate, zip(*counted_lookups))
        yield bucket_records(hashes, buckets, gram=ngrams, key=keys, times=counts)


def _sums_by_key(wanted: DataFrame, weights: DataFrame, buckets: int) -> DataFrame:
    """Join one pass's lookup records to their weights, and sum `weight` and `tokens` by `key`."""
    cogrouped = wanted.groupBy("bucket").cogroup(weights.groupBy("bucket"))
    schema = bucket_schema(key="bigint", amount="bigint") + ", are_tokens boolean"
    matched = cogrouped.applyInArrow(
        lambda left, right: _found(buckets, left, right), schema
    )
    return matched.groupBy("bucket").applyInArrow(
        _sum_bucket_weights, "key bigint, weight bigint, tokens bigint"
    )


def _found(buckets: int, bucket: pa.Table, weights: pa.Table) -> pa.Table:
    """Look up the weight or token `amount` that each record in a bucket contributes, and rebucket by `key`."""
    lookups = records(bucket)
    ngram_weights = records(weights)
    indices = find_first_indices(
        np.append([_TOKEN, _WEIGHT], ngram_weights["gram"]), lookups["gram"]
    )
    amounts = np.append([1, 1], ngram_weights["weight"])
    counts = np.ones(len(indices), np.int64)
    batches = []
    counts[_repeat_per_record(bucket["times"].is_valid(), bucket)] = lookups["times"]
    for are_tokens, matched_idx in (
        (True, np.flatnonzero(indices == 0)),
        (False, np.flatnonzero(indices > 0)),
    ):
        keys = lookups["key"][matched_idx]
        bucketed = bucket_records(
            hash_ngrams(keys, keys),
            buckets,
            key=keys,
            amount=counts[matched_idx] * amounts[indices[matched_idx]],
        )
        batches.append(
            bucketed.append_column("are_tokens", pa.repeat(are_tokens, len(bucketed)))
        )
    return pa.Table.from_batches(batches)


def _sum_bucket_weights(bucket: pa.Table) -> pa.Table:
    columns = records(bucket.drop_columns("are_tokens"))
    are_tokens = _repeat_per_record(bucket["are_tokens"], bucket)
    key_codes, first_idx = numbered(columns["key"])
    weight, tokens = (
        _sum_by_index(key_codes, columns["amount"] * mask)
        for mask in (~are_tokens, are_tokens)
    )
    return pa.table(
        {"key": columns["key"][first_idx], "weight": weight, "tokens": tokens}
    )


def _repeat_per_record(row_values: pa.ChunkedArray, bucket: pa.Table) -> np.ndarray:
    return np.repeat(
        row_values.to_numpy(), pc.list_value_length(bucket["key"]).to_numpy()
    )


def _get_num_buckets(size: int, part: Pass, records_per_bucket: int) -> int:
    return max(math.ceil(size / part.count / records_per_bucket), 1)


def _sum_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def _sum_by_index(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(indices, values).astype(np.int64)


def _compute_context_stats(context_codes: np.ndarray, counts: np.ndarray) -> Records:
    """Compute statistics for factorized contexts from the counts of the n-grams that extend them."""
    stat_inputs = {
        "total": counts,
        "once": counts == 1,
        "twice": counts == 2,
        "more": counts > 2,
    }
    return {
        name: _sum_by_index(context_codes, values)
        for name, values in stat_inputs.items()
    }


def _apply_discounts(counts: np.ndarray, taken: np.ndarray) -> np.ndarray:
    return counts - taken[np.minimum(counts, 3)]


def _backoff_mass(stats: Records | DataFrame, taken: np.ndarray) -> np.ndarray | Column:
    _, d1, d2, d3_plus = taken.tolist()
    return stats["once"] * d1 + stats["twice"] * d2 + stats["more"] * d3_plus


def _get_fold_value(values: Sequence[float], word: Column) -> Column:
    return lit(list(values))[word.bitwiseAND(1)]


def _quantize_log(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log(factors) * _UNITS_PER_NAT).astype(np.int32)
