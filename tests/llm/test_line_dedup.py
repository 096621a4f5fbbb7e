"""Tests for line deduplication against a brute-force reference, and for line SimHashes."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, xxhash64

from siltworks.llm import line_dedup, segments
from siltworks.llm.line_dedup import (
    LineMatchConfig,
    remove_duplicate_lines,
    compute_line_simhashes,
)
from siltworks.llm.passes import passes_for
from siltworks.scratch import Workspace, workspace
from tests.helpers import assert_rows, get_executed_plan, create_df
from tests.llm.corpora import (
    documents,
    replace_random_words,
    find_connected_components,
    prose,
    with_conflicting_columns,
)


def word_edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        row = [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def brute_force_line_dedup(lines, percent=80):
    """Compare all pairs of lines and return the indices of those retained after deduplication."""
    words = [line.split() for line in lines]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(words), 2)
        if 100 * word_edit_distance(left, right)
        <= (100 - percent) * max(len(left), len(right))
    ]
    return sorted(set(find_connected_components(range(len(lines)), edges).values()))


def test_simhash_blocks_match_weighted_majority_for_short_and_long_lines(spark):
    rng = random.Random(1)
    vocabulary = [f"{'é' * (i % 4)}w{i}" for i in range(3000)]
    lines = [
        rng.choices(vocabulary, k=length)
        for length in [*range(1, 30), *range(400, 500, 10), 6000]
    ]
    hashes = dict(
        create_df(zip(vocabulary), "word string")
        .select("word", xxhash64("word", lit(0)))
        .collect()
    )

    def compute_expected_blocks(words):
        weights = {word: len(word.encode()) for word in words}
        bit_weights = (
            sum(weights[word] for word in weights if hashes[word] >> bit & 1)
            for bit in range(52)
        )
        simhash = sum(
            1 << bit
            for bit, bit_weight in enumerate(bit_weights)
            if 2 * bit_weight > sum(weights.values())
        )
        return [simhash % 2**26, simhash >> 26]

    hashed = compute_line_simhashes(
        documents(enumerate(map(" ".join, lines))), LineMatchConfig(blocks=2)
    )
    assert_rows(
        hashed.select("doc_id", "blocks"),
        enumerate(map(compute_expected_blocks, lines)),
    )
    plan = get_executed_plan(hashed)
    assert (
        plan.count("Exchange") == plan.count("REPARTITION_BY_COL") == 2
        and "Python" not in plan
    )


def test_line_clusters_match_brute_force(spark, at_scale):
    rng = random.Random(2)
    lines = [
        replace_random_words(prose(seed % 4, 20), rng.randint(0, 5), seed)
        for seed in range(160)
    ]
    lines += [prose(seed, 20) for seed in range(10, 50)]
    rng.shuffle(lines)
    docs = documents(
        (doc_id, "\n".join(lines[4 * doc_id : 4 * doc_id + 4])) for doc_id in range(50)
    )
    config = LineMatchConfig(blocks=2, block_bits=4)
    expected_lines = defaultdict(list)
    for line_index in brute_force_line_dedup(lines):
        expected_lines[line_index // 4].append(lines[line_index])
    deduped = remove_duplicate_lines(docs, config, tile_lines=5).select(
        "doc_id", "text"
    )
    assert_rows(
        deduped, [(doc_id, "\n".join(expected_lines[doc_id])) for doc_id in range(50)]
    )


def test_removes_exactly_the_lines_within_edit_threshold(spark):
    originals = [prose(seed, 100) for seed in range(100)]
    texts = originals + [
        replace_random_words(line, (1, 5, 10, 20, 21)[seed // 20], seed)
        for seed, line in enumerate(originals)
    ]
    empty_docs = remove_duplicate_lines(documents(enumerate(texts))).filter("text = ''")
    assert_rows(empty_docs.select("doc_id"), zip(range(100, 180)))


@pytest.mark.parametrize("percent", [80, 55])
def test_detects_substitutions_insertions_and_deletions_across_line_lengths(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(segments, "passes_for", lambda words: passes_for(words, 2000))
    rng, lines = random.Random(percent), []
    for seed, length in enumerate([*range(3, 27), *range(3, 27), *range(48, 64, 2)]):
        words = prose(seed, length).split()
        lines.append(" ".join(words))
        edit_types = rng.choice(
            [[(1, 1)], [(0, 1)], [(1, 0)], [(1, 1), (0, 1), (1, 0)]]
        )
        for edit in range(length * (100 - percent) // 100 + (seed % 5 == 0)):
            position, (num_deleted, num_inserted) = rng.randrange(
                len(words)
            ), rng.choice(edit_types)
            words[position : position + num_deleted] = [
                f"e{seed}x{edit}"
            ] * num_inserted
        lines.append(" ".join(words))
    deduped = remove_duplicate_lines(
        documents(enumerate(lines)), LineMatchConfig(percent)
    )
    assert_rows(
        deduped.filter("text != ''").select("doc_id"),
        zip(brute_force_line_dedup(lines, percent)),
    )


@pytest.mark.parametrize(
    ("bound", "join"), [(1000, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_when_probes_may_exceed_memory(
    spark, at_scale, monkeypatch, bound, join
):
    lines = create_df(
        [(1, [*range(20)]), (2, [*range(19), 99]), (3, [*range(50, 70)])],
        "line bigint, words array<int>",
    )
    stored_dfs, original_store = [], Workspace.store
    monkeypatch.setattr(
        Workspace,
        "store",
        lambda ws, df: stored_dfs.append(df) or original_store(ws, df),
    )
    monkeypatch.setattr(segments, "_HASHED_WORDS", bound)
    with workspace(spark) as ws:
        assert_rows(
            segments.index_segments(ws, lines, 80).scattered_pairs(60).distinct(),
            [(1, 2)],
        )
        assert f"{join} [key" in next(
            line
            for line in get_executed_plan(stored_dfs[-1]).splitlines()
            if "Inner" in line
        )


def test_lines_with_only_frequent_segments_match_brute_force(spark):
    rng = random.Random(4)
    lines = [" ".join(rng.choices("abcd", k=rng.randint(5, 12))) for _ in range(500)]
    deduped = remove_duplicate_lines(documents(enumerate(lines)), tile_lines=20)
    assert_rows(
        deduped.filter("text != ''").select("doc_id"),
        zip(brute_force_line_dedup(lines)),
    )


def test_shared_passage_alone_does_not_generate_candidate_pairs(spark, monkeypatch):
    # Each line has one counterpart with a reversed prefix. The pair exceeds the edit threshold, which no prefilter can detect.
    prefixes = [prose(seed, 6).split() for seed in range(1, 101)]
    lines = [
        " ".join([*words[::step], prose(0, 23)])
        for words in prefixes
        for step in (1, -1)
    ]
    lines += [
        " ".join([words[0], prose(1000 + seed, 5), prose(0, 23)])
        for seed, words in enumerate(prefixes[:10])
    ]
    candidate_counts = []
    verify_pairs = line_dedup._LineClusterer._confirmed
    monkeypatch.setattr(
        line_dedup._LineClusterer,
        "_confirmed",
        lambda self, df: candidate_counts.append(df.count()) or verify_pairs(self, df),
    )
    deduped = remove_duplicate_lines(documents(enumerate(lines)), tile_lines=20)
    assert_rows(deduped.filter("text = ''").select("doc_id"), zip(range(200, 210)))
    assert candidate_counts[-1] < len(lines)


def test_shared_token_counts_are_preaggregated_per_batch(spark, at_scale):
    # Each line has 20 shared tokens and 10 unique ones. The first bucket spans two batches; the second fits in one.
    rows = [
        (bucket, size, line, [*range(20), *range(100 + 10 * line, 110 + 10 * line)])
        for bucket, size in enumerate([1000, 3])
        for line in range(size)
    ]
    counts = segments._count_shared_tokens(
        create_df(rows, "crowd bigint, size bigint, line bigint, tokens array<int>")
    )
    batches = [(0, 1000, 500), (0, 1000, 500), (1, 3, 3)]
    assert_rows(
        counts,
        [
            (bucket, size, token, count)
            for bucket, size, count in batches
            for token in range(20)
        ],
    )


def test_edit_distance_upper_bound_never_underestimates_and_is_exact_for_substitutions(
    spark,
):
    line = "".join(chr(2**16 + word) for word in range(100))
    new_word = chr(2**16 + 2**20 - 1)
    substituted = "".join(
        new_word if position % 10 == 0 else word for position, word in enumerate(line)
    )
    # Prepending a word shifts every chunk, which costs two edits for each of the three full chunks.
    expected = [
        (line, 0),
        (substituted, 10),
        (line[:60], 40),
        (line + 40 * new_word, 40),
        (new_word + line, 7),
    ]
    assert all(
        upper_bound >= word_edit_distance(line, variant)
        for variant, upper_bound in expected
    )
    pairs = create_df(
        [(line, variant) for variant, _ in expected], "one string, other string"
    )
    assert_rows(
        pairs.select("other", line_dedup._edit_distance_upper_bound("one", "other")),
        expected,
    )


def test_long_lines_match_even_when_all_chunks_are_shifted(spark):
    lines = [
        prose(1, 400),
        prose(2, 400),
        f"{prose(3, 100)} {prose(1, 400)}",
        f"{prose(4, 101)} {prose(2, 400)}",
    ]
    deduped = remove_duplicate_lines(documents(enumerate(lines)))
    assert_rows(deduped.filter("text = ''").select("doc_id"), [(2,)])


def test_fuzzy_matching_starts_at_minimum_length_allowing_one_edit(spark):
    # The long word outweighs the others, so all these lines have the same SimHash.
    lines = [
        "unmistakably a b c",
        "unmistakably a b c d",
        "unmistakably a b e",
        "unmistakably a b",
        "unmistakably a f",
    ]
    deduped = remove_duplicate_lines(
        documents(enumerate([*lines, "Unmistakably, a b."]))
    )
    assert_rows(deduped.filter("text = ''").select("doc_id"), [(1,), (5,)])


def test_edge_case_documents(spark):
    long_line = prose(1, 20_000)
    many_lines = "\n".join(f"line{i}" for i in range(5000))
    cases = [
        (
            (2, "Accept  COOKIES!\r\nown words\n\n---\nOwn words."),
            "own words\n\n---",
            [0, 4],
        ),
        ((1, "intro\naccept cookies\n---\n"), "intro\naccept cookies\n---\n", []),
        ((None, "intro\nno id"), "no id", [0]),
        ((3, "intro"), "", [0]),
        ((4, None), None, []),
        ((5, ""), "", []),
        *[((6, "twice\nintro"), "twice", [1])] * 2,
        ((7, f"{long_line}\n{many_lines}"), f"{long_line}\n{many_lines}", []),
        ((8, f"{many_lines}\n{long_line} a\nend"), "end", list(range(5001))),
    ]
    docs = with_conflicting_columns(documents(row for row, *_ in cases))
    deduped = remove_duplicate_lines(docs)
    assert deduped.columns == [*docs.columns, "removed_lines"]
    assert_rows(
        deduped.select("doc_id", "text", "removed_lines"),
        [(row[0], *expected) for row, *expected in cases],
    )


def test_empty_table(spark):
    assert remove_duplicate_lines(documents([])).isEmpty()
