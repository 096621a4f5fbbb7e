"""Test the generic operators against brute-force implementations on skewed data."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from siltworks.operators.baskets import find_frequent_pairs
from siltworks.operators.frames import split_by_range, explode_range
from siltworks.operators.funnels import compute_funnel_steps
from siltworks.operators.graphs import (
    transitive_closure,
    connected_components,
    resolve_paths,
)
from siltworks.operators.keyed import first_per_key, latest_per_key
from siltworks.operators.ordered import (
    SUM,
    as_of_join,
    aggregate_preceding,
    lower_median,
    with_next_row,
    with_rank,
)
from siltworks.operators.quality import compare_results
from siltworks.operators.sessions import sessionize
from tests.helpers import assert_rows, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("at_scale")


def make_skewed_rows(count: int, seed: int) -> list[tuple]:
    """Return (id, key, value) rows with a hot key, a null key and many duplicate values."""
    rng = random.Random(seed)
    return [
        (
            n,
            rng.choice(["hot", "hot", "hot", None, f"k{rng.randrange(9)}"]),
            rng.randrange(40),
        )
        for n in range(count)
    ]


ROWS = make_skewed_rows(300, seed=1)
SCHEMA = "id int, key string, value int"


def get_rows_for_key(key) -> list[tuple]:
    return [row for row in ROWS if row[1] == key]


def test_running_sum_accumulates_across_slices():
    summed = aggregate_preceding(
        create_df(ROWS, SCHEMA), ["key"], ["id"], SUM, col("value"), "before"
    )
    preceding = {
        n: [value for other_id, _, value in get_rows_for_key(key) if other_id < n]
        for n, key, _ in ROWS
    }
    assert_rows(
        summed.select("id", "before"),
        [(n, sum(values) if values else None) for n, values in preceding.items()],
    )


def test_next_row_crosses_slice_boundaries():
    result = with_next_row(create_df(ROWS, SCHEMA), ["key"], ["id"], ["value"], "next")
    expected = [
        (
            n,
            next(
                (value for other_id, _, value in get_rows_for_key(key) if other_id > n),
                None,
            ),
        )
        for n, key, _ in ROWS
    ]
    assert_rows(result.select("id", "next.value"), expected)


def test_ties_share_a_rank():
    ranked = with_rank(create_df(ROWS, SCHEMA), ["key"], "value", "rank")
    expected = [
        (n, 1 + sum(other > value for _, _, other in get_rows_for_key(key)))
        for n, key, value in ROWS
    ]
    assert_rows(ranked.select("id", "rank"), expected)


def test_median_is_exact():
    keys = {key for _, key, _ in ROWS}
    expected = [
        (
            key,
            len(get_rows_for_key(key)),
            median_low(value for _, _, value in get_rows_for_key(key)),
        )
        for key in keys
    ]
    assert_rows(lower_median(create_df(ROWS, SCHEMA), ["key"], "value"), expected)


def test_as_of_join_matches_latest_row_at_or_before_timestamp():
    left = [*ROWS, (300, "hot", None)]
    right = [*make_skewed_rows(60, seed=2), (60, "hot", None)]
    joined = as_of_join(
        create_df(left, SCHEMA),
        create_df(right, "match int, key string, at int"),
        ["key"],
        ["value", "id"],
        ["at", "match"],
    )

    def find_latest_match(key, ts):
        candidates = [
            (right_ts, n)
            for n, right_key, right_ts in right
            if None not in (key, ts, right_ts) and right_key == key and right_ts <= ts
        ]
        return max(candidates)[1] if candidates else None

    assert_rows(
        joined.select("id", "match"),
        [(n, find_latest_match(key, ts)) for n, key, ts in left],
    )


def test_first_and_latest_per_key_take_all_columns_from_one_row():
    df = create_df(
        [("a", 1, "x"), ("a", 2, None), (None, 3, "y"), (None, 3, "y")],
        "key string, at int, note string",
    )
    assert_rows(latest_per_key(df, ["key"], ["at"]), [("a", 2, None), (None, 3, "y")])
    assert_rows(first_per_key(df, ["key"], ["at"]), [("a", 1, "x"), (None, 3, "y")])


def test_sessions_split_only_when_gap_exceeds_timeout():
    rng = random.Random(3)
    gaps = [
        timedelta(0),
        timedelta(minutes=7),
        timedelta(minutes=30),
        timedelta(minutes=30, microseconds=1),
    ]
    events = [(0, None, datetime(2024, 1, 1))]
    expected = [(0, None, None, None)]
    for user in ("crawler", "b", "c"):
        ts = session_start = datetime(1969, 12, 31, 20, rng.randrange(60))
        session_number = 1
        for _ in range(120 if user == "crawler" else 15):
            expected.append(
                (len(events), session_number, f"{user}#{session_number}", session_start)
            )
            events.append((len(events), user, ts))
            gap = rng.choice(gaps)
            ts += gap
            if gap > timedelta(minutes=30):
                session_number = session_number + 1
                session_start = ts
    sessions = sessionize(
        create_df(events, "id int, user string, ts timestamp"), "user", "ts"
    )
    assert_rows(sessions.drop("user", "ts"), expected)


def test_funnel_steps_require_strictly_increasing_timestamps():
    visits = {
        "all": "a1 b2 c3",
        "tie": "a1 b1 c2",
        "again": "b0 c1 a2 a5 b3 c3",
        "skips": "a1 c2",
        "never": "b1 c2",
    }
    events = [
        (user, event[0], int(event[1]))
        for user, clickstream in visits.items()
        for event in clickstream.split()
    ]
    steps = compute_funnel_steps(
        create_df(events, "user string, kind string, at int"),
        ["user"],
        "kind",
        "at",
        "abc",
    )
    expected = [
        ("all", 1, 1),
        ("all", 2, 2),
        ("all", 3, 3),
        ("tie", 1, 1),
        ("again", 1, 2),
        ("again", 2, 3),
    ]
    assert_rows(
        steps.select("user", "step_no", "reached_at"), [*expected, ("skips", 1, 1)]
    )


PARENTS = {
    "top": None,
    "d0": "top",
    **{f"d{n}": f"d{n - 1}" for n in range(1, 20)},
    **{f"orphan{n}": f"orphan{n - 1}" for n in range(1, 6)},
    **{f"loop{n}": f"loop{(n + 1) % 5}" for n in range(5)},
    "below_loop": "loop0",
    "self": "self",
    "": "top",
}


def get_ancestor_path(node) -> list[str]:
    path = [node]
    while PARENTS.get(path[-1]) not in (None, *path):
        path.append(PARENTS[path[-1]])
    return path


def test_resolve_paths_handles_any_depth_and_flags_orphans_and_cycles():
    def build_expected_row(node):
        path = get_ancestor_path(node)
        if path[-1] == "top":
            return node, "rooted", "top", len(path) - 1, " > ".join(reversed(path))
        return node, "cycle" if path[-1] in PARENTS else "orphan", None, None, None

    tree = create_df(PARENTS.items(), "name string, parent string")
    assert_rows(resolve_paths(tree, "name", "parent"), map(build_expected_row, PARENTS))


def test_transitive_closure_lists_every_ancestor_once():
    tree = create_df(PARENTS.items(), "name string, parent string")
    assert_rows(
        transitive_closure(tree, "name", "parent"),
        [(node, ancestor) for node in PARENTS for ancestor in get_ancestor_path(node)],
    )


def test_connected_components_of_chain_star_and_isolated_node():
    edges = [
        *((n, n + 1) for n in range(60)),
        *((100, n) for n in range(101, 200)),
        (101, 100),
        (300, 300),
        (5, 5),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(
        connected_components(create_df(edges, "one int, other int"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(61)),
        list(range(100, 200)),
        [300],
    ]


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_are_exact_with_large_baskets(min_baskets):
    rng = random.Random(4)
    baskets = [rng.sample(range(25), rng.randint(1, 5)) for _ in range(60)] + [
        range(40),
        range(5, 45),
        range(0, 40, 3),
    ]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    basket_items = create_df(
        [(n, item) for n, items in enumerate(baskets) for item in items],
        "basket int, item int",
    )
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert_rows(find_frequent_pairs(basket_items, min_baskets, block_size=4), expected)


def test_results_are_compared_as_multisets():
    before = create_df(zip(["a", "a", "a", None, "b"]), "x string")
    after = create_df(zip(["a", None, None, "B"]), "x string")
    assert_rows(compare_results(before, after, ["x"]), [(5, 4, 3, 2)])
    assert_rows(compare_results(before.limit(0), after.limit(0), ["x"]), [(0, 0, 0, 0)])


def test_explode_range_generates_all_values_of_large_ranges():
    exploded = explode_range(
        create_df(zip([0, 1, 25_000]), "last int"), lit(1), col("last"), "n"
    )
    totals = exploded.groupBy("last").agg(F.count("n"), count_distinct("n"), F.max("n"))
    assert_rows(totals, [(1, 1, 1, 1), (25_000,) * 4])


def test_split_by_range_covers_every_row_once():
    parts = split_by_range(create_df(zip(range(6)), "n int"), "n", [2, 5])
    assert [sorted(n for (n,) in collect_rows(part)) for part in parts] == [
        [0, 1],
        [2, 3, 4],
        [5],
    ]
