"""Test catalog reports and logs on synthetic documents against hand-computed expected rows."""

import json
from datetime import date

import pytest

from siltworks.plans.catalog import queries, reports
from siltworks.sources.rest import HttpService, RequestSettings
from siltworks.sources.tables import read_table
from tests.helpers import assert_rows, get_executed_plan, collect_rows, write_tables
from tests.test_catalog import (
    make_ability,
    make_move_detail,
    make_entity_json,
    documents,
    make_type,
    make_move,
    stat,
)

FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))
GENERATIONS = {"s": "era-v", "nine": "era-ix", "none": None}

RESPONSES = [
    (FIRST, 200, make_entity_json(2, name=None, types=[make_type("rejected")])),
    (
        FIRST,
        200,
        make_entity_json(
            10,
            height=7,
            weight=69,
            base_experience=64,
            types=[
                make_type("water", None),
                make_type("fire", 2),
                make_type("fire", 1),
            ],
            abilities=[
                make_ability("run", slot=None),
                make_ability("dig", False, 2),
                make_ability("dig", True, 3),
                make_ability("Dig", True, 2),
            ],
            stats=[stat("hp", 216, 1), stat("hp", 999), stat("Speed", 4)],
            moves=[
                make_move(
                    "hit",
                    [make_move_detail(), make_move_detail(), make_move_detail(None)],
                ),
                make_move("bite", [make_move_detail()]),
                make_move("unlearned"),
            ],
        ),
    ),
    (FIRST, 500, make_entity_json(99)),
    (SECOND, None, None),
    (
        THIRD,
        200,
        make_entity_json(10, stats=[stat("hp", 1000)], types=[make_type("skipped")]),
    ),
    (
        THIRD,
        200,
        make_entity_json(2, height=None, types=[make_type()], stats=[stat("hp", 216)]),
    ),
    (THIRD, 200, make_entity_json(3, types=[make_type()], stats=[stat("HP", 216)])),
    (THIRD, 200, make_entity_json(4, types=[make_type()], stats=[stat("hp ", 216)])),
    (
        THIRD,
        200,
        make_entity_json(5, species={"url": "nine"}, types=[make_type("air")]),
    ),
    (
        THIRD,
        200,
        make_entity_json(
            6, species={"url": "none"}, types=[make_type()], stats=[stat("hp", 255)]
        ),
    ),
    (THIRD, 200, make_entity_json(7, species={"url": None}, name="e6")),
]

# Expected rows for each report, in output order.
EXPECTED_REPORTS = {
    "entity_overview": [
        *(
            (entity_id, f"e{entity_id}", "era-v", None, None, None)
            for entity_id in (2, 3, 4)
        ),
        (5, "e5", "era-ix", None, None, None),
        (6, "e6", None, None, None, None),
        (7, "e6", "unknown", None, None, None),
        (10, "e10", "era-v", 7, 69, 64),
    ],
    "entity_types_report": [
        *(
            (entity_id, f"e{entity_id}", "air" if entity_id == 5 else "fire", 1)
            for entity_id in range(2, 7)
        ),
        (10, "e10", "fire", 2),
        (10, "e10", "water", None),
    ],
    "entity_abilities_report": [
        (10, "e10", "Dig", True, 2),
        (10, "e10", "dig", False, 2),
        (10, "e10", "run", False, None),
    ],
    "entity_stats_report": [
        (2, "e2", "hp", 216, 0),
        (3, "e3", "HP", 216, 0),
        (4, "e4", "hp ", 216, 0),
        (6, "e6", "hp", 255, 0),
        (10, "e10", "Speed", 4, 0),
        (10, "e10", "hp", 216, 1),
    ],
    "top_entities_by_hp": [
        (6, "e6", None, 255),
        (2, "e2", "era-v", 216),
        (10, "e10", "era-v", 216),
    ],
    "count_by_generation": [("era-ix", 1), ("era-v", 4), ("unknown", 1), (None, 1)],
    "type_frequency": [("fire", 5), ("air", 1), ("water", 1)],
    "distinct_moves_by_method": [("egg", 2), (None, 1)],
    "table_row_counts": [
        *[
            ("abilities", 3),
            ("entity", 7),
            ("entity_abilities", 3),
            ("entity_moves", 4),
        ],
        *[("entity_types", 7), ("moves", 3), ("stats", 6), ("types", 3)],
    ],
}


def write_responses(folder, responses) -> str:
    bodies = {
        url: json.dumps({"generation": {"name": name}})
        for url, name in GENERATIONS.items()
    }
    species = [(n, url, 200, body) for n, (url, body) in enumerate(bodies.items())]
    entities = [(n, f"u{n}", *row) for n, row in enumerate(responses)]
    return write_tables(folder, api_entities=entities, api_species=species)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_responses(tmp_path_factory.mktemp("catalog"), RESPONSES)


@pytest.mark.parametrize("report", EXPECTED_REPORTS)
def test_report_from_documents_matches_expected_rows(spark, folder, report):
    assert_rows(getattr(queries, report)(spark, folder), EXPECTED_REPORTS[report])


def test_top_three_entities_per_type_and_generation(spark, folder):
    assert_rows(
        queries.top_entities_per_type(spark, folder),
        [
            ("fire", "era-v", 1, 10, "e10", 220, "Dig|dig|run", 2),
            ("fire", "era-v", 2, 2, "e2", 216, "", 0),
            ("fire", "era-v", 3, 3, "e3", 216, "", 0),
            ("fire", None, 1, 6, "e6", 255, "", 0),
            ("water", "era-v", 1, 10, "e10", 220, "Dig|dig|run", 2),
        ],
    )


def test_load_metrics_account_for_every_response(spark, folder):
    expected = [
        (FIRST, 3, 1, 1, 0, 1, 1, 1),
        (SECOND, 1, 1, 0, 0, 0, 0, 1),
        (THIRD, 7, 0, 6, 1, 0, 7, 7),
    ]
    assert_rows(queries.load_metrics(spark, folder), expected)


def test_counts_constraint_violations_in_unvalidated_load(spark, tmp_path):
    bodies = [
        make_entity_json(
            1,
            types=[make_type("t" * 50), make_type("t" * 50), make_type("T" * 50)],
            moves=[make_move(details=[make_move_detail(), make_move_detail()])],
        ),
        make_entity_json(
            1,
            name="n" * 101,
            abilities=[make_ability(is_hidden=None), make_ability("a" * 101)],
        ),
        make_entity_json(
            2,
            stats=[stat("s" * 51), stat(None), stat(None)],
            moves=[make_move(details=[make_move_detail("m" * 51)])],
        ),
        *[make_entity_json(None, types=[make_type()])] * 2,
        "cut off",
    ]
    expected = {
        "entity": {"not_null": 2, "length": 1, "primary_key": 1},
        "entity_types": {
            "not_null": 2,
            "length": 0,
            "primary_key": 1,
            "foreign_key": 0,
        },
        "entity_abilities": {
            "not_null": 1,
            "length": 1,
            "primary_key": 0,
            "foreign_key": 0,
        },
        "entity_moves": {"not_null": 0, "length": 1, "foreign_key": 1},
        "stats": {"not_null": 2, "length": 1, "primary_key": 0, "foreign_key": 3},
    }
    violations_df = queries.model_constraint_check(
        spark, write_responses(tmp_path, [(FIRST, 200, body) for body in bodies])
    )
    assert_rows(
        violations_df,
        [
            (table, *count)
            for table, counts in expected.items()
            for count in counts.items()
        ],
    )


def test_child_reports_avoid_joins_and_top_ten_fetches_only_required_species(
    spark, at_scale, tmp_path
):
    def fake_get(url, _settings):
        (tmp_path / url).touch()
        return 200, "{}"

    docs_df = documents(
        *(
            make_entity_json(
                n, species={"url": f"s{n}"}, stats=[stat("hp", min(n, 15))]
            )
            for n in range(30)
        )
    )
    catalog = reports.DocumentCatalog(
        docs_df, species=HttpService(RequestSettings(pause=0, connections=1), fake_get)
    )
    for report in (
        reports.entity_types,
        reports.entity_abilities,
        reports.entity_stats,
    ):
        assert "Join" not in get_executed_plan(report(catalog))
    assert [row[0] for row in collect_rows(reports.top_by_stat(catalog))] == list(
        range(15, 25)
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"s{n}" for n in range(15, 25)
    ]


@pytest.fixture
def recordings(spark, tmp_path):
    page_body = json.dumps(
        {
            "next": "on",
            "results": [{"url": url} for url in ("a", "b", "b", "c", "d", None)],
        }
    )
    pages = [
        ("list", 0, 429, ""),
        ("list", 0, 200, page_body),
        ("list", 100, 200, "<html>"),
        ("list", 200, 500, ""),
    ]
    entities = [("a", 200, make_entity_json(1, types=[make_type()])), ("b", None, None)]
    entities += [("b", 200, make_entity_json(1, species={"url": "t"}))]
    entities += [("c", 404, ""), ("d", 200, make_entity_json(2))]
    return write_tables(
        tmp_path,
        api_pages=[(n, *row) for n, row in enumerate(pages)],
        api_entities=[
            (n, url, FIRST, *response)
            for n, (url, *response) in enumerate(entities, 10)
        ],
        api_species=[
            (20, "s", 200, "[]"),
            (21, "s", 200, "{}"),
            (22, "s", 500, ""),
            (23, "t", 500, ""),
        ],
    )
