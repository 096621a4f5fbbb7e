"""Test catalog validation, loading, crawling and deletion on small synthetic documents."""

import json
from datetime import date

import pytest
from siltworks.plans.catalog import upkeep
from siltworks.plans.catalog.documents import parse_responses, fetch_species_generations
from siltworks.sources.rest import RecordedService
from tests.helpers import assert_rows, create_df

MISSING = object()


def drop_missing_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not MISSING}


def make_entity_json(entity_id=1, **fields) -> str:
    return json.dumps(
        drop_missing_fields(
            {
                "id": entity_id,
                "name": f"e{entity_id}",
                "species": {"url": "s"},
                **fields,
            }
        )
    )


def make_type(name="fire", slot=1) -> dict:
    return drop_missing_fields({"type": {"name": name}, "slot": slot})


def make_ability(name="dig", is_hidden=False, slot=1) -> dict:
    return drop_missing_fields(
        {"ability": {"name": name}, "is_hidden": is_hidden, "slot": slot}
    )


def stat(name="hp", base_stat=10, effort=0) -> dict:
    return drop_missing_fields(
        {"stat": {"name": name}, "base_stat": base_stat, "effort": effort}
    )


def make_move_detail(method="egg", level=1, **fields) -> dict:
    return drop_missing_fields(
        {
            "move_learn_method": {"name": method},
            "level_learned_at": level,
            "version_group": {"name": "v"},
            **fields,
        }
    )


def make_move(name="hit", details=MISSING) -> dict:
    return drop_missing_fields(
        {"move": {"name": name}, "version_group_details": details}
    )


def responses(*bodies):
    return create_df(
        [(n, f"u{n}", date(2024, 1, 1), 200, body) for n, body in enumerate(bodies)],
        "api_entities",
    )


def documents(*bodies):
    return parse_responses(responses(*bodies))


def test_invalid_value_does_not_affect_other_fields(spark):
    body = make_entity_json(
        7,
        name=5,
        height="5",
        weight=5,
        types=[make_type(slot=1.5), 3],
        abilities={},
        stats=[],
    )
    parsed_df = documents(body).select(
        "corrupt",
        "id",
        "name",
        "height",
        "weight",
        "types",
        "abilities",
        "stats",
        "moves",
    )
    expected_types = [{"name": "fire", "slot": None}, {"name": None, "slot": None}]
    assert_rows(parsed_df, [(False, 7, None, None, 5, expected_types, None, [], None)])


def test_generation_is_null_only_when_response_name_is_explicitly_null(spark):
    generations = {
        "named": {"name": " i"},
        "null": {"name": None},
        "number": {"name": 1},
        "bare": {},
        "none": None,
    }
    rows = [
        (n, url, 200, json.dumps({"generation": value}))
        for n, (url, value) in enumerate(generations.items())
    ]
    urls_df = create_df(
        zip([*generations, "named", "silent", None]), "species_url string"
    )
    unknown_rows = [
        (url, url != "silent", "unknown")
        for url in ("number", "bare", "none", "silent")
    ]
    result_df = fetch_species_generations(
        urls_df, RecordedService(create_df(rows, "api_species"))
    )
    assert_rows(result_df, [("named", True, " i"), ("null", True, None), *unknown_rows])


EARLY_DOCUMENTS = [
    make_entity_json(1, types=[make_type("only in a rejected one")], stats=None),
    make_entity_json(
        1,
        types=[make_type("fire", None), make_type("Fire", 2), make_type("fire", 1)],
        abilities=[make_ability("dig", True, 3), make_ability("dig", False, 1)],
        stats=[stat("hp", 5), stat("hp", 99)],
        moves=[
            make_move("idle"),
            make_move("hit", [make_move_detail(), make_move_detail()]),
        ],
    ),
    make_entity_json(1, name=None),
]
LATE_DOCUMENTS = [
    make_entity_json(1, name="changed"),
    make_entity_json(
        2,
        types=[make_type("ice"), make_type("fire", 2)],
        moves=[make_move("hit", [make_move_detail(None)])],
    ),
]
EXPECTED_TABLES = {
    "entity": [
        (1, "e1", None, None, None, "unknown"),
        (2, "e2", None, None, None, "unknown"),
    ],
    "types": [(1, "fire", 1), (2, "Fire", 1), (3, "ice", 2)],
    "abilities": [(1, "dig", 1)],
    "moves": [(1, "idle", 1), (2, "hit", 1)],
    "entity_types": [(1, 1, None), (1, 2, 2), (2, 1, 2), (2, 3, 1)],
    "entity_abilities": [(1, 1, True, 3)],
    "entity_moves": [
        ("1:1:0", 1, 2, "egg", 1, "v"),
        ("1:1:1", 1, 2, "egg", 1, "v"),
        ("2:0:0", 2, 2, None, 1, "v"),
    ],
    "stats": [(1, "hp", 5, 0)],
}


def test_change_detection_compares_only_modeled_data(spark):
    moves = [
        make_move("a", [make_move_detail(), make_move_detail(level=2)]),
        make_move("b", [make_move_detail()]),
    ]
    equivalent_moves = [
        make_move("b", [make_move_detail()]),
        make_move("idle"),
        make_move("a", [make_move_detail(level=2)]),
        make_move("a", [make_move_detail()]),
    ]
    changes_df = upkeep.find_changed_sections(
        responses(
            make_entity_json(types=[make_type("x"), make_type("y")], moves=moves),
            make_entity_json(
                types=[make_type("y"), make_type("x"), make_type("x", 9)],
                moves=equivalent_moves,
                height=None,
                stats=[],
                unused=1,
            ),
            make_entity_json(
                types=[make_type("x"), make_type("y", None)],
                moves=[*moves, moves[1]],
                weight=1,
            ),
            make_entity_json(name="invalid", types=None),
        )
    )
    assert_rows(
        changes_df, [(2, section, 1, 0) for section in ("root", "types", "moves")]
    )
