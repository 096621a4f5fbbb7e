"""Reference implementations of the catalog jobs in DuckDB SQL, used for expected results in tests."""

from siltworks.functions.duckdb_sql import (
    json_array_sql,
    json_integer_sql,
    json_object_sql,
    json_string_sql,
)


def _or_null(condition: str, document: str, path: str) -> str:
    return f"({condition} OR json_type({document}, '$.{path}') = 'NULL')"


def _is_text(document: str, path: str, max_length: int, nullable: bool = False) -> str:
    condition = f"length({json_string_sql(document, path)}) <= {max_length}"
    return _or_null(condition, document, path) if nullable else condition


def _is_integer(document: str, path: str, nullable: bool = False) -> str:
    condition = f"{json_integer_sql(document, path)} IS NOT NULL"
    return _or_null(condition, document, path) if nullable else condition


def _is_measure(path: str) -> str:
    return f"({_is_integer('doc', path, nullable=True)} OR json_type(doc, '$.{path}') IS NULL)"


def _all_elements_match_sql(
    document: str, path: str, element: str, *conditions: str
) -> str:
    invalid_elements = f"list_filter({json_array_sql(document, path)}, lambda {element}: ({' AND '.join(conditions)}) IS NOT TRUE)"
    return f"(json_type({document}, '$.{path}') IS NULL OR len({invalid_elements}) = 0)"


_VALID_DETAILS = _all_elements_match_sql(
    "e",
    "version_group_details",
    "d",
    _is_text("d", "move_learn_method.name", 50, nullable=True),
    _is_text("d", "version_group.name", 100, nullable=True),
    _is_integer("d", "level_learned_at", nullable=True),
)
_VALID_SLOT = _is_integer("e", "slot", nullable=True)
_VALIDATION_RULES = {
    "json": "doc IS NOT NULL",
    "root": f"""id IS NOT NULL AND length(name) <= 100 AND json_type(doc, '$.species.url') IN ('VARCHAR', 'NULL')
                AND {_is_measure("base_experience")} AND {_is_measure("height")} AND {_is_measure("weight")}""",
    "types": _all_elements_match_sql(
        "doc", "types", "e", _is_text("e", "type.name", 50), _VALID_SLOT
    ),
    "abilities": _all_elements_match_sql(
        "doc",
        "abilities",
        "e",
        _is_text("e", "ability.name", 100),
        "json_type(e, '$.is_hidden') = 'BOOLEAN'",
        _VALID_SLOT,
    ),
    "moves": _all_elements_match_sql(
        "doc", "moves", "e", _is_text("e", "move.name", 100), _VALID_DETAILS
    ),
    "stats": _all_elements_match_sql(
        "doc",
        "stats",
        "e",
        _is_text("e", "stat.name", 50),
        _is_integer("e", "base_stat"),
        _is_integer("e", "effort"),
    ),
}
_REJECT_REASON_CASES = " ".join(
    f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
    for reason, condition in _VALIDATION_RULES.items()
)

VALIDATED_DOCUMENTS = f"""
SELECT * EXCLUDE (doc), CASE {_REJECT_REASON_CASES} END AS reason
FROM (
    SELECT response_id, url, ingest_date, doc, doc IS NULL AS corrupt,
           {json_integer_sql("doc", "id", "BIGINT")} AS id, {json_string_sql("doc", "name")} AS name,
           {json_integer_sql("doc", "base_experience")} AS base_experience, {json_integer_sql("doc", "height")} AS height,
           {json_integer_sql("doc", "weight")} AS weight, {json_string_sql("doc", "species.url")} AS species_url,
           list_transform({json_array_sql("doc", "types")}, lambda e: struct_pack(
               name := {json_string_sql("e", "type.name")}, slot := {json_integer_sql("e", "slot")})) AS types,
           list_transform({json_array_sql("doc", "abilities")}, lambda e: struct_pack(
               name := {json_string_sql("e", "ability.name")},
               is_hidden := if(json_type(e, '$.is_hidden') = 'BOOLEAN', json_extract(e, '$.is_hidden') = 'true', NULL),
               slot := {json_integer_sql("e", "slot")})) AS abilities,
           list_transform({json_array_sql("doc", "stats")}, lambda e: struct_pack(
               name := {json_string_sql("e", "stat.name")}, base_stat := {json_integer_sql("e", "base_stat")},
               effort := {json_integer_sql("e", "effort")})) AS stats,
           list_transform({json_array_sql("doc", "moves")}, lambda e: struct_pack(
               name := {json_string_sql("e", "move.name")},
               details := list_transform({json_array_sql("e", "version_group_details")}, lambda d: struct_pack(
                   learn_method := {json_string_sql("d", "move_learn_method.name")},
                   level_learned_at := {json_integer_sql("d", "level_learned_at")},
                   version_group := {json_string_sql("d", "version_group.name")})))) AS moves
    FROM (SELECT *, {json_object_sql("body")} AS doc FROM api_entities WHERE status = 200))
"""


def _successful_responses_sql(table: str, request_key: str) -> str:
    return f"""
SELECT * FROM (SELECT *, {json_object_sql("body")} AS doc,
                      row_number() OVER (PARTITION BY {request_key} ORDER BY response_id) AS attempt FROM {table})
WHERE attempt <= 3 AND status = 200 AND doc IS NOT NULL QUALIFY attempt = min(attempt) OVER (PARTITION BY {request_key})
"""


def _unnest_section_sql(source: str, section: str) -> str:
    return f"""
SELECT id AS entity_id, ingest_date, response_id, generate_subscripts({section}, 1) AS place,
       unnest({section}, max_depth := 2) FROM {source}
"""


def _deduplicate_section_sql(source: str, section: str) -> str:
    return f"FROM ({_unnest_section_sql(source, section)}) QUALIFY place = min(place) OVER (PARTITION BY response_id, name)"


def _unnest_move_details_sql(source: str) -> str:
    return f"SELECT entity_id, response_id, name, unnest(details, max_depth := 2) FROM ({_unnest_section_sql(source, 'moves')})"


SPECIES_GENERATIONS = f"""
SELECT url AS species_url, true AS answered,
       if(json_type(doc, '$.generation.name') = 'NULL', NULL, coalesce({json_string_sql("doc", "generation.name")}, 'unknown'))
           AS answer
FROM ({_successful_responses_sql("api_species", "url")})
"""

_MODEL_CTES = f"""
WITH documents AS MATERIALIZED ({VALIDATED_DOCUMENTS}),
     outcomes AS (
         SELECT *, CASE WHEN count(*) FILTER (reason IS NULL) OVER earlier > 0 THEN 'skipped'
                        WHEN reason IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS outcome
         FROM documents
         WINDOW earlier AS (PARTITION BY id ORDER BY ingest_date, response_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
     loaded AS MATERIALIZED (SELECT * FROM outcomes WHERE outcome = 'loaded'),
     entity AS (SELECT *, if(answered, answer, 'unknown') AS generation
                FROM loaded LEFT JOIN ({SPECIES_GENERATIONS}) USING (species_url)),
     entity_types AS ({_deduplicate_section_sql("loaded", "types")}),
     entity_abilities AS ({_deduplicate_section_sql("loaded", "abilities")}),
     entity_stats AS ({_deduplicate_section_sql("loaded", "stats")}),
     entity_moves AS ({_unnest_move_details_sql("loaded")}),
     members AS (
         FROM (SELECT 'types' AS dimension, * FROM entity_types
               UNION ALL BY NAME SELECT 'abilities' AS dimension, * FROM entity_abilities
               UNION ALL BY NAME SELECT 'moves' AS dimension, * FROM ({_unnest_section_sql("loaded", "moves")}))
         QUALIFY row_number() OVER (PARTITION BY dimension, name ORDER BY ingest_date, response_id, place) = 1),
     model_rows AS (
         SELECT 'entity' AS table_name, id AS entity_id, NULL AS dimension, NULL AS name FROM loaded
         UNION ALL SELECT dimension, NULL, dimension, name FROM members
         UNION ALL SELECT 'entity_types', entity_id, 'types', name FROM entity_types
         UNION ALL SELECT 'entity_abilities', entity_id, 'abilities', name FROM entity_abilities
         UNION ALL SELECT 'entity_moves', entity_id, 'moves', name FROM entity_moves
         UNION ALL SELECT 'stats', entity_id, NULL, NULL FROM entity_stats),
     table_names AS (SELECT unnest(['entity', 'types', 'abilities', 'moves', 'entity_types', 'entity_abilities',
                                    'entity_moves', 'stats']) AS table_name)
"""

PARSED_DOCUMENTS = (
    f"SELECT * EXCLUDE (url, ingest_date, reason) FROM ({VALIDATED_DOCUMENTS})"
)

INVALID_DOCUMENTS = f"SELECT response_id, url, reason FROM ({VALIDATED_DOCUMENTS}) WHERE reason IS NOT NULL"

DOCUMENT_OUTCOMES = (
    f"{_MODEL_CTES} SELECT response_id, id AS entity_id, outcome FROM outcomes"
)

PAGES_REQUESTED = f"""
WITH RECURSIVE answers AS (SELECT *, {json_array_sql("doc", "results")} AS results
                           FROM ({_successful_responses_sql("api_pages", "listing, page_offset")})),
     requested AS (
         SELECT DISTINCT listing, 0::BIGINT AS page_offset FROM api_pages
         UNION ALL
         SELECT listing, page_offset + 100 FROM requested JOIN answers USING (listing, page_offset)
         WHERE len(results) > 0 AND CASE json_type(doc, '$.next')
             WHEN 'VARCHAR' THEN (doc ->> 'next') <> ''
             WHEN 'BOOLEAN' THEN (doc ->> 'next') = 'true'
             WHEN 'ARRAY' THEN json_array_length(doc, '$.next') > 0
             WHEN 'OBJECT' THEN len(json_keys(doc, '$.next')) > 0
             ELSE TRY_CAST(doc ->> 'next' AS DOUBLE) <> 0 END)
FROM requested LEFT JOIN answers USING (listing, page_offset)
"""

FAILED_PAGES = f"SELECT listing, page_offset FROM ({PAGES_REQUESTED}) WHERE doc IS NULL"

LISTED_ENTRIES = f"""
SELECT listing, page_offset, position, {json_string_sql("entry", "name")} AS name, {json_string_sql("entry", "url")} AS url
FROM (SELECT listing, page_offset, (generate_subscripts(results, 1) - 1)::INT AS position, unnest(results) AS entry
      FROM ({PAGES_REQUESTED}))
"""

FETCH_ATTEMPTS = f"""
SELECT url, coalesce(answer.attempt, 3)::INT AS attempts, coalesce(answer.status, third.status) AS status,
       answer.response_id, length(answer.body)::INT AS body_chars, [0, 2, 6][attempts] AS wait_seconds
FROM (SELECT DISTINCT url FROM ({LISTED_ENTRIES}) WHERE url IS NOT NULL)
LEFT JOIN ({_successful_responses_sql("api_entities", "url")}) AS answer USING (url)
LEFT JOIN (FROM api_entities QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id) = 3) AS third USING (url)
"""

CRAWL_OUTCOMES = f"""
SELECT listing, page_offset, position, entries.url, id AS entity_id,
       CASE WHEN response_id IS NULL THEN 'failed'
           WHEN count(id) FILTER (reason IS NULL) OVER earlier > 0 THEN 'skipped'
            WHEN reason IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', if(answered, answer, 'unknown'), NULL) AS generation
FROM ({LISTED_ENTRIES}) AS entries
LEFT JOIN (SELECT url, response_id FROM ({_successful_responses_sql("api_entities", "url")})) USING (url)
LEFT JOIN ({VALIDATED_DOCUMENTS}) USING (response_id)
LEFT JOIN ({SPECIES_GENERATIONS}) USING (species_url)
WINDOW earlier AS (PARTITION BY id ORDER BY listing, page_offset, position
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

SPECIES_LOOKUPS = f"""{_MODEL_CTES}
SELECT species_url, coalesce(answered, false) AS answered, generation, count(*) AS entities
FROM entity WHERE species_url IS NOT NULL GROUP BY ALL
"""

CHILD_ROW_COUNTS = f"""{_MODEL_CTES}
SELECT id AS entity_id, loaded.name, count(*) FILTER (table_name = 'entity_types') AS type_rows,
       count(*) FILTER (table_name = 'entity_abilities') AS ability_rows,
       count(*) FILTER (table_name = 'entity_moves') AS move_rows, count(*) FILTER (table_name = 'stats') AS stat_rows,
       ingest_date < '2024-02-01' AS first_run
FROM loaded JOIN model_rows ON id = entity_id GROUP BY ALL
"""

DIMENSION_MEMBERS = f"""{_MODEL_CTES}
SELECT dimension, name, row_number() OVER (PARTITION BY dimension ORDER BY ingest_date, response_id, place) AS id,
       if(ingest_date < '2024-02-01', 1, 2) AS run_no, entity_id AS first_entity_id
FROM members
"""

MOVE_ROWS = f"""{_MODEL_CTES}
SELECT entity_id, name AS move_name, learn_method, level_learned_at, version_group FROM entity_moves
"""

LOAD_METRICS = f"""{_MODEL_CTES}
SELECT api_entities.ingest_date, count(*) AS responses, count(*) FILTER (outcome IS NULL) AS error_responses,
       count(*) FILTER (outcome = 'loaded') AS loaded, count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'rejected') AS rejected, count(*) FILTER (outcome <> 'rejected') AS processed,
       (sum(count(*) FILTER (outcome = 'loaded')) OVER (ORDER BY api_entities.ingest_date))::BIGINT AS stored_total
FROM api_entities LEFT JOIN outcomes USING (response_id) GROUP BY api_entities.ingest_date
"""

CHANGED_SECTIONS = f"""{_MODEL_CTES},
     valid AS (SELECT * FROM outcomes WHERE reason IS NULL),
     contents AS (
         SELECT response_id, section, list(content ORDER BY content) AS content
         FROM (SELECT response_id, 'root' AS section,
                      json_array(name, base_experience, height, weight, species_url)::VARCHAR AS content FROM valid
               UNION ALL SELECT response_id, 'types', json_array(name, slot) FROM ({_deduplicate_section_sql("valid", "types")})
               UNION ALL SELECT response_id, 'abilities', json_array(name, is_hidden, slot)
                         FROM ({_deduplicate_section_sql("valid", "abilities")})
               UNION ALL SELECT response_id, 'stats', json_array(name, base_stat, effort)
                         FROM ({_deduplicate_section_sql("valid", "stats")})
               UNION ALL SELECT response_id, 'moves', json_array(name, learn_method, level_learned_at, version_group)
                         FROM ({_unnest_move_details_sql("valid")}))
         GROUP BY ALL),
     compared AS (
         SELECT valid.response_id, unnest(['root', 'types', 'abilities', 'stats', 'moves']) AS section,
                id AS entity_id, loaded.response_id AS loaded_response_id
         FROM valid JOIN loaded USING (id))
SELECT compared.* FROM compared
LEFT JOIN contents AS later USING (response_id, section)
LEFT JOIN contents AS kept ON kept.response_id = loaded_response_id AND kept.section = compared.section
WHERE later.content IS DISTINCT FROM kept.content
"""

UNVALIDATED_VIOLATIONS = f"""{_MODEL_CTES},
     readable AS (SELECT * FROM documents WHERE NOT corrupt),
     flat AS (
         SELECT 'entity' AS table_name, id AS entity_id, '' AS name, name IS NULL AS lacking, length(name) > 100 AS long
         FROM readable
         UNION ALL SELECT 'entity_types', entity_id, name, false, length(name) > 50
         FROM ({_unnest_section_sql("readable", "types")})
         UNION ALL SELECT 'entity_abilities', entity_id, name, is_hidden IS NULL, length(name) > 100
                   FROM ({_unnest_section_sql("readable", "abilities")})
         UNION ALL SELECT 'stats', entity_id, name, base_stat IS NULL OR effort IS NULL, length(name) > 50
                   FROM ({_unnest_section_sql("readable", "stats")})
         UNION ALL SELECT 'entity_moves', entity_id, name, false,
                          length(name) > 100 OR length(learn_method) > 50 OR length(version_group) > 100
                   FROM ({_unnest_move_details_sql("readable")})),
     counts AS (
         SELECT table_name, count(lacking) FILTER (entity_id IS NULL OR name IS NULL OR lacking) AS not_null,
                count(*) FILTER (long) AS length,
                count(entity_id || ':' || name) - count(DISTINCT entity_id || ':' || name) AS primary_key,
                count(entity_id) FILTER (entity_id NOT IN (SELECT id FROM loaded)) AS foreign_key
         FROM table_names LEFT JOIN flat USING (table_name)
         WHERE table_name NOT IN ('types', 'abilities', 'moves') GROUP BY table_name)
SELECT * FROM counts UNPIVOT (violations FOR constraint_name IN (not_null, length, primary_key, foreign_key))
WHERE (table_name, constraint_name) NOT IN (('entity', 'foreign_key'), ('entity_moves', 'primary_key'))
"""

ROWS_AFTER_DELETES = f"""{_MODEL_CTES},
     marked AS (
         SELECT table_name,
                EXISTS (FROM delete_requests AS r WHERE r.target = m.dimension AND r.name = m.name)
                OR EXISTS (FROM delete_requests JOIN loaded USING (name)
                    WHERE target = 'entity' AND id = m.entity_id) AS gone
         FROM model_rows AS m)
SELECT table_name, count(gone) AS rows_before, count(*) FILTER (gone) AS rows_deleted,
       count(*) FILTER (NOT gone) AS rows_after
FROM table_names LEFT JOIN marked USING (table_name) GROUP BY ALL
"""

ACCESS_PATH_COUNTS = f"""{_MODEL_CTES}
SELECT access_path, value, count(*) AS row_count
FROM (SELECT 'generation' AS access_path, generation AS value FROM entity
      UNION ALL SELECT 'type', name FROM entity_types UNION ALL SELECT 'move', name FROM entity_moves
      UNION ALL SELECT 'learn_method', learn_method FROM entity_moves UNION ALL SELECT 'stat_name', name
      FROM entity_stats)
GROUP BY ALL
"""

TABLE_ROW_COUNTS = f"""{_MODEL_CTES}
SELECT table_name, (SELECT count(*) FROM model_rows AS m WHERE m.table_name = t.table_name) AS total
FROM table_names AS t
"""

TABLE_GROWTH = f"""{_MODEL_CTES},
     added AS (
         SELECT table_name, if(coalesce(loaded.ingest_date, members.ingest_date) < '2024-02-01', 1, 2) AS added_in
         FROM model_rows LEFT JOIN members USING (dimension, name) LEFT JOIN loaded ON id = model_rows.entity_id)
SELECT run_no, table_name, count(*) FILTER (added_in = run_no) AS rows_added,
       count(*) FILTER (added_in <= run_no) AS rows_total
FROM (SELECT table_name, unnest([1, 2, 3]) AS run_no FROM table_names) LEFT JOIN added USING (table_name) GROUP BY ALL
"""

ENTITY_OVERVIEW = f"""{_MODEL_CTES}
SELECT id, name, generation, height AS height_dm, weight AS weight_hg, base_experience FROM entity
"""

ENTITY_TYPES = f"""{_MODEL_CTES}
SELECT id, loaded.name, t.name AS type_name, slot FROM loaded JOIN entity_types AS t ON id = entity_id
"""

ENTITY_ABILITIES = f"""{_MODEL_CTES}
SELECT id, loaded.name, a.name AS ability_name, is_hidden, slot FROM loaded JOIN entity_abilities AS a ON id = entity_id
"""

ENTITY_STATS = f"""{_MODEL_CTES}
SELECT id, loaded.name, s.name AS stat_name, base_stat, effort FROM loaded JOIN entity_stats AS s ON id = entity_id
"""

TOP_ENTITIES_BY_HP = f"""{_MODEL_CTES}
SELECT id, entity.name, generation, base_stat AS hp FROM entity JOIN entity_stats AS s
       ON id = entity_id AND s.name = 'hp'
ORDER BY hp DESC, id LIMIT 10
"""

GENERATION_COUNTS = f"{_MODEL_CTES} SELECT generation, count(*) AS total_entities FROM entity GROUP BY ALL"

TYPE_FREQUENCY = f"{_MODEL_CTES} SELECT name AS type_name, count(*) AS total_entities FROM entity_types GROUP BY ALL"

MOVES_PER_METHOD = f"{_MODEL_CTES} SELECT learn_method, count(DISTINCT name) AS total_moves FROM entity_moves GROUP BY ALL"

REPORT_SIZES = f"""{_MODEL_CTES}
SELECT 'entity_overview' AS report, count(*) AS row_count FROM entity
UNION ALL SELECT 'entity_types_report', count(*) FROM entity_types
UNION ALL SELECT 'entity_abilities_report', count(*) FROM entity_abilities
UNION ALL SELECT 'entity_stats_report', count(*) FROM entity_stats
UNION ALL SELECT 'top_entities_by_hp', least(count(*), 10) FROM entity_stats WHERE name = 'hp'
UNION ALL SELECT 'count_by_generation', count(DISTINCT [generation]) FROM entity
UNION ALL SELECT 'type_frequency', count(DISTINCT name) FROM entity_types
UNION ALL SELECT 'distinct_moves_by_method', count(DISTINCT [learn_method]) FROM entity_moves
UNION ALL SELECT 'table_row_counts', count(*) FROM table_names
"""

STRONGEST_PER_TYPE = f"""{_MODEL_CTES}
SELECT t.name AS type_name, generation,
       (row_number() OVER (PARTITION BY t.name, generation ORDER BY stat_total DESC, id))::INT AS place,
       id, entity.name, stat_total,
       (SELECT coalesce(string_agg(a.name, '|' ORDER BY a.name), '') FROM entity_abilities AS a WHERE a.entity_id = id)
           AS abilities,
       (SELECT count(DISTINCT m.name) FROM entity_moves AS m WHERE m.entity_id = id) AS distinct_moves
FROM entity JOIN (SELECT entity_id AS id, name FROM entity_types) AS t USING (id)
JOIN (SELECT entity_id AS id, sum(base_stat)::BIGINT AS stat_total FROM entity_stats GROUP BY ALL) USING (id)
QUALIFY place <= 3
"""
