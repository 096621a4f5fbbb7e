"""DuckDB equivalents of the strict JSON parsers, used in the reference SQL that the jobs are tested against."""


def json_object_sql(text: str) -> str:
    """Return SQL that casts `text` to JSON if it is a well-formed object, or yields null otherwise."""
    return f"CASE WHEN json_valid({text}) THEN if(json_type({text}) = 'OBJECT', {text}::JSON, NULL) END"


def json_string_sql(document: str, path: str) -> str:
    """Return SQL that extracts the JSON string at a dotted path, or null."""
    return f"if(json_type({document}, '$.{path}') = 'VARCHAR', json_extract_string({document}, '$.{path}'), NULL)"


def json_integer_sql(document: str, path: str, data_type: str = "INT") -> str:
    """Return SQL that extracts the JSON integer at a dotted path, or null if missing, non-integer or out of range."""
    cast_sql = f"TRY_CAST(json_extract_string({document}, '$.{path}') AS {data_type})"
    return f"if(json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT'), {cast_sql}, NULL)"


def json_array_sql(document: str, path: str) -> str:
    """Return SQL that extracts the elements of the JSON array at a dotted path, or null."""
    return f"if(json_type({document}, '$.{path}') = 'ARRAY', json_extract({document}, '$.{path}[*]'), NULL)"
