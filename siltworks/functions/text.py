"""String cleaning and matching with strict whitespace and case handling."""

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    create_map,
    levenshtein,
    lit,
    nullif,
    struct,
    translate,
    try_element_at,
    when,
)


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, so non-ASCII characters are never mapped to ASCII letters."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def map_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `text` in `mapping` by exact match. Return null if it is unmapped."""
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(lookup_map.cast("map<string,string>"), text)


def apply_corrections(text: Column, corrections: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `corrections`, leaving all others unchanged."""
    return coalesce(map_values(text, corrections), text)


def match_ignore_case(text: Column, candidates: Iterable[str]) -> Column:
    """Return the candidate that equals `text` ignoring ASCII case, or null."""
    return map_values(
        ascii_lower(text), {candidate.lower(): candidate for candidate in candidates}
    )


def fuzzy_match(text: Column, candidates: Iterable[str], max_edits: int) -> Column:
    """Return the closest candidate by Levenshtein distance, ignoring ASCII case, or null if none is within `max_edits`.

    Ties are broken by lexicographic order.
    """

    def score_candidate(candidate: str) -> Column:
        distance = levenshtein(ascii_lower(text), lit(candidate.lower()), max_edits)
        return when(
            distance >= 0, struct(distance.alias("edits"), lit(candidate).alias("word"))
        )

    return array_min(array(*map(score_candidate, candidates)))["word"]
