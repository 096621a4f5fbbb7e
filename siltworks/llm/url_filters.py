"""URL filtering with allowlist and blocklist rule sets of any size.

Each rule is indexed by one literal token that every matching URL must contain, choosing the
rarest in the input URLs. URLs are joined to rules on their tokens, so regular expressions are
only evaluated for candidate rules. Rules are DataFrame rows, so this scales to millions of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    transform,
)

from siltworks.functions.text import ascii_lower
from siltworks.llm.rows import select_as, unnest_row, nest_row
from siltworks.operators.joins import lookup_join
from siltworks.operators.keyed import first_per_key, latest_per_key
from siltworks.scratch import pin_as_table

_SEPARATOR = "[^a-z0-9]"
_RULE_COLUMNS = ["kind", "rule", "verdict", "priority", "regex"]


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Return a URL's `host`, from the first `://` to `/`, `?` or `#` with A-Z lower-cased, and its `path`.

    Both are empty strings if the URL is null or has no `://`.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build site rules from rows of `host`, `path` and `verdict`.

    A rule matches URLs on its host or any subdomain by path prefix; a null path is treated as
    empty. The longest rule takes precedence. Rows without a host or verdict have no effect.
    """
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    return select_as(
        sites.filter(length("host") > 0),
        kind=lit("site"),
        rule=rule,
        verdict=col("verdict"),
        priority=length(rule),
        regex=concat(
            lit(r"\A(?:[^/]*\.)?"),
            _escape_regex(host),
            lit(r"(?=/|\z)"),
            _escape_regex(path),
        ),
        tokens=_extract_tokens(
            concat_ws("/", host, path), f"[a-z0-9]++(?={_SEPARATOR})"
        ),
    )


def build_wildcard_rules(patterns: DataFrame) -> DataFrame:
    """Build wildcard rules from rows of `pattern` and `verdict`, with lower priority than any site rule.

    A pattern matches anywhere in the host and path, ignoring ASCII case. `*` matches any text, and `^`
    matches the start, the end or one character other than an ASCII letter or digit. So `^bets^` matches
    `free-bets.example` but not `alphabets.example`. Rows without a pattern or verdict have no effect.
    """
    boundary = rf"(?:{_SEPARATOR}|\A|\z)"

    def segment_to_regex(text: Column) -> Column:
        return array_join(transform(split(text, r"\^"), _escape_regex), boundary)

    return select_as(
        patterns.filter(length("pattern") > 0),
        kind=lit("wildcard"),
        rule=col("pattern"),
        verdict=col("verdict"),
        priority=lit(0),
        regex=concat(
            lit("(?is)"),
            array_join(transform(split("pattern", r"\*+"), segment_to_regex), ".*"),
        ),
        tokens=_extract_tokens(
            col("pattern"), "(?<=[^a-z0-9*])[a-z0-9]++(?=[^a-z0-9*])"
        ),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its least frequent token in `url_tokens`; ties go to the token that sorts first.

    A rule without a complete literal token is indexed by the empty token, which every URL has.
    """
    rule_tokens = rules.dropna(subset=["verdict"]).select(
        *_RULE_COLUMNS, explode_outer("tokens").alias("token")
    )
    with_counts = rule_tokens.fillna({"token": ""}).join(
        url_tokens.groupBy("token").count(), "token", "left"
    )
    return first_per_key(
        with_counts.fillna({"count": 0}), _RULE_COLUMNS, ["count", "token"]
    ).drop("count")


def classify_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the highest-priority matching `rule`, its `rule_kind` and the `verdict` to every row.

    If no rule matches, as for a null or malformed URL, the rule is null and the verdict is `default`.
    Priority ties prefer `block` over `allow`, then the rule that sorts last. Each distinct host and
    path is evaluated once, without truncation, and duplicate rows are preserved. Existing columns
    with the same names as the added ones are replaced; empty input returns no rows.
    """
    parts = parse_url_parts(col(url_col))
    addresses = pin_as_table(select_as(pages, **parts).distinct()).rows
    address = concat("host", "path")
    tokens = array_union(_extract_tokens(address, "[a-z0-9]+"), array(lit("")))
    url_tokens = addresses.filter(address != "").withColumn("token", explode(tokens))
    rule_index = pin_as_table(index_rules(rules, url_tokens)).rows
    matches = lookup_join(url_tokens, rule_index, ["token"], "inner").filter(
        regexp_like(address, col("regex"))
    )
    best_matches = latest_per_key(
        matches.drop("token", "regex"), list(parts), ["priority", "verdict", "rule"]
    )
    return unnest_row(
        lookup_join(nest_row(pages, **parts), best_matches, list(parts)),
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        rule_kind=col("kind"),
        verdict=coalesce("verdict", lit(default)),
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"[\\.\[\]{}()*+?^$|]", r"\\$0")


def _extract_tokens(text: Column, pattern: str) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(pattern), 0)
