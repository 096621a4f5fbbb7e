"""Reference DuckDB SQL for the corpus jobs with an exact expected result. Tests compare each job against its query."""

URL_VERDICTS_SQL = r"""
WITH sites(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), patterns(pattern, regex) AS (
    SELECT '^' || word || '^', '(^|[^a-z0-9])' || word || '([^a-z0-9]|$)'
    FROM unnest(['bets', 'casino', 'porn', 'xxx', 'spam']) AS words(word)
    UNION ALL VALUES ('/wp-admin/', '/wp-admin/'), ('/login.*', '/login[.]'), ('/tag/*/page/', '/tag/.*/page/')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), fitted AS (
    SELECT *, (
        SELECT max_by({'rule': s.host || s.path, 'verdict': s.verdict}, length(s.host || s.path))
        FROM sites AS s WHERE ends_with('.' || p.host, '.' || s.host) AND starts_with(p.path, s.path)
    ) AS site, (SELECT max(pattern) FROM patterns WHERE regexp_matches(lower(p.host || p.path), regex)) AS found
    FROM parts AS p
)
SELECT page_id, host, path, site.rule AS rule,
    coalesce(site.verdict, if(found IS NULL, 'allow', 'block')) AS verdict, if(site IS NULL, found, NULL) AS pattern
FROM fitted
"""

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""
