"""DuckDB equivalents of the queries that can be expressed in SQL, over views named after the input tables."""

import string

from lumenfold.llm.queries import URL_RULES


def _ascii_lower(sql_expr: str) -> str:
    return (
        f"translate({sql_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )


# Given `nodes (id)` and symmetric `links (id, other)`, label each node with the smallest id reachable from it.
_CONNECTED_COMPONENTS_CTE = """
    reach(id, other) AS (
        SELECT id, id FROM nodes UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
    ),
    components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
"""

EMBEDDING_DUPLICATES = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
    usable AS (
        SELECT vec_id, label, len(embedding) AS size, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
    ),
    links AS (
        SELECT a.vec_id AS id, b.vec_id AS other FROM usable a JOIN usable b USING (label, size)
        WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
    ),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
    FROM components LEFT JOIN links USING (id) GROUP BY id, component_id
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
    WITH RECURSIVE nodes AS (
        SELECT doc_id AS id,
               if(len(words) < 2, words, list_distinct([words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))]))
                   AS shingles
        FROM (SELECT doc_id, regexp_extract_all({_ascii_lower("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words
              FROM documents)
    ),
    members AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
    links AS (
        SELECT a.id, b.id AS other FROM members a JOIN members b USING (shingle) WHERE a.id != b.id
        GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
    FROM nodes JOIN components USING (id)
"""

URL_VERDICTS = f"""
    WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(map(str, URL_RULES))}),
    parts AS (
        SELECT page_id, {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

SOURCE_DIVERGENCES = rf"""
    WITH docs AS (
        SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
               regexp_extract_all({_ascii_lower("coalesce(text, '')")}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
        FROM documents
    ),
    uses AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
    kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
    sources AS (SELECT DISTINCT lang, source FROM docs),
    weights AS (
        SELECT lang, source, term, own,
               1 + 1000000000::HUGEINT * (own + 2) // sum(own + 2) OVER (PARTITION BY lang, source) AS p,
               1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS q
        FROM (
            SELECT lang, source, term, n, coalesce(times, 0) AS own FROM sources JOIN kept USING (lang)
            LEFT JOIN (SELECT lang, source, term, count(*) AS times FROM uses GROUP BY ALL) USING (lang, source, term)
        )
    ),
    items AS (
        SELECT lang, source, 'pair' AS part, item, sum(value) AS value FROM (
            SELECT lang, a.source, b.source AS item, (a.p - b.p) * (a.p - b.p) // (a.p + b.p) AS value
            FROM weights a JOIN weights b USING (lang, term)
            UNION ALL SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)
        ) WHERE source != item GROUP BY ALL
        UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM weights WHERE own > 0 AND p > q
    )
    SELECT lang, source, part, item, value::BIGINT AS value,
           (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
    FROM items QUALIFY part = 'pair' OR rank <= 10
"""
