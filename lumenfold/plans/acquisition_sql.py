"""DuckDB reference queries for the download jobs that need no decoding."""

_REDIRECT_CONDITION = (
    "http_status IN (301, 302, 303, 307, 308) AND redirect_to IS NOT NULL"
)


def _fetch_urls_sql(urls_query: str) -> str:
    return f"""
        WITH RECURSIVE hops AS (
            SELECT DISTINCT url AS start, url, 0 AS redirects FROM ({urls_query})
            UNION ALL
            SELECT start, redirect_to, redirects + 1 FROM hops JOIN web_responses USING (url)
            WHERE {_REDIRECT_CONDITION} AND redirects < 30
        )
        SELECT start AS url, hops.url AS final_url, redirects, http_status AS final_status,
               CASE WHEN {_REDIRECT_CONDITION} THEN 'too_many_redirects' WHEN http_status IS NULL THEN 'no_answer'
                    WHEN http_status != 200 THEN 'http_error' END AS failure,
               if(http_status = 200, body_bytes, NULL) AS content
        FROM hops LEFT JOIN web_responses USING (url)
        QUALIFY redirects = max(redirects) OVER (PARTITION BY start)
    """


FETCH_IMAGE_URLS = f"""
    SELECT * EXCLUDE (content), sha256(content) AS content_sha256
    FROM ({_fetch_urls_sql("SELECT obj AS url FROM graph_triples WHERE pred = 'image'")})
"""

# Casting BLOB to VARCHAR preserves ASCII characters, which is all the token count depends on.
DOWNLOAD_ENTITY_PAGES = f"""
    SELECT *, coalesce(sum(link_tokens) OVER (), 0)::BIGINT AS total_link_tokens
    FROM (
        SELECT url, content IS NOT NULL AS saved,
               len([1 FOR piece IN string_split(content::VARCHAR, ',')
                    IF contains(piece, 'encyclopedia.example')]) AS link_tokens
        FROM ({_fetch_urls_sql("SELECT url FROM web_responses WHERE starts_with(url, 'https://kb.example.org/data/')")})
    )
"""
