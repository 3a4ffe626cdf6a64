"""DuckDB SQL equivalents of the query response jobs."""

from lumenfold.plans.shared_sql import bindings, number, try_parse_json_sql, year

FLATTEN_BINDINGS = f"""
    WITH replies AS (
        SELECT reply_id, list_distinct(json_extract_string(body, '$.head.vars[*]')) AS names,
               json_extract(body, '$.results.bindings[*]') AS entries
        FROM (SELECT reply_id, {try_parse_json_sql("reply_body")} AS body FROM api_replies)
    ), results AS (
        SELECT reply_id, names, generate_subscripts(entries, 1) - 1 AS binding_no, unnest(entries) AS binding
        FROM replies
    )
    SELECT reply_id, binding_no::INTEGER AS binding_no, variable_name,
           json_extract(binding, variable_name) ->> 'value' AS bound_value,
           json_extract(binding, variable_name) ->> 'xml:lang' AS lang
    FROM (SELECT *, unnest(names) AS variable_name FROM results)
"""

SOFTWARE_PER_YEAR_SQL = f"""
    SELECT first_year, count(*) AS programs, sum(count(*)) OVER ()::BIGINT AS total_programs
    FROM (SELECT min({year("year")}) AS first_year FROM ({bindings("software", "softwareLabel", "year")})
          WHERE softwareLabel IS NOT NULL GROUP BY softwareLabel)
    WHERE first_year IS NOT NULL
    GROUP BY first_year
"""

LATEST_COUNTRY_POPULATION = f"""
    WITH figures AS (
        SELECT countryLabel AS country_label, {year("year")} AS latest_year, {number("population", 18)} AS population
        FROM ({bindings("country_population", "countryLabel", "year", "population")})
    ), latest AS (
        SELECT * FROM figures WHERE COLUMNS(*) IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY country_label ORDER BY latest_year DESC, population DESC) = 1
    )
    SELECT *, population = min(population) OVER () AS is_lowest, population = max(population) OVER () AS is_highest
    FROM latest
"""

_ARTICLES = f"""
    SELECT DISTINCT title, subjectLabel AS subject_label, {year("year")} AS publication_year
    FROM ({bindings("articles", "title", "subjectLabel", "year")})
    WHERE title IS NOT NULL AND subjectLabel IS NOT NULL AND publication_year > 2010
"""

TOP_SUBJECT_PER_YEAR = f"""
    SELECT *, sum(articles) OVER (PARTITION BY publication_year)::BIGINT AS year_articles
    FROM (SELECT publication_year, subject_label, count(*) AS articles FROM ({_ARTICLES}) GROUP BY ALL)
    QUALIFY articles = max(articles) OVER (PARTITION BY publication_year)
"""

TOP_TEN_SUBJECTS = f"""
    SELECT row_number() OVER (ORDER BY articles DESC, subject_label)::INTEGER AS subject_rank, *
    FROM (SELECT subject_label, count(*) AS articles FROM ({_ARTICLES}) GROUP BY ALL)
    QUALIFY subject_rank <= 10
"""
