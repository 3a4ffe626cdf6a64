"""DuckDB SQL equivalents of the language jobs."""

from lumenfold.plans.shared_sql import (
    WORD_PATTERN,
    data_lines_sql,
    json_records_sql,
    year,
)

LANGUAGES_PER_YEAR = f"""
    SELECT release_year, count(*) AS languages, count(DISTINCT label) AS distinct_labels
    FROM (SELECT record ->> 'languageLabel' AS label, {year("(record ->> 'year')")} AS release_year
          FROM ({json_records_sql("languages")}))
    WHERE label IS NOT NULL AND release_year IS NOT NULL
    GROUP BY ALL
"""

NAME_AND_YEAR_PATTERN = (
    '^(?:"((?:[^"]|"")+)"|([^"@][^@]*))@(?:([0-9]{1,4})|"([0-9]{1,4})")$'
)


def _parse_delimited_sql(extension: str, separator: str) -> str:
    return f"""
        SELECT file_path, regexp_extract(line, '{NAME_AND_YEAR_PATTERN.replace("@", separator)}',
                                         ['wrapped', 'plain', 'year', 'wrapped_year']) AS parts
        FROM ({data_lines_sql(f"languages/[^/]*[.]{extension}")})
    """


LOAD_DELIMITED_LANGUAGES = f"""
    SELECT file_path, concat(replace(parts.wrapped, '""', '"'), parts.plain) AS language_label,
           TRY_CAST(concat(parts.year, parts.wrapped_year) AS INTEGER) AS release_year, count(*) AS copies
    FROM ({_parse_delimited_sql("csv", ",")} UNION ALL {_parse_delimited_sql("tsv", r"\t")})
    WHERE release_year IS NOT NULL
    GROUP BY ALL
"""

CONVERT_LANGUAGE_FORMATS = (
    "SELECT unnest(['parquet', 'orc', 'csv']) AS file_format, * FROM language_records"
)

PARADIGM_YEAR_CROSSTAB = """
    WITH kept AS (SELECT * FROM language_records WHERE paradigm_label IS NOT NULL AND release_year IS NOT NULL),
    grid AS (
        SELECT paradigm_label, unnest((SELECT list(DISTINCT release_year) FROM kept)) AS release_year
        FROM (SELECT DISTINCT paradigm_label FROM kept)
    )
    SELECT paradigm_label, release_year, count(language_label) AS languages
    FROM grid LEFT JOIN kept USING (paradigm_label, release_year)
    GROUP BY ALL
"""

CLEAN_LANGUAGE_RECORDS = """
    SELECT language_label AS language_name, coalesce(paradigm_label, 'unknown') AS paradigm, release_year,
           (floor(release_year / 10) * 10)::INTEGER AS decade, release_year % 2 = 0 AS is_even,
           CASE WHEN contains(language_label, 'Query') THEN 'query'
                WHEN contains(language_label, 'Language') THEN 'language' ELSE 'other' END AS name_kind
    FROM language_records WHERE language_label != '' AND release_year != 0
"""

DESCRIBE_LANGUAGE_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{data_type}' AS column_type, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (v IS NOT NULL), 0)::BIGINT AS filled_count, count(v) AS distinct_count,
           (first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL))::VARCHAR AS top_value,
           max(n) FILTER (v IS NOT NULL) AS top_count
    FROM (SELECT {name} AS v, count(*) AS n FROM language_records GROUP BY ALL)
    """
    for name, data_type in (
        ("language_label", "string"),
        ("paradigm_label", "string"),
        ("release_year", "int"),
    )
)

LABEL_ENCODE_LANGUAGES = """
    SELECT if(language_label IS NULL, NULL, dense_rank() OVER (ORDER BY language_label) - 1) AS language_code,
           if(paradigm_label IS NULL, NULL, dense_rank() OVER (ORDER BY paradigm_label) - 1) AS paradigm_code, *
    FROM language_records
"""

LABEL_STRING_FEATURES = f"""
    SELECT language_label, release_year, format('{{}} ({{}})', language_label, release_year) AS caption,
           length(language_label)::INTEGER AS label_length, nullif(left(language_label, 1), '') AS first_char,
           lower(language_label) AS lower_label, string_split(language_label, ',') AS comma_pieces,
           [pair[2] FOR pair IN list_reverse_sort(
               [[lower(word), word] FOR word IN regexp_extract_all(language_label, '{WORD_PATTERN}')])] AS sorted_words
    FROM (SELECT DISTINCT language_label, release_year FROM language_records)
    WHERE language_label IS NOT NULL AND release_year IS NOT NULL
"""

USER_FUNCTION_CENTURIES = """
    SELECT language_label, release_year, floor(release_year / 100)::BIGINT + 1 AS century,
           len(regexp_extract_all(language_label, 'Language'))::INTEGER AS language_hits
    FROM language_records
"""

USER_FUNCTION_YEAR_FILTER = "SELECT * FROM language_records WHERE release_year = 1952"
