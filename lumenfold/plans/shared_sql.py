"""DuckDB SQL fragments shared by multiple job queries."""

# Matches one or more characters without the Unicode White_Space property.
WORD_PATTERN = r"[^\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

LINE_END_PATTERN = r"\r\n|\r|\n"


def number(expr: str, max_digits: int, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,{max_digits}}}') THEN TRY_CAST({expr} AS {data_type}) END"


def year(expr: str) -> str:
    return number(expr, 4, "INTEGER")


def try_parse_json_sql(expr: str) -> str:
    return f"(CASE WHEN json_valid({expr}) THEN {expr} END)::JSON"


def json_records_sql(directory: str) -> str:
    """Return SQL selecting `file_path, record_no, record` for each element of a directory's JSON array files."""
    return f"""
        SELECT file_path, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
        FROM (SELECT file_path, json_extract({try_parse_json_sql("file_text")}, '$[*]') AS records
              FROM data_files WHERE regexp_full_match(file_path, '{directory}/[^/]*[.]json'))
    """


def data_lines_sql(path_pattern: str) -> str:
    """Return SQL selecting `file_path, line` from matching files, skipping headers and empty lines."""
    return f"""
        SELECT * FROM (
            SELECT file_path, unnest(regexp_split_to_array(file_text, '{LINE_END_PATTERN}')[2:]) AS line
            FROM data_files WHERE regexp_full_match(file_path, '{path_pattern}')
        ) WHERE line != ''
    """


def bindings(topic: str, *variables: str) -> str:
    """Return SQL selecting one string column per variable from the bindings in a topic's responses."""
    select_list = ", ".join(
        f"binding ->> '$.{variable}.value' AS {variable}" for variable in variables
    )
    return f"""
        SELECT {select_list}
        FROM (SELECT unnest(json_extract({try_parse_json_sql("reply_body")}, '$.results.bindings[*]')) AS binding
              FROM api_replies WHERE topic = '{topic}')
    """


def latest_feedback_sql(feedback_table: str = "photo_feedback") -> str:
    return f"""
        SELECT user_id, photo_id, feedback_id, rated_at, verdict FROM {feedback_table}
        QUALIFY row_number() OVER (PARTITION BY user_id, photo_id ORDER BY rated_at DESC, feedback_id DESC) = 1
    """


def likes(feedback_table: str = "photo_feedback") -> str:
    return f"""
        SELECT user_id, photo_id FROM ({latest_feedback_sql(feedback_table)}) JOIN photos USING (photo_id)
        WHERE verdict = 'Favorite'
    """


CHART_FACETS = """
    SELECT photo_id, facet, coalesce(facet_value, 'unknown') AS facet_value FROM (
        SELECT photo_id, 'year' AS facet, taken_year::VARCHAR AS facet_value FROM photos
        UNION ALL SELECT photo_id, 'size', size_class FROM photos
        UNION ALL SELECT photo_id, 'orientation', orientation FROM photos
        UNION ALL SELECT photo_id, 'camera', camera_model FROM photos
        UNION ALL SELECT photo_id, 'color', unnest(list_distinct(colors)) FROM photos
        UNION ALL SELECT photo_id, 'color', NULL FROM photos WHERE coalesce(list_count(colors), 0) = 0
    )
"""
