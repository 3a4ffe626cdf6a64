"""DuckDB SQL equivalents of the text statistics jobs."""

from lumenfold.plans.shared_sql import LINE_END_PATTERN, WORD_PATTERN


def _split_lines_sql(expr: str) -> str:
    return f"if({expr} = '', [], regexp_split_to_array(regexp_replace({expr}, '({LINE_END_PATTERN})$', ''), '{LINE_END_PATTERN}'))"


CSV_TEXT_TOTALS = f"""
    WITH files AS (SELECT * FROM data_files WHERE ends_with(file_path, '.csv')),
    text_lines AS (SELECT file_path, unnest({_split_lines_sql("file_text")}) AS line FROM files)
    SELECT coalesce(file_path, 'ALL') AS file_path, count(line) AS line_count,
           coalesce(sum(length(line)), 0)::BIGINT AS char_count,
           coalesce(sum(len(string_split(line, ','))), 0)::BIGINT AS comma_tokens,
           coalesce(sum(len(string_split(line, ' '))), 0)::BIGINT AS space_tokens,
           coalesce(sum(len(regexp_extract_all(line, 'Language'))), 0)::BIGINT AS language_hits
    FROM files LEFT JOIN text_lines USING (file_path)
    GROUP BY ROLLUP (files.file_path)
"""

HTML_DIV_COUNTS = r"""
    SELECT *, sum(bare_divs) OVER ()::BIGINT AS total_bare_divs, sum(all_divs) OVER ()::BIGINT AS total_all_divs
    FROM (SELECT page_id, len(regexp_extract_all(coalesce(html, ''), '<div>|<div/>')) AS bare_divs,
                 len(regexp_extract_all(coalesce(html, ''), '<div[>/ \t\r\n]')) AS all_divs
          FROM pages)
"""

HTML_FILE_STATS = f"""
    SELECT page_id, length(text) AS char_count, len({_split_lines_sql("text")}) AS line_count, len(words) AS word_count,
           len(list_distinct(words)) AS distinct_words, words[:20] AS first_words
    FROM (SELECT page_id, coalesce(html, '') AS text, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM pages)
"""

_WORDS = f"SELECT doc_id, unnest(regexp_extract_all(text, '{WORD_PATTERN}')) AS word FROM documents"

WORD_FREQUENCIES = f"""
    SELECT word, count(*) AS occurrences, count(DISTINCT doc_id) AS document_count FROM ({_WORDS}) GROUP BY word
"""

PALINDROME_WORDS = f"""
    SELECT word, length(word)::INTEGER AS word_length, count(*) AS occurrences FROM ({_WORDS})
    GROUP BY word HAVING string_split(word, '') = list_reverse(string_split(word, ''))
"""
