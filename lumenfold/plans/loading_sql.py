"""DuckDB SQL equivalents of the loading jobs."""

from lumenfold.plans.shared_sql import data_lines_sql

_FIELD = '(?:"((?:[^"]|"")*)"|([^"@][^@]*)?)'


def _typed_field_sql(field_alias: str, data_type: str) -> str:
    text_expr = f"""concat(replace(parts.{field_alias}_wrapped, '""', '"'), parts.{field_alias})"""
    numeric_expr = f"if(regexp_full_match({text_expr}, '[+-]?[0-9]+'), TRY_CAST({text_expr} AS {data_type}), NULL)"
    return text_expr if data_type == "TEXT" else numeric_expr


def _two_column_load_stats_sql(
    table: str, path_pattern: str, separator: str, **column_types: str
) -> str:
    line_pattern, (first_type, second_type) = (
        f"^{_FIELD}@{_FIELD}$".replace("@", separator),
        column_types.values(),
    )
    parsed_lines_sql = f"""
        SELECT whole, {_typed_field_sql("a", first_type)} AS a, {_typed_field_sql("b", second_type)} AS b, whole AND a NOTNULL AND b NOTNULL AS loaded
        FROM (SELECT regexp_matches(line, '{line_pattern}') AS whole,
                     regexp_extract(line, '{line_pattern}', ['a_wrapped', 'a', 'b_wrapped', 'b']) AS parts
              FROM ({data_lines_sql(path_pattern)}))
    """
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{column_name}' AS column_name, count(*) FILTER (loaded) AS loaded_rows,
               count(*) FILTER (NOT whole) AS malformed_lines, count(*) FILTER (whole AND {field_alias} ISNULL) AS misfits,
               count(DISTINCT {field_alias}) FILTER (loaded) AS distinct_values,
               (min({field_alias}) FILTER (loaded))::TEXT AS min_value, (max({field_alias}) FILTER (loaded))::TEXT AS max_value
        FROM ({parsed_lines_sql})
        """ for field_alias, column_name in zip("ab", column_types, strict=True))


LOAD_DECLARED_TABLES = f"""
    {_two_column_load_stats_sql("releases", "languages/[^/]*[.]csv", ",", name="TEXT", year="INTEGER")} UNION ALL
    {_two_column_load_stats_sql("tab_releases", "languages/[^/]*[.]tsv", r"\t", name="TEXT", year="INTEGER")} UNION ALL
    {_two_column_load_stats_sql("census", "population/[^/]*[.]csv", ",", year="INTEGER", population="BIGINT")}
"""
