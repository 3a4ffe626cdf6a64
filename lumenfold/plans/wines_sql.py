"""DuckDB SQL equivalents of the wine jobs that have exact results."""

from lumenfold.sources.tables import MEASURES


def _format_columns(
    template: str, separator: str = ", ", names: tuple[str, ...] = MEASURES
) -> str:
    return separator.join(template.format(name) for name in names)


_COMPLETE_SAMPLES = (
    f"SELECT * FROM wine_samples WHERE {_format_columns('isfinite({0})', ' AND ')}"
)
_STATISTICS = """
    unnest([count({0})::DOUBLE, avg({0}), stddev_samp({0}), min({0}), quantile_cont({0}, 0.25),
            quantile_cont({0}, 0.5), quantile_cont({0}, 0.75), max({0})]) AS {0}
"""

DESCRIBE_MEASURES = f"""
    SELECT unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic, {_format_columns(_STATISTICS)}
    FROM (SELECT {_format_columns("if(isfinite({0}), {0}, NULL) AS {0}")} FROM wine_samples)
"""

_AXES = ("acidity", "sugar", "minerals")
_GRID_BIN = """
    least(floor(coalesce(({0} - min({0}) OVER ()) / nullif(max({0}) OVER () - min({0}) OVER (), 0), 0) * 10),
          9)::INTEGER AS {0}_cell
"""

WINE_SCATTER_GRID = f"""
    SELECT *, count(*) AS samples
    FROM (SELECT cultivar, {_format_columns(_GRID_BIN, names=_AXES)} FROM wine_samples
          WHERE cultivar IS NOT NULL AND {_format_columns("isfinite({0})", " AND ", _AXES)})
    GROUP BY ALL
"""

_STANDARDIZED = """
    ({0} - avg({0}) FILTER (trains) OVER ()) / coalesce(nullif(stddev_pop({0}) FILTER (trains) OVER (), 0), 1)
"""
_MIN_MAX_SCALED = """
    50 + 1950 * ({0} - min({0}) FILTER (trains) OVER ())
    / coalesce(nullif(max({0}) FILTER (trains) OVER () - min({0}) FILTER (trains) OVER (), 0), 1)
"""

SCALE_MEASURES = f"""
    SELECT sample_id, if(trains, 'train', 'test') AS split_name, [{_format_columns(_STANDARDIZED)}] AS standardized,
           [{_format_columns(_MIN_MAX_SCALED)}] AS ranged
    FROM (SELECT *, row_number() OVER (ORDER BY sample_id) <= (7 * count(*) OVER () + 9) // 10 AS trains
          FROM ({_COMPLETE_SAMPLES}))
"""

POLYNOMIAL_FEATURES = f"""
    SELECT sample_id, [1::DOUBLE] || x || flatten([[x[i] * other FOR other IN x[i:]] FOR i IN range(1, 9)]) AS terms
    FROM (SELECT sample_id, [{_format_columns("{0}")}] AS x FROM ({_COMPLETE_SAMPLES}))
"""
