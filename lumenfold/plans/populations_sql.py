"""DuckDB SQL equivalents of the population jobs."""

from lumenfold.plans.shared_sql import data_lines_sql

POPULATION_FILE_EXTREMES = f"""
    WITH parsed AS (
        SELECT file_path, regexp_full_match(line, '[0-9]{{1,4}},[0-9]{{1,18}}') AS fits,
               if(fits, TRY_CAST(split_part(line, ',', 1) AS INTEGER), NULL) AS ref_year,
               if(fits, TRY_CAST(split_part(line, ',', 2) AS BIGINT), NULL) AS population
        FROM ({data_lines_sql("population/[^/]*[.]csv")})
    )
    SELECT file_path, count(*) FILTER (fits) AS valid_lines, count(*) FILTER (NOT fits) AS invalid_lines,
           min(population) AS min_population, max(population) AS max_population,
           first(ref_year ORDER BY population DESC NULLS LAST, ref_year) AS peak_year
    FROM data_files LEFT JOIN parsed USING (file_path)
    WHERE regexp_full_match(file_path, 'population/[^/]*[.]csv')
    GROUP BY ALL
"""

POPULATION_MEANS_BY_YEAR = """
    SELECT ref_year, count(*) AS figures, sum(population)::DECIMAL(38, 0) AS total_population,
           avg(population) AS arithmetic_mean,
           CASE sign(min(population)) WHEN 0 THEN 0 WHEN 1 THEN geomean(greatest(population, 1)) END AS geometric_mean,
           CASE sign(min(population)) WHEN 0 THEN 0 WHEN 1 THEN count(*) / sum(1 / population) END AS harmonic_mean
    FROM populations WHERE ref_year IS NOT NULL AND population IS NOT NULL
    GROUP BY ALL
"""

TOP_DISTINCT_POPULATIONS = """
    SELECT rank() OVER (ORDER BY population DESC)::INTEGER AS value_rank, population, count(*) AS occurrences
    FROM populations WHERE population IS NOT NULL
    GROUP BY population QUALIFY value_rank <= 5
"""


def _ranking_sql(year: int) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY max(population) DESC, place_label) AS rank_no,
               place_label AS place_{year}, max(population) AS population_{year}
        FROM populations WHERE ref_year = {year} AND place_label IS NOT NULL AND population IS NOT NULL
        GROUP BY place_label
    """


PAIR_RANKINGS_BY_POSITION = f"""
    SELECT *, population_2020 / nullif(population_1970, 0) AS ratio
    FROM ({_ranking_sql(1970)}) JOIN ({_ranking_sql(2020)}) USING (rank_no)
"""

POPULATION_LINEAR_FORECAST = """
    WITH figures AS (
        SELECT *, row_number() OVER (PARTITION BY place_label ORDER BY ref_year, population) <= 40 AS trains
        FROM populations WHERE ref_year >= 1960 AND place_label IS NOT NULL AND population IS NOT NULL
    ), fits AS (
        SELECT place_label, count(*) AS train_rows, regr_slope(population, ref_year) AS slope,
               regr_intercept(population, ref_year) AS intercept
        FROM figures WHERE trains GROUP BY ALL HAVING count(DISTINCT ref_year) > 1
    )
    SELECT place_label, train_rows, count(*) FILTER (NOT trains) AS test_rows, slope, intercept,
           sqrt(avg((intercept + slope * ref_year - population) ** 2) FILTER (NOT trains)) AS test_rmse
    FROM fits JOIN figures USING (place_label)
    GROUP BY ALL
"""
