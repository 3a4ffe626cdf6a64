"""Jobs that process raw responses from a graph query service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lumenfold.functions.numbers import parse_unsigned_int, parse_year
from lumenfold.operators.aggregates import most_frequent_per_group
from lumenfold.operators.ranking import latest_per_key, mark_extremes, top_by_count
from lumenfold.operators.user_code import sql_query
from lumenfold.operators.validation import filter_valid_rows, check_not_null
from lumenfold.plans.registry import job
from lumenfold.sources.replies import bindings_to_columns, explode_bindings
from lumenfold.sources.store import Store
from lumenfold.sources.tables import load_table

RECENT_AFTER = 2010

PROGRAMS_PER_FIRST_YEAR = """
WITH yearly AS (
    SELECT first_year, count(*) AS programs
    FROM (SELECT min(release_year) AS first_year FROM software GROUP BY software_label)
    GROUP BY first_year
)
SELECT first_year, programs, (SELECT sum(programs) FROM yearly) AS total_programs FROM yearly
"""


def load_topic_replies(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return load_table(spark, data_dir, "api_replies").where(col("topic") == topic)


@job
def flatten_bindings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten query responses into one row per result and variable, and quarantine all other responses."""
    return Store(spark, output_dir).sift(
        "bindings", explode_bindings(load_table(spark, data_dir, "api_replies"))
    )


@job
def software_per_year_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sql: str = PROGRAMS_PER_FIRST_YEAR
) -> DataFrame:
    """Run SQL against the view `software(software_label, release_year)`; by default, count first releases per year.

    The view contains the bindings that have a label and a year of one to four digits, including duplicates.
    """
    bindings = bindings_to_columns(
        load_topic_replies(spark, data_dir, "software"),
        software_label="softwareLabel",
        release_year="year",
    )
    validated = check_not_null(
        bindings.withColumn("release_year", parse_year("release_year")),
        "software_label",
        "release_year",
    )
    return sql_query(
        spark, sql, software=Store(spark, output_dir).sift("software", validated)
    )


@job
def latest_country_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each country's latest population, and flag the least and most populous countries.

    If a country has conflicting values for its latest year, the largest is used. All tied countries are flagged.
    """
    store = Store(spark, output_dir)
    columns = ["country_label", "ref_year", "population"]
    replies = load_topic_replies(spark, data_dir, "country_population")
    bindings = bindings_to_columns(
        replies, country_label="countryLabel", ref_year="year", population="population"
    )
    parsed = bindings.withColumns(
        {
            "ref_year": parse_year("ref_year"),
            "population": parse_unsigned_int("population", 18),
        }
    )
    populations = (
        store.sift("country_bindings", check_not_null(parsed, *columns))
        .select(*columns)
        .distinct()
    )
    populations = store.publish("country_populations", populations.orderBy(*columns))
    latest = latest_per_key(
        populations, ["country_label"], ["ref_year", "population"]
    ).withColumnRenamed("ref_year", "latest_year")
    return mark_extremes(latest, "population", "is_lowest", "is_highest")


def _load_recent_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    variables = {
        "title": "title",
        "subject_label": "subjectLabel",
        "publication_year": "year",
    }
    bindings = filter_valid_rows(
        bindings_to_columns(
            load_topic_replies(spark, data_dir, "articles"), **variables
        )
    ).select(*variables)
    parsed = bindings.withColumn(
        "publication_year", parse_year("publication_year")
    ).dropna()
    return parsed.where(col("publication_year") > RECENT_AFTER).distinct()


@job
def top_subject_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the subjects with the most articles in each year after 2010.

    Articles are deduplicated across responses by title, subject and year. All tied subjects are
    returned.
    """
    articles = _load_recent_articles(spark, data_dir)
    return most_frequent_per_group(
        articles, "publication_year", "subject_label", "articles", "year_articles"
    )


@job
def top_ten_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten subjects with the most articles after 2010."""
    return top_by_count(
        _load_recent_articles(spark, data_dir),
        "subject_label",
        10,
        "subject_rank",
        "articles",
    )
