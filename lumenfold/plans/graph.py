"""Jobs that turn the knowledge graph into tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, isnotnull, when

from lumenfold.functions.geo import parse_geo_point
from lumenfold.functions.numbers import parse_unsigned_int
from lumenfold.functions.times import leading_year
from lumenfold.operators.graph import (
    LABEL,
    Property,
    attach_labels,
    build_entity_table,
    follow,
    find_subjects,
)
from lumenfold.operators.ordering import number_rows
from lumenfold.plans.registry import job
from lumenfold.plans.replies import RECENT_AFTER
from lumenfold.sources.folders import materialize
from lumenfold.sources.tables import load_table

ENGLISH_LABEL = Property(LABEL, "en")


def _parse_recent_year(date: str) -> Column:
    return when(leading_year(date) > RECENT_AFTER, leading_year(date))


def city_images(triples: DataFrame) -> DataFrame:
    cities = find_subjects(triples, "city_id", "big_city")
    return build_entity_table(
        cities, triples, country_id=Property("country"), image_url=Property("image")
    )


@job
def article_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles with an English title per subject and year after 2010.

    An article with several subjects or years counts under each. Subjects with the same English label are merged.
    """
    triples = load_table(spark, data_dir, "graph_triples")
    articles = build_entity_table(
        find_subjects(triples, "article", "scientific_article"),
        triples,
        has_title=Property("title", "en", isnotnull),
        publication_year=Property("publication_date", parse=_parse_recent_year),
        subject=Property("main_subject"),
    )
    return (
        follow(
            articles, triples, "subject", "main_subject", subject_label=ENGLISH_LABEL
        )
        .groupBy("publication_year", "subject_label")
        .agg(count_distinct("article").alias("articles"))
    )


@job
def heritage_site_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the world heritage sites with their country, English label and position, for use as map markers.

    Sites with malformed or out-of-range coordinates are kept, with null latitude and longitude.
    """
    triples = load_table(spark, data_dir, "graph_triples")
    sites = build_entity_table(
        find_subjects(triples, "site_id", "world_heritage", pred="heritage_status"),
        triples,
        country_id=Property("country"),
        site_label=ENGLISH_LABEL,
        coordinates=Property("coordinates"),
    )
    return sites.withColumn("point", parse_geo_point("coordinates")).select(
        *sites.columns, "point.*"
    )


@job
def language_entity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the programming languages with their English label, paradigms and year of inception."""
    triples = load_table(spark, data_dir, "graph_triples")
    languages = build_entity_table(
        find_subjects(triples, "entity_id", "programming_language"),
        triples,
        language_label=ENGLISH_LABEL,
        inception_year=Property("inception", parse=leading_year),
        paradigm=Property("paradigm"),
    )
    labelled = follow(
        languages, triples, "paradigm", "paradigm", paradigm_label=ENGLISH_LABEL
    )
    return labelled.select(
        "entity_id", "language_label", "paradigm_label", "inception_year"
    ).distinct()


@job
def city_image_catalog(
    spark: SparkSession, data_dir: str, *, lang: str = "fr"
) -> DataFrame:
    """List the big cities with their country and image, using labels in `lang` and falling back to entity ids."""
    triples = load_table(spark, data_dir, "graph_triples")
    cities = materialize(city_images(triples))
    return attach_labels(
        cities, triples, lang, city_label="city_id", country_label="country_id"
    )


@job
def country_population_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each country's population statements to their values and dates, and number the rows by country and year."""
    triples = load_table(spark, data_dir, "graph_triples")
    countries = build_entity_table(
        find_subjects(triples, "country", "country"),
        triples,
        country_label=ENGLISH_LABEL,
        statement=Property("population_statement"),
    )
    populations = follow(
        countries,
        triples,
        "statement",
        "population_statement",
        ref_year=Property("point_in_time", parse=leading_year),
        population=Property(
            "population_value", parse=lambda value: parse_unsigned_int(value, 18)
        ),
    )
    sort_columns = ["country_label", "ref_year", "population"]
    return number_rows(
        populations.select(*sort_columns).distinct(), sort_columns, start=1
    ).rows
