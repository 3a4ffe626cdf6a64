"""DuckDB SQL equivalents of the knowledge graph jobs."""

from lumenfold.plans.shared_sql import number


def _class_members_sql(alias: str, class_id: str, pred: str = "instance_of") -> str:
    return f"(SELECT subj AS {alias} FROM graph_triples WHERE pred = '{pred}' AND obj = '{class_id}')"


def _property_join_sql(
    join_key: str,
    pred: str,
    alias: str,
    value_expr: str = "obj",
    condition: str = "true",
) -> str:
    return f"""
        JOIN (SELECT subj AS {join_key}, {value_expr} AS {alias} FROM graph_triples
              WHERE pred = '{pred}' AND {condition} AND {alias} IS NOT NULL) USING ({join_key})
    """


_YEAR_EXPR = "TRY_CAST(regexp_extract(obj, '^([0-9]{4})-', 1) AS INTEGER)"
_ENGLISH_CONDITION = "lang = 'en'"
_POINT_PATTERN = r"^(?i:point) ?\(([+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?) ([+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)\)$"

ARTICLE_SUBJECT_COUNTS = f"""
    SELECT publication_year, subject_label, count(DISTINCT article) AS articles
    FROM {_class_members_sql("article", "scientific_article")}
    {_property_join_sql("article", "title", "title", condition=_ENGLISH_CONDITION)}
    {_property_join_sql("article", "publication_date", "publication_year", _YEAR_EXPR)}
    {_property_join_sql("article", "main_subject", "subject")}
    {_property_join_sql("subject", "label", "subject_label", condition=_ENGLISH_CONDITION)}
    WHERE publication_year > 2010
    GROUP BY ALL
"""

HERITAGE_SITE_MARKERS = f"""
    SELECT DISTINCT site_id, country_id, site_label, coordinates,
           if(on_globe, y, NULL) AS lat, if(on_globe, x, NULL) AS lon
    FROM (
        SELECT *, TRY_CAST(regexp_extract(coordinates, '{_POINT_PATTERN}', 1) AS DOUBLE) AS x,
               TRY_CAST(regexp_extract(coordinates, '{_POINT_PATTERN}', 2) AS DOUBLE) AS y,
               x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 AS on_globe
        FROM {_class_members_sql("site_id", "world_heritage", "heritage_status")}
        {_property_join_sql("site_id", "country", "country_id")}
        {_property_join_sql("site_id", "label", "site_label", condition=_ENGLISH_CONDITION)}
        {_property_join_sql("site_id", "coordinates", "coordinates")}
    )
"""

LANGUAGE_ENTITY_TABLE = f"""
    SELECT DISTINCT entity_id, language_label, paradigm_label, inception_year
    FROM {_class_members_sql("entity_id", "programming_language")}
    {_property_join_sql("entity_id", "label", "language_label", condition=_ENGLISH_CONDITION)}
    {_property_join_sql("entity_id", "inception", "inception_year", _YEAR_EXPR)}
    {_property_join_sql("entity_id", "paradigm", "paradigm")}
    {_property_join_sql("paradigm", "label", "paradigm_label", condition=_ENGLISH_CONDITION)}
"""

CITY_IMAGE_CATALOG = f"""
    WITH french AS (SELECT subj, obj FROM graph_triples WHERE pred = 'label' AND lang = 'fr')
    SELECT DISTINCT city_id, country_id, image_url,
           coalesce((SELECT min(obj) FROM french WHERE subj = city_id), city_id) AS city_label,
           coalesce((SELECT min(obj) FROM french WHERE subj = country_id), country_id) AS country_label
    FROM {_class_members_sql("city_id", "big_city")}
    {_property_join_sql("city_id", "country", "country_id")}
    {_property_join_sql("city_id", "image", "image_url")}
"""

COUNTRY_POPULATION_STATEMENTS = f"""
    SELECT *, row_number() OVER (ORDER BY country_label, ref_year, population) AS row_no
    FROM (
        SELECT DISTINCT country_label, ref_year, population
        FROM {_class_members_sql("country", "country")}
        {_property_join_sql("country", "label", "country_label", condition=_ENGLISH_CONDITION)}
        {_property_join_sql("country", "population_statement", "claim")}
        {_property_join_sql("claim", "point_in_time", "ref_year", _YEAR_EXPR)}
        {_property_join_sql("claim", "population_value", "population", number("obj", 18))}
    )
"""
