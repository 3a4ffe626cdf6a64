"""DuckDB reference queries for the catalog jobs."""

from lumenfold.plans.shared_sql import CHART_FACETS, json_records_sql

_ANNOTATIONS_SQL = f"""
    SELECT file_path, record_no, record ->> 'Filename' AS file_name,
           TRY_CAST(split_part(record ->> 'Image Size', 'x', 1) AS INTEGER) AS width,
           TRY_CAST(split_part(record ->> 'Image Size', 'x', 2) AS INTEGER) AS height,
           record ->> 'Orientation' AS orientation,
           TRY_CAST(json_extract(record, 'Dominant Colors') AS VARCHAR[]) AS dominant_colors,
           TRY_CAST(json_extract(record, 'Auto Tags') AS VARCHAR[]) AS auto_tags,
           TRY_CAST(json_extract(record, 'User Tags') AS VARCHAR[]) AS user_tags,
           file_name != '' AND width > 0 AND height > 0
               AND regexp_full_match(record ->> 'Image Size', '[0-9]{{1,9}}x[0-9]{{1,9}}') AS is_valid
    FROM ({json_records_sql("annotations")})
"""

IMPORT_ANNOTATION_FILES = f"""
    SELECT file_path, file_name, width, height, orientation, coalesce(dominant_colors, []) AS dominant_colors,
           coalesce(auto_tags, []) AS auto_tags, coalesce(user_tags, []) AS user_tags
    FROM ({_ANNOTATIONS_SQL}) WHERE is_valid
"""

UPSERT_PHOTO_CATALOG = f"""
    WITH latest AS (
        SELECT *, CASE WHEN greatest(width, height) < 500 THEN 'thumbnail'
                       WHEN greatest(width, height) < 2000 THEN 'medium' ELSE 'large' END AS size_class
        FROM ({_ANNOTATIONS_SQL}) WHERE is_valid
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY file_path DESC, record_no DESC) = 1
    )
    SELECT file_name,
           CASE WHEN photo_id IS NULL THEN 'inserted' WHEN is_valid THEN 'updated' ELSE 'kept' END AS merge_action,
           photo_id AS old_photo_id, coalesce(latest.size_class, photos.size_class) AS size_class,
           coalesce(latest.orientation, photos.orientation) AS orientation,
           coalesce(latest.auto_tags, photos.auto_tags) AS auto_tags, camera_model
    FROM photos FULL JOIN latest USING (file_name)
"""

_NORMALIZED_TAG_EXPR = (
    "lower(ltrim(trim(tag, ' ' || chr(9) || chr(10) || chr(13)), '#'))"
)

MERGE_USER_TAGS = f"""
    WITH tags AS (
        SELECT photo_id, user_id, {_NORMALIZED_TAG_EXPR} AS cleaned
        FROM (SELECT photo_id, user_id, unnest(user_tags) AS tag FROM photo_feedback
              UNION ALL SELECT photo_id, NULL, unnest(auto_tags) FROM photos)
        WHERE cleaned != ''
    )
    SELECT photo_id, list_sort(list_distinct(list(if(user_id IS NULL, NULL, cleaned)))) AS user_tags,
           list_sort(list_distinct(list(cleaned))) AS all_tags, count(DISTINCT user_id) AS taggers
    FROM photos LEFT JOIN tags USING (photo_id)
    GROUP BY ALL
"""

NAME_ANNOTATION_COLORS = f"""
    WITH used AS (
        SELECT lower(color) AS hex_color, count(*) AS uses
        FROM (SELECT unnest(dominant_colors) AS color FROM ({_ANNOTATIONS_SQL}))
        WHERE regexp_full_match(color, '#[0-9a-fA-F]{{6}}') GROUP BY ALL
    ), compared AS (
        SELECT *, unnest([['black', '#000000'], ['blue', '#0000ff'], ['brown', '#8b4513'], ['gray', '#808080'],
                          ['green', '#008000'], ['orange', '#ffa500'], ['red', '#ff0000'], ['white', '#ffffff'],
                          ['yellow', '#ffff00']]) AS entry
        FROM used
    )
    SELECT hex_color, entry[1] AS color_name,
           list_sum([(('0x' || hex_color[i:i + 1])::INTEGER - ('0x' || entry[2][i:i + 1])::INTEGER) ** 2
                     FOR i IN [2, 4, 6]])::INTEGER AS squared_distance, uses
    FROM compared
    QUALIFY row_number() OVER (PARTITION BY hex_color ORDER BY squared_distance, color_name) = 1
"""

COLLECTION_FACETS = f"""
    SELECT facet, facet_value, count(*) AS photo_count, count(*) / (SELECT count(*) FROM photos) AS photo_share
    FROM ({CHART_FACETS}) GROUP BY facet, facet_value
"""

ENCODE_PHOTO_SLOTS = f"""
    SELECT photo_id, slots,
           [{", ".join(f"dense_rank() OVER (ORDER BY slots[{i}]) - 1" for i in range(1, 10))}]::INTEGER[] AS codes
    FROM (SELECT photo_id, [coalesce(slot, 'None') FOR slot IN [
              colors[1], colors[2], colors[3], colors[4], auto_tags[1], auto_tags[2], auto_tags[3],
              size_class, orientation]] AS slots
          FROM photos)
"""

EDIT_TAG_LISTS = """
    SELECT photo_id, len(tags)::INTEGER AS tag_count, tags[2] AS second_tag,
           if(len(tags) > 0, ['featured'], []) || tags[2:2] || ['new'] || tags[3:] || ['reviewed'] AS edited_tags,
           list_sort(list_distinct([tag FOR tag IN tags IF tag != 'skyline'])) AS sorted_tags,
           list_reverse(tags)[:3] AS last_three, list_min(tags) AS min_tag, list_max(tags) AS max_tag
    FROM (SELECT photo_id, [tag FOR tag IN coalesce(auto_tags, []) IF tag IS NOT NULL] AS tags FROM photos)
"""
