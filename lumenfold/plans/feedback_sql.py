"""DuckDB SQL equivalents of the feedback jobs."""

from lumenfold.plans.shared_sql import CHART_FACETS, latest_feedback_sql, likes

USER_PROFILES = f"""
    WITH liked AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS total FROM ({likes()})), facets AS (
        SELECT photo_id, 'color' AS facet, unnest(colors) AS facet_value FROM photos
        UNION SELECT photo_id, 'tag', unnest(auto_tags) FROM photos
        UNION SELECT photo_id, 'size', size_class FROM photos
        UNION SELECT photo_id, 'orientation', orientation FROM photos
    )
    SELECT user_id, facet,
           row_number() OVER (PARTITION BY user_id, facet ORDER BY count(*) DESC, facet_value)::INTEGER AS value_rank,
           facet_value, count(*) AS likes, count(*) / total AS weight
    FROM liked JOIN facets USING (photo_id) WHERE facet_value IS NOT NULL
    GROUP BY user_id, facet, facet_value, total QUALIFY value_rank <= 3
"""

USER_FAVORITE_FACETS = f"""
    SELECT user_id, facet, facet_value, count(*) AS photo_count
    FROM ({likes()}) JOIN ({CHART_FACETS}) USING (photo_id) GROUP BY ALL
"""

SELECTED_PHOTOS = """
    SELECT photo_id, file_name, size_class, orientation FROM photos
    WHERE photo_id IN (SELECT photo_id FROM photo_feedback WHERE verdict = 'Favorite')
"""

NUMBER_AND_SLICE_FEEDBACK = """
    SELECT feedback_id, rated_at, row_no, if(row_no < 4 * n // 5, 'train', 'test') AS split_name
    FROM (SELECT *, row_number() OVER (ORDER BY rated_at, feedback_id) - 1 AS row_no, count(*) OVER () AS n
          FROM (SELECT DISTINCT * FROM photo_feedback))
"""

UPDATE_FAVORITE_SETS = """
    SELECT user_id, photo_id, CASE WHEN NOT added THEN 'old' WHEN NOT earlier THEN 'added' ELSE 'both' END AS origin
    FROM (SELECT user_id, photo_id, bool_or(verdict = 'Favorite' AND rated_at < '2024-01-01') AS earlier,
                 bool_or(verdict = 'Favorite' AND rated_at >= '2024-01-01') AS added,
                 bool_or(verdict = 'NotFavorite' AND rated_at >= '2024-01-01') AS removed
          FROM photo_feedback WHERE verdict IS NOT NULL GROUP BY ALL)
    WHERE (earlier OR added) AND NOT removed
"""

USER_TAG_DICTIONARIES = """
    WITH counts AS (
        SELECT user_id, tag, count(*) AS n
        FROM (SELECT user_id, unnest(user_tags) AS tag FROM (SELECT DISTINCT * FROM photo_feedback)) GROUP BY ALL
    ), edited AS (
        SELECT * FROM counts WHERE tag NOT IN ('', 'skyline') UNION SELECT user_id, 'skyline', 0 FROM photo_feedback
    )
    SELECT user_id, max(n) FILTER (tag = 'harbor') AS harbor_count, count(*)::INTEGER AS entries,
           list(tag || '=' || n ORDER BY tag) AS by_key, list(tag || '=' || n ORDER BY n DESC, tag) AS by_count
    FROM edited GROUP BY ALL
"""

STREAM_LATEST_VERDICTS = latest_feedback_sql()

STREAM_COLOR_PREFERENCES = f"""
    SELECT *, likes = max(likes) OVER (PARTITION BY user_id) AS is_favorite
    FROM (SELECT user_id, colors[1] AS main_color, count(*) AS likes
          FROM ({likes()}) JOIN photos USING (photo_id) WHERE main_color IS NOT NULL GROUP BY ALL)
"""

_RATINGS_SQL = "SELECT DISTINCT feedback_id, user_id, photo_id, rated_at, verdict FROM photo_feedback"

FEEDBACK_AS_OF = f"""
    WITH ratings AS ({_RATINGS_SQL}), standing AS (
        SELECT *, coalesce(lead(rated_at) OVER (PARTITION BY user_id, photo_id ORDER BY rated_at, feedback_id),
                           'infinity') AS replaced_at
        FROM ratings
    )
    SELECT own.*, any_value(held.verdict) FILTER (held.user_id = own.user_id) AS prior_verdict,
           any_value(held.rated_at) FILTER (held.user_id = own.user_id) AS prior_rated_at,
           count(*) FILTER (held.verdict = 'Favorite') AS fans_before
    FROM ratings own LEFT JOIN standing held
        ON held.photo_id = own.photo_id AND held.rated_at < own.rated_at AND own.rated_at <= held.replaced_at
    GROUP BY ALL
"""

RATING_SESSIONS = STREAM_RATING_SESSIONS = f"""
    SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS ratings,
           count(*) FILTER (verdict = 'Favorite') AS favorites, count(DISTINCT photo_id) AS photos_rated
    FROM (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY rated_at) AS run
        FROM (SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
              FROM ({_RATINGS_SQL}))
    )
    GROUP BY user_id, run
"""
