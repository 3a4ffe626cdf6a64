"""DuckDB SQL equivalents of the page revision history jobs."""

from lumenfold.plans.shared_sql import try_parse_json_sql

FLATTEN_REVISIONS = f"""
    WITH page_entries AS (
        SELECT reply_id, unnest(json_keys(body, '$.query.pages')) AS page_key,
               json_extract(unnest(json_extract(body, '$.query.pages.*')), '$.revisions[*]') AS entries
        FROM (SELECT reply_id, {try_parse_json_sql("reply_body")} AS body FROM api_replies WHERE topic = 'revisions')
    ), parsed AS (
        SELECT *, entry ->> 'timestamp' AS written, try_strptime(written, '%Y-%m-%dT%H:%M:%SZ') AS moment
        FROM (SELECT reply_id, page_key, generate_subscripts(entries, 1) - 1 AS no, unnest(entries) AS entry
              FROM page_entries)
    )
    SELECT reply_id, page_key, no::INTEGER AS revision_no, TRY_CAST(entry ->> 'revid' AS BIGINT) AS revid,
           if(strftime(moment, '%Y-%m-%dT%H:%M:%SZ') = written, moment, NULL) AS edited_at,
           edited_at::DATE AS edit_date, year(edited_at)::INTEGER AS edit_year, entry ->> 'comment' AS comment_text
    FROM parsed
"""

_REVISIONS = f"SELECT DISTINCT page_key, revid, edited_at, edit_date FROM ({FLATTEN_REVISIONS}) WHERE edited_at NOTNULL"
_DAILY = f"""
    SELECT edit_date, count(*) AS edits, count(DISTINCT page_key) AS pages_edited FROM ({_REVISIONS}) GROUP BY ALL
"""

REVISION_DAILY_COUNTS = f"""
    SELECT *, edits = max(edits) OVER () AS is_busiest, edits = min(edits) OVER () AS is_quietest FROM ({_DAILY})
"""

REVISION_CALENDAR = f"""
    WITH daily AS ({_DAILY}), days AS (
        SELECT unnest(range(make_date(y, 1, 1), make_date(y + 1, 1, 1), INTERVAL 1 DAY))::DATE AS edit_date
        FROM (SELECT DISTINCT year(edit_date) AS y FROM daily)
    )
    SELECT edit_date, year(edit_date)::INTEGER AS edit_year,
           sum((isodow(edit_date) = 1 AND dayofyear(edit_date) > 1)::INTEGER)
               OVER (PARTITION BY year(edit_date) ORDER BY edit_date)::INTEGER AS week_no,
           (isodow(edit_date) - 1)::INTEGER AS weekday_no, coalesce(edits, 0) AS edits
    FROM days LEFT JOIN daily USING (edit_date)
"""

REVISION_TIME_HISTOGRAM = f"""
    WITH daily AS (
        SELECT *, min(edit_date) OVER () AS low, greatest(max(edit_date) OVER () - min(edit_date) OVER (), 1) AS span
        FROM ({_DAILY})
    ), bins AS (SELECT *, unnest(range(20)) AS bin_no FROM (SELECT DISTINCT low, span FROM daily))
    SELECT bin_no::INTEGER AS bin_no, bins.low + to_minutes(72 * bins.span * bin_no) AS bin_start,
           bins.low + to_minutes(72 * bins.span * (bin_no + 1)) AS bin_end, coalesce(sum(edits), 0)::BIGINT AS edits
    FROM bins LEFT JOIN daily ON bin_no = least(20 * (edit_date - daily.low) // daily.span, 19)
    GROUP BY ALL
"""

DAILY_EDIT_DENSITY = f"""
    WITH daily AS (
        SELECT *, min(edits) OVER () AS low, greatest(max(edits) OVER () - min(edits) OVER (), 1) AS span,
               count(*) OVER () AS n
        FROM ({_DAILY})
    ), bins AS (SELECT *, unnest(range(20)) AS bin_no FROM (SELECT DISTINCT low, span / 20 AS width, n FROM daily))
    SELECT bin_no::INTEGER AS bin_no, bins.low + bin_no * width AS bin_low, bins.low + (bin_no + 1) * width AS bin_high,
           count(edits) AS day_count, count(edits) / any_value(bins.n * width) AS density
    FROM bins LEFT JOIN daily ON bin_no = least(20 * (edits - daily.low) // daily.span, 19)
    GROUP BY ALL
"""

STREAM_PAGE_DAILY_EDITS = f"""
    SELECT page_key, edit_date, count(*) AS edits, max(edited_at) AS last_edited_at FROM ({_REVISIONS}) GROUP BY ALL
"""

REVISION_MOVING_ACTIVITY = f"""
    SELECT *, avg(gap_seconds) OVER (PARTITION BY page_key ORDER BY edited_at, revid NULLS FIRST ROWS 9 PRECEDING)
                  AS mean_gap_seconds,
           count(*) OVER (PARTITION BY page_key ORDER BY epoch_us(edited_at) RANGE 604799999999 PRECEDING) / 7
               AS edits_per_day
    FROM (
        SELECT page_key, revid, edited_at,
               date_diff('second', lag(edited_at) OVER (PARTITION BY page_key ORDER BY edited_at, revid NULLS FIRST),
                         edited_at) AS gap_seconds
        FROM ({_REVISIONS})
    )
"""
