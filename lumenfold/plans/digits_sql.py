"""DuckDB SQL equivalents of the digit jobs that have exact results."""

_VALID_SCANS_SQL = "SELECT * FROM digit_scans WHERE len(pixels) = 64 AND len([1 FOR ink IN pixels IF ink BETWEEN 0 AND 16]) = 64"
_LABELED_SCANS_SQL = f"SELECT * FROM ({_VALID_SCANS_SQL}) WHERE digit BETWEEN 0 AND 9"


def _unnest_pixels_sql(scans_sql: str) -> str:
    return f"SELECT * EXCLUDE (pixels), unnest(range(64)) AS i, unnest(pixels) AS ink FROM ({scans_sql})"


DIGIT_CLASS_BALANCE = """
    SELECT digit::INTEGER AS digit, scans, if(scans = 0, 0, scans / sum(scans) OVER ()) AS scan_share
    FROM (SELECT digit, count(scan_id) AS scans
          FROM range(10) AS digits(digit) LEFT JOIN digit_scans USING (digit) GROUP BY ALL)
"""

DIGIT_PIXEL_STATS = f"""
    SELECT digit, (i // 8)::INTEGER AS pixel_row, (i % 8)::INTEGER AS pixel_col, sum(ink)::BIGINT AS ink_sum,
           avg(ink) AS ink_mean, min(ink) AS ink_min, max(ink) AS ink_max
    FROM ({_unnest_pixels_sql(_LABELED_SCANS_SQL)}) GROUP BY ALL
"""

RESHAPE_DIGIT_SCANS = f"""
    SELECT scan_id, [pixels[i % 8 * 8 + i // 8 + 1] FOR i IN range(64)] AS transposed,
           [pixels[i + 1] FOR i IN range(64) IF i % 8 < 4] AS left_half,
           [pixels[i + 1] FOR i IN range(64) IF i % 8 >= 4] AS right_half,
           [list_sum(pixels[8 * i + 1:8 * i + 8]) FOR i IN range(8)]::INTEGER[] AS row_sums,
           [i FOR i IN range(64) IF pixels[i + 1] > 8]::INTEGER[] AS dark_positions,
           list_sum([if(ink % 2 = 0, ink * ink, 0) FOR ink IN pixels])::INTEGER AS even_square_sum
    FROM ({_VALID_SCANS_SQL})
"""

SCAN_TEMPLATE_PRODUCTS = f"""
    SELECT scan_id, template_digit, sum(ink * total)::BIGINT AS dot_product
    FROM ({_unnest_pixels_sql(_VALID_SCANS_SQL)})
    JOIN (SELECT digit AS template_digit, i, sum(ink) AS total FROM ({_unnest_pixels_sql(_LABELED_SCANS_SQL)}) GROUP BY ALL) USING (i)
    GROUP BY ALL
"""

_TRAIN_TEST_SPLIT_SQL = f"SELECT *, row_number() OVER (ORDER BY scan_id) <= count(*) OVER () // 2 AS trains FROM ({_LABELED_SCANS_SQL})"
_BASELINE_CTE = f"""
    cells AS ({_unnest_pixels_sql(_TRAIN_TEST_SPLIT_SQL)}),
    means AS (SELECT digit AS predicted, i, avg(ink) AS mean FROM cells WHERE trains GROUP BY ALL),
    predictions AS (
        SELECT digit, predicted FROM cells JOIN means USING (i) WHERE NOT trains GROUP BY scan_id, digit, predicted
        QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY sum((ink - mean) ** 2), predicted) = 1
    ),
    classes AS (SELECT digit AS c FROM predictions UNION SELECT predicted FROM predictions)
"""

CLASSIFICATION_REPORT = f"""
    WITH {_BASELINE_CTE}, scores AS (
        SELECT c::VARCHAR AS row_label, if(hits = 0, 0, hits / calls) AS p, if(hits = 0, 0, hits / support) AS r,
               if(hits = 0, 0, 2 * p * r / (p + r)) AS f, support
        FROM (SELECT c, (SELECT count(*) FROM predictions WHERE digit = c) AS support,
                     (SELECT count(*) FROM predictions WHERE predicted = c) AS calls,
                     (SELECT count(*) FROM predictions WHERE digit = c AND predicted = c) AS hits
              FROM classes)
    )
    SELECT row_label, p AS precision_score, r AS recall_score, f AS f1_score, support::BIGINT AS support,
           (SELECT avg((digit = predicted)::INTEGER) FROM predictions) AS accuracy
    FROM (SELECT * FROM scores
          UNION ALL SELECT 'macro', avg(p), avg(r), avg(f), sum(support) FROM scores
          UNION ALL SELECT 'weighted', wavg(p, support), wavg(r, support), wavg(f, support), sum(support) FROM scores)
    WHERE support IS NOT NULL
"""

CONFUSION_MATRIX = f"""
    WITH {_BASELINE_CTE}, counted AS (
        SELECT true_digit, predicted_digit, count(digit) AS scans
        FROM (SELECT c AS true_digit, unnest((SELECT list(c) FROM classes)) AS predicted_digit FROM classes)
        LEFT JOIN predictions ON digit = true_digit AND predicted = predicted_digit GROUP BY ALL
    )
    SELECT *, if(scans = 0, 0, scans / sum(scans) OVER (PARTITION BY true_digit)) AS share_of_true,
           if(scans = 0, 0, scans / sum(scans) OVER (PARTITION BY predicted_digit)) AS share_of_predicted
    FROM counted
"""

NEAREST_SCANS = f"""
    SELECT scan_id, digit,
           (row_number() OVER (PARTITION BY scan_id ORDER BY squared_distance, neighbor_id))::INTEGER AS neighbor_rank,
           neighbor_id, neighbor_digit, squared_distance
    FROM (
        SELECT a.scan_id, a.digit, b.scan_id AS neighbor_id, b.digit AS neighbor_digit,
               list_sum([(pair[1] - pair[2]) ** 2 FOR pair IN list_zip(a.pixels, b.pixels)])::BIGINT AS squared_distance
        FROM ({_LABELED_SCANS_SQL}) a JOIN ({_LABELED_SCANS_SQL}) b ON a.scan_id != b.scan_id WHERE a.scan_id % 50 = 0
    )
    QUALIFY neighbor_rank <= 5
"""
