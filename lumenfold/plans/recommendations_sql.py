"""Brute-force DuckDB SQL equivalents of the exact recommenders."""

from lumenfold.plans.shared_sql import likes


def _neighbors(feedback_table: str) -> str:
    return f"""
        WITH liked AS (SELECT *, count(*) OVER (PARTITION BY photo_id) AS fans FROM ({likes(feedback_table)}))
        SELECT photo_id,
               row_number() OVER (PARTITION BY photo_id ORDER BY similarity DESC, neighbor_id)::INT AS neighbor_rank,
               neighbor_id, common_fans, similarity
        FROM (SELECT a.photo_id, b.photo_id AS neighbor_id, count(*) AS common_fans,
                     round(count(*) / sqrt(any_value(a.fans * b.fans)), 9) AS similarity
              FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.photo_id != b.photo_id GROUP BY ALL)
        QUALIFY neighbor_rank <= 20
    """


def _top_unseen_sql(scores_sql: str, feedback_table: str) -> str:
    return f"""
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, photo_id)::INTEGER AS rec_rank,
               photo_id, score
        FROM ({scores_sql}) ANTI JOIN {feedback_table} USING (user_id, photo_id)
        QUALIFY rec_rank <= 10
    """


def _content_sql(feedback_table: str) -> str:
    scores_sql = f"""
        WITH traits AS (
            SELECT photo_id, unnest(range(4)) AS trait,
                   unnest([colors[1], auto_tags[1], size_class, orientation]) AS choice
            FROM photos
        ), favorites AS (
            SELECT user_id, trait, choice, count(*) AS weight
            FROM ({likes(feedback_table)}) JOIN traits USING (photo_id) WHERE choice IS NOT NULL
            GROUP BY user_id, trait, choice
            QUALIFY row_number() OVER (PARTITION BY user_id, trait ORDER BY count(*) DESC, choice) = 1
        )
        SELECT user_id, photo_id, sum(weight)::BIGINT AS score
        FROM favorites JOIN traits USING (trait, choice) GROUP BY ALL
    """
    return _top_unseen_sql(scores_sql, feedback_table)


def _collaborative_sql(feedback_table: str) -> str:
    scores_sql = f"""
        SELECT user_id, neighbor_id AS photo_id, sum(similarity::DECIMAL(18, 9))::DOUBLE AS score
        FROM ({likes(feedback_table)}) JOIN ({_neighbors(feedback_table)}) USING (photo_id) GROUP BY user_id, neighbor_id
    """
    return _top_unseen_sql(scores_sql, feedback_table)


def _hybrid_sql(feedback_table: str) -> str:
    def normalize_scores_sql(recommendations_sql: str, alias: str) -> str:
        return f"SELECT user_id, photo_id, score / max(score) OVER (PARTITION BY user_id) AS {alias} FROM ({recommendations_sql})"

    return f"""
        SELECT user_id,
               row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, photo_id)::INTEGER AS rec_rank,
               photo_id, content_part, collaborative_part, score
        FROM (SELECT user_id, photo_id, coalesce(a, 0) AS content_part, coalesce(b, 0) AS collaborative_part,
                     (content_part + collaborative_part) / 2 AS score
              FROM ({normalize_scores_sql(_content_sql(feedback_table), "a")})
              FULL JOIN ({normalize_scores_sql(_collaborative_sql(feedback_table), "b")}) USING (user_id, photo_id))
        QUALIFY rec_rank <= 10
    """


SIMILAR_PHOTOS = _neighbors("photo_feedback")
RECOMMEND_BY_CONTENT = _content_sql("photo_feedback")
RECOMMEND_COLLABORATIVE = _collaborative_sql("photo_feedback")
RECOMMEND_HYBRID = _hybrid_sql("photo_feedback")


def _evaluation_sql(recommender: str, recommendations_sql: str) -> str:
    return f"""
        SELECT '{recommender}' AS recommender, count(*) AS users, coalesce(sum(found), 0)::BIGINT AS hits,
               avg(found / 10) AS precision_at_10, avg(found / wanted) AS recall_at_10, avg(sign(found)) AS hit_rate
        FROM (SELECT user_id, count(*) AS wanted, count(rec_rank) AS found
              FROM targets LEFT JOIN ({recommendations_sql}) USING (user_id, photo_id) GROUP BY ALL)
    """


EVALUATE_RECOMMENDATIONS = f"""
    WITH history AS (SELECT * FROM photo_feedback WHERE rated_at < '2024-07-01'), targets AS (
        SELECT * FROM ({likes()}) ANTI JOIN history USING (user_id, photo_id)
        WHERE user_id IN (SELECT user_id FROM history)
    )
    {_evaluation_sql("content", _content_sql("history"))}
    UNION ALL {_evaluation_sql("collaborative", _collaborative_sql("history"))}
    UNION ALL {_evaluation_sql("hybrid", _hybrid_sql("history"))}
"""
