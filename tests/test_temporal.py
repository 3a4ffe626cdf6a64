"""Tests that temporal windows and joins match a Python reference on data with skewed keys, skewed times and nulls."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, session_window

from lumenfold.operators import timelines
from lumenfold.operators.sessions import session_bounds
from lumenfold.operators.temporal import (
    as_of_join,
    range_join,
    totals_as_of,
    trailing_sums,
)
from lumenfold.operators.timelines import apply_trailing_window, with_running_values
from lumenfold.plans.feedback import feedback_as_of
from lumenfold.sources.local import from_rows
from tests.support import assert_rows_equal, rows

SCHEMA = "id int, key string, time int, value int"


@pytest.fixture(autouse=True)
def short_spans(monkeypatch):
    monkeypatch.setattr(timelines, "MIN_SPAN_ROWS", 10)


def generate_events(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            event_id,
            rng.choice(["hot"] * 6 + ["a", "b", None, f"rare {event_id % 40}"]),
            rng.choice([500, None, *(rng.randrange(-1_000, 1_000) for _ in range(4))]),
            rng.randrange(9) if rng.random() < 0.1 else None,
        )
        for event_id in range(count)
    ]


def group_events_by_key(events: list[tuple], keys: list[str]) -> list[list[tuple]]:
    by_key = defaultdict(list)
    for row in sorted(events, key=lambda row: (row[2] is not None, row[2], row[0])):
        by_key[row[1] if keys else None].append(row)
    return list(by_key.values())


def earlier(events: list[tuple], row: tuple, strict: bool) -> list[tuple]:
    key_matches = [
        other
        for other in events
        if None not in (*row[1:3], other[2]) and other[1] == row[1]
    ]
    return [other for other in key_matches if other[2] <= row[2] - strict]


@pytest.mark.parametrize(
    ("count", "keys"), [(1_500, ["key"]), (1_500, []), (12, ["key"])]
)
def test_running_sums_and_forward_fill(spark, count, keys):
    events, expected = generate_events(count, 0), []
    for group in group_events_by_key(events, keys):
        values = [row[3] for row in group]
        sums = accumulate(
            values,
            lambda total, value: total if value is None else (total or 0) + value,
        )
        last_values = accumulate(
            values, lambda last, value: last if value is None else value
        )
        expected += [
            (*row, total, last)
            for row, total, last in zip(group, sums, last_values, strict=True)
        ]
    aggregations = {"sums": {"total": col("value")}, "latest": {"last": col("value")}}
    assert_rows_equal(
        with_running_values(
            from_rows(spark, events, SCHEMA), keys, ["time", "id"], **aggregations
        ),
        expected,
    )


@pytest.mark.parametrize(("keys", "reach"), [(["key"], 1), ([], 70)])
def test_lags_and_moving_sums_are_correct_across_bounded_partitions(spark, keys, reach):
    def add_window_columns(df, window):
        full_partition = window.rowsBetween(-(10**6), 10**6)
        moving_sum = F.sum("id").over(window.rowsBetween(-reach, 0))
        return df.withColumns(
            {
                "lag": lag("id", reach).over(window),
                "moving": moving_sum,
                "size": F.count("*").over(full_partition),
            }
        )

    events = generate_events(1_500, 1)
    expected = [
        (
            *row,
            group[i - reach][0] if i >= reach else None,
            sum(other[0] for other in group[max(i - reach, 0) : i + 1]),
        )
        for group in group_events_by_key(events, keys)
        for i, row in enumerate(group)
    ]
    result_df = apply_trailing_window(
        from_rows(spark, events, SCHEMA),
        keys,
        ["time", "id"],
        reach,
        add_window_columns,
    )
    assert_rows_equal(result_df.drop("size"), expected)
    assert result_df.agg(F.max("size")).first()[0] < 200


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_joins(spark, strict):
    left = generate_events(600, 2)
    right = generate_events(600, 3)
    left_df = from_rows(spark, left, SCHEMA)
    right_df = from_rows(spark, right, SCHEMA)
    result_df = as_of_join(
        left_df,
        right_df.selectExpr("key", "time", "id", "id AS other", "value AS held"),
        ["key"],
        "time",
        strict=strict,
        ties=["id"],
    )
    latest_matches = (
        max(
            earlier(right, row, strict),
            key=lambda other: (other[2], other[0]),
            default=[None] * 4,
        )
        for row in left
    )
    assert_rows_equal(
        result_df,
        [
            (*row, other[0], other[3])
            for row, other in zip(left, latest_matches, strict=True)
        ],
    )

    totals_df = totals_as_of(
        left_df,
        right_df.selectExpr("key", "time", "id AS total"),
        ["key"],
        "time",
        strict=strict,
    )
    assert_rows_equal(
        totals_df,
        [
            (*row, sum(other[0] for other in earlier(right, row, strict)))
            for row in left
        ],
    )


def test_trailing_sums_include_current_time_and_exclude_lower_bound(spark):
    events = generate_events(800, 4)
    expected = [
        (*row, sum(other[2] > row[2] - 25 for other in earlier(events, row, False)))
        for row in events
    ]
    assert_rows_equal(
        trailing_sums(
            from_rows(spark, events, SCHEMA), ["key"], "time", 25, recent=lit(1)
        ),
        expected,
    )


@pytest.mark.parametrize("fixture", ["spark", "without_broadcasts"])
def test_range_join_matches_each_containing_interval_once(request, spark, fixture):
    request.getfixturevalue(fixture)
    points = generate_events(500, 5)
    lengths = [-1, 0, 1, 7, 8, 63, 300, 10**9]
    intervals = [
        (i, key, start, start and start + lengths[i % 8])
        for i, key, start, _ in generate_events(120, 6)
    ]
    join_inputs = from_rows(spark, points, SCHEMA), from_rows(
        spark, intervals, "no int, key string, start int, end int"
    )
    expected = [
        (point_id, interval_id)
        for point_id, key, time, _ in points
        for interval_id, interval_key, start, end in intervals
        if None not in (key, time, start)
        and key == interval_key
        and start <= time <= end
    ]
    assert_rows_equal(
        range_join(*join_inputs, ["key"], "time", "start", "end", 2).select("id", "no"),
        expected,
    )


def test_session_bounds_match_builtin_session_window(spark):
    rng, gap = random.Random(7), timedelta(minutes=30)
    deltas = [
        timedelta(0),
        timedelta(minutes=7),
        gap,
        gap + timedelta(microseconds=1),
        timedelta(hours=5),
    ]
    # The timestamps cross the spring DST transition in the Spark session's time zone.
    times = accumulate(rng.choices(deltas, k=500), initial=datetime(2024, 3, 9))
    events_df = from_rows(
        spark,
        [(i % 9 // 8, time) for i, time in enumerate(times)],
        "user int, at timestamp_ntz",
    )
    expected_df = events_df.groupBy("user", session_window("at", "30 minutes")).agg(
        F.min("at"), F.max("at")
    )
    assert rows(session_bounds(events_df, ["user"], "at", gap)) == rows(
        expected_df.drop("session_window")
    )


def test_feedback_as_of_returns_state_before_each_rating(spark, make_input):
    day1, day2, day3 = (datetime(2024, 1, day) for day in (1, 2, 3))
    # Input: user, verdict, time. Expected: prior verdict, its time and the photo's like count before this rating.
    cases = [
        (1, "Favorite", day1, None, None, 0),
        (2, "Favorite", day1, None, None, 0),
        (2, "NotFavorite", day1, None, None, 0),
        (1, None, day2, "Favorite", day1, 1),
        (2, "Favorite", day2, "NotFavorite", day1, 1),
        (3, "Favorite", day2, None, None, 1),
        (1, "Favorite", day3, None, day2, 2),
    ]
    ratings = [
        (i, user, 9, verdict, None, time)
        for i, (user, verdict, time, *_) in enumerate(cases)
    ]
    expected = [
        (i, user, 9, time, verdict, *prior_state)
        for i, (user, verdict, time, *prior_state) in enumerate(cases)
    ]
    assert_rows_equal(
        feedback_as_of(spark, make_input(photo_feedback=ratings[::-1] + ratings[:2])),
        expected,
    )
