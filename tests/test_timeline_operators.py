"""Tests comparing timeline operators with plain Python references for each slicing strategy."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linewatch.functions.instants import to_instant
from linewatch.operators.asof import asof_join
from linewatch.operators.grid import Grid
from linewatch.operators.intervals import (
    intersect_intervals,
    join_points,
    sessionize_intervals,
)
from linewatch.operators.lookup import sliced_join
from linewatch.operators.running import compute_running_aggregates
from linewatch.operators.runs import compute_runs, compute_runs_with_asof
from linewatch.operators.series import fill_missing_periods, explode_range
from linewatch.operators.slicing import Slicing
from tests.comparison import assert_rows, collect_sorted_rows
from tests.samples import ORIGIN, at, make_dataframe, format_iso

KEYS = [f"k{number}" for number in range(12)]
SPAN = 120
INTERVAL_SCHEMA = "key string, since timestamp, until timestamp"


@pytest.fixture(params=["whole keys", "coarse slices", "fine slices"])
def slicing(request, spark) -> Slicing:
    if request.param == "whole keys":
        return Slicing(("key",))
    origin = to_instant(format_iso(ORIGIN)).timestamp()
    is_fine = request.param == "fine slices"
    num_cells = 40 if is_fine else 2
    grid = Grid(
        ((origin + 10, origin + 30, num_cells), (origin + 30, origin + 100, num_cells))
    )
    return Slicing(("key",), col("key") != "k0", grid, piled=is_fine)


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


def events(rng: random.Random, count: int, values: list) -> list[tuple]:
    """Generate random (key, time, value) rows, skewed towards the first keys."""
    keys = rng.choices(KEYS, weights=[1 / rank for rank in range(1, 13)], k=count)
    return [(key, at(rng.randrange(SPAN)), rng.choice(values)) for key in keys]


def make_disjoint_intervals(rng: random.Random) -> list[tuple]:
    """Generate numbered intervals per key that may be adjacent, zero-length or open-ended."""
    rows = []
    for key in KEYS:
        bounds = [*sorted(rng.choices(range(0, SPAN, 3), k=rng.randint(0, 14))), None]
        rows += [
            (key, at(a), at(b))
            for a, b in zip(bounds, bounds[1:])
            if rng.random() < 0.7
        ]
    return [(*row, interval_id) for interval_id, row in enumerate(rows)]


@pytest.mark.parametrize("greatest_wins", [False, True])
def test_compute_runs(spark, slicing, rng, greatest_wins):
    rows = events(rng, 700, [0, 0, 0, 0, 1, 2])
    expected = []
    for key in KEYS:
        timeline = sorted({(time, state) for k, time, state in rows if k == key})
        if greatest_wins:
            timeline = list(dict(timeline).items())
        runs = [
            (state, [t for t, _ in run])
            for state, run in groupby(timeline, lambda e: e[1])
        ]
        for i, (state, times) in enumerate(runs):
            previous = runs[i - 1][0] if i else None
            until = runs[i + 1][1][0] if i + 1 < len(runs) else None
            expected.append((key, state, previous, times[0], until, len(times)))

    result = compute_runs(
        make_dataframe(spark, "key string, time timestamp, value bigint", rows),
        slicing,
        col("value"),
        greatest_wins=greatest_wins,
        count_instants=True,
        only=col("state") != 1,
    )
    assert_rows(
        result.select("key", "state", "previous", "since", "until", "instants"),
        [row for row in expected if row[1] != 1],
    )


@pytest.mark.parametrize("reverse", [False, True])
def test_running_aggregates(spark, slicing, rng, reverse):
    values = {
        (key, time): value for key, time, value in events(rng, 300, list(range(-5, 9)))
    }
    expected = []
    for (key, time), value in values.items():
        key_values = {t: v for (k, t), v in values.items() if k == key}
        preceding = [
            v for t, v in key_values.items() if (t > time if reverse else t < time)
        ]
        expected.append(
            (key, time, sum(preceding) + value, sum(preceding) if preceding else None)
        )

    rows = [(*key_and_time, value) for key_and_time, value in values.items()]
    df = make_dataframe(spark, "key string, time timestamp, n bigint", rows)
    result = compute_running_aggregates(
        df, slicing, "time", {"n": F.sum}, reverse=reverse, with_before=True
    )
    assert_rows(result, expected)


def test_running_aggregates_without_partition_key(spark, eager_slicing):
    df = spark.range(500).withColumn("total", col("id"))
    global_slicing = Slicing.along("id", df)
    assert global_slicing.cuts
    result = compute_running_aggregates(df, global_slicing, "id", {"total": F.sum})
    assert_rows(result, [(n, n * (n + 1) // 2) for n in range(500)])


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, slicing, rng, forward):
    left = events(rng, 300, [1, 2])
    right = events(rng, 90, [None, 1, 2])
    expected = []
    for key, time, value in left:
        candidates = [
            (t, v)
            for k, t, v in right
            if k == key and (t >= time if forward else t <= time)
        ]
        pick_nearest = min if forward else max
        match = pick_nearest(
            candidates, key=lambda row: (row[0], row[1] or 0), default=(None, None)
        )
        expected.append((key, time, value, *match))

    result = asof_join(
        make_dataframe(spark, "key string, asked timestamp, question bigint", left),
        make_dataframe(spark, "key string, given timestamp, answer bigint", right),
        slicing,
        "asked",
        "given",
        forward=forward,
    )
    assert_rows(result, expected)


def test_intersect_intervals(spark, slicing, rng):
    left = make_disjoint_intervals(rng)
    right = make_disjoint_intervals(rng)
    expected = []
    for key, since, until, a in left:
        for other_key, other_since, other_until, b in right:
            start = max(since, other_since)
            end = min(filter(None, (until, other_until)), default=None)
            if key == other_key and (end is None or start < end):
                expected.append((key, start, end, a, b))

    left_df = make_dataframe(spark, f"{INTERVAL_SCHEMA}, a bigint", left)
    right_df = make_dataframe(spark, f"{INTERVAL_SCHEMA}, b bigint", right)
    assert_rows(intersect_intervals(left_df, right_df, slicing), expected)


@pytest.mark.parametrize("gap", [0, 2])
def test_sessionize_intervals(spark, slicing, rng, gap):
    lengths = [0, 1, 1, 2, 3, 25]
    rows = sorted((k, t, t + (at(n) - ORIGIN)) for k, t, n in events(rng, 150, lengths))
    expected, session_end, session_start = [], {}, {}
    for key, since, until in rows:
        if key not in session_end or (since - session_end[key]).total_seconds() > gap:
            session_start[key] = since
        session_end[key] = max(until, session_end.get(key, until))
        expected.append((key, since, until, session_start[key]))

    assert_rows(
        sessionize_intervals(
            make_dataframe(spark, INTERVAL_SCHEMA, rows), slicing, gap
        ),
        expected,
    )


def test_sliced_join(spark, slicing, rng):
    rows = events(rng, 100, [1])
    lookup = {"k0": 10, "k1": 11, "absent": 12}
    result = sliced_join(
        make_dataframe(spark, "key string, time timestamp, n bigint", rows),
        make_dataframe(spark, "key string, found bigint", lookup.items()),
        slicing,
        "time",
        "left",
    )
    assert_rows(result, [(*row, lookup.get(row[0])) for row in rows])


@pytest.mark.parametrize("point_count", [0, 1, 60])
def test_join_points(spark, rng, point_count):
    intervals = make_disjoint_intervals(rng)
    points = [(at(rng.randrange(-5, SPAN + 5)),) for _ in range(point_count)]
    expected = [
        (key, since, until, interval_id, time)
        for key, since, until, interval_id in intervals
        for (time,) in points
        if since <= time and (until is None or time < until)
    ]
    result = join_points(
        make_dataframe(spark, f"{INTERVAL_SCHEMA}, n bigint", intervals),
        make_dataframe(spark, "time timestamp", points),
    )
    assert_rows(result, expected)


def test_fill_missing_periods(spark):
    rows = [("a", 1, 5), ("a", 3, 6), (None, 4, 7)]
    series = make_dataframe(spark, "key string, day bigint, n bigint", rows)
    filled = fill_missing_periods(series, "day", ["key"], through=lit(4))
    assert_rows(
        filled, [("a", 1, 5), ("a", 2, 0), ("a", 3, 6), ("a", 4, 0), (None, 4, 7)]
    )


def test_explode_range_returns_all_values_of_large_range(spark):
    numbers = explode_range(spark.range(1), "n", lit(-5000), lit(7288), spread=True)
    assert_rows(numbers, [(0, n) for n in range(-5000, 7289)])


def test_runs_with_asof_matches_separate_asof_join(spark, slicing, rng):
    left = make_dataframe(
        spark,
        "key string, time timestamp, value bigint",
        events(rng, 700, [0, 0, 0, 1]),
    )
    right = make_dataframe(
        spark, "key string, at timestamp, n bigint", events(rng, 90, [None, 1, 2])
    )
    joined = asof_join(
        compute_runs(left, slicing, col("value")), right, slicing, "since", "at"
    )
    result = compute_runs_with_asof(left, right, slicing, col("value"), "at")
    assert_rows(result.select(joined.columns), collect_sorted_rows(joined))
