import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from linewatch.functions.instants import parse_instant, to_instant, utc_date, utc_week
from linewatch.functions.office_hours import OfficeHours
from linewatch.functions.rules import rank_is_down, rank_time, report_rank
from linewatch.functions.text import split_fields, split_lines
from tests.comparison import assert_rows
from tests.samples import INVALID_TIMES, make_dataframe

VALID_TIMES = {
    "2025-04-10T12:00:00Z": datetime(2025, 4, 10, 12),
    "2025-04-10T17:30:00.5+05:30": datetime(2025, 4, 10, 12, 0, 0, 500_000),
    "2024-02-29T19:00:00.000001-05:00": datetime(2024, 3, 1, 0, 0, 0, 1),
    "1969-12-31T23:59:59.9Z": datetime(1969, 12, 31, 23, 59, 59, 900_000),
}
LOOSE_TIMES = [
    "2025-04-10",
    "2025-04-10T12:00:00",
    " 2025-04-10T12:00:00Z",
    "2025-04-10T12:00:00Z\n",
    "2025-04-10T12:00:00.1234567Z",
    "2025-04-10T12:00:60Z",
    "2025-4-10T12:00:00Z",
    "now",
]


def test_parse_instant_accepts_only_strict_iso_format(spark):
    expected = {**VALID_TIMES, **dict.fromkeys(INVALID_TIMES + LOOSE_TIMES)}
    df = make_dataframe(spark, "text string", [(text,) for text in expected])
    assert_rows(df.select("text", parse_instant("text")), expected.items())


def test_parse_instant_matches_to_instant_on_fuzzed_input(spark):
    rng, expected = random.Random(3), {}
    for _ in range(30_000):
        # Corrupt a synthetic timestamp with a few random insertions, deletions or replacements.
        chars = list(rng.choice(["2025-11-11T11:11:11Z", "2025-11-11T11:11:11.111Z"]))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", "", *"111-+:. TZNé"]
            )
        text = "".join(chars)
        try:
            expected[text] = to_instant(text)
        except ValueError:
            expected[text] = None
    df = make_dataframe(spark, "text string", [(text,) for text in expected])
    assert_rows(df.select("text", parse_instant("text")), expected.items())


@pytest.mark.parametrize("text", VALID_TIMES)
def test_to_instant_parses_valid_timestamps(text):
    assert to_instant(text) == VALID_TIMES[text].replace(tzinfo=timezone.utc)


@pytest.mark.parametrize("value", [*INVALID_TIMES, *LOOSE_TIMES, datetime(2025, 4, 10)])
def test_to_instant_rejects_invalid_or_ambiguous_values(value):
    with pytest.raises(ValueError):
        to_instant(value)


def test_dates_and_weeks_are_in_utc(spark):
    expected = [
        (datetime(2025, 4, 7), date(2025, 4, 7), date(2025, 4, 7)),
        (
            datetime(2025, 4, 6, 23, 59, 59, 999_999),
            date(2025, 4, 6),
            date(2025, 3, 31),
        ),
        (datetime(1969, 12, 31, 23, 59, 59, 5), date(1969, 12, 31), date(1969, 12, 29)),
    ]
    df = make_dataframe(spark, "time timestamp", expected)
    assert_rows(df.select("time", utc_date("time"), utc_week("time")), expected)


@pytest.mark.parametrize(
    "hours", [OfficeHours(), OfficeHours(6, 22, 6), OfficeHours(0, 24, 7)]
)
def test_office_seconds_match_brute_force_count(spark, hours):
    slots = [datetime(1969, 12, 20) + timedelta(minutes=30 * n) for n in range(1000)]
    is_open = [
        t.weekday() < hours.days and hours.opens <= t.hour < hours.closes for t in slots
    ]
    rng = random.Random(5)
    index_ranges = [sorted(rng.choices(range(len(slots)), k=2)) for _ in range(200)]
    expected = [(slots[a], slots[b], 1800 * sum(is_open[a:b])) for a, b in index_ranges]
    intervals_df = make_dataframe(spark, "since timestamp, until timestamp", expected)
    assert_rows(
        intervals_df.select("*", hours.seconds_between("since", "until")), expected
    )


def test_report_rank_round_trips_time_and_down_flag(spark):
    rows = [
        (time, status)
        for time in VALID_TIMES.values()
        for status in ("DOWN", "UP", None)
    ]
    ranks_df = make_dataframe(spark, "time timestamp, status string", rows).select(
        report_rank().alias("rank")
    )
    expected = [(time, status == "DOWN") for time, status in rows]
    assert_rows(ranks_df.select(rank_time("rank"), rank_is_down("rank")), expected)


def test_split_fields(spark):
    expected = {
        "a,b": ["a", "b"],
        "a,b,": ["a", "b", ""],
        ",,": ["", "", ""],
        '"a,1",""," b "': ["a,1", "", " b "],
        ' a ,b\\,"c\\"': [" a ", "b\\", "c\\"],
        '"open,x': ['"open', "x"],
    }
    df = make_dataframe(spark, "line string", [(line,) for line in expected])
    assert_rows(df.select("line", split_fields(col("line"))), expected.items())


def test_split_lines(spark):
    df = make_dataframe(spark, "content string", [("\ufeffa\r\n\nb",)])
    assert_rows(df.select(split_lines(col("content"))), [(["a", "", "b"],)])
