"""Tests for the core reports, using the FIXTURES.md sample feeds and hand-computed results."""

import pytest
from pyspark.sql.functions import lit

from linewatch import Feeds
from linewatch.analytics.attribution import business_downtime_stats, business_downtimes
from linewatch.analytics.outages import downtime_periods
from linewatch.analytics.state import (
    active_provisioning,
    customers_in_downtime,
    latest_service_status,
)
from linewatch.schemas import BUSINESS, DOWN, MONITORING, RESIDENTIAL, UP
from tests.comparison import assert_rows
from tests.samples import at, make_feeds, make_dataframe, format_iso

REPORTS = [
    (43, "line-0", UP),
    (45, "line-0", DOWN),
    (47, "line-0", DOWN),
    (49, "line-0", UP),
    (51, "line-0", DOWN),
    (52, "line-0", UP),
    (55, "line-1", UP),
    (57, "line-1", DOWN),
    (60, "line-1", UP),
]
ASSIGNMENTS = [
    (41, "line-0", "c1", RESIDENTIAL),
    (46, "line-0", "c1", BUSINESS),
    (50, "line-0", None, None),
    (51, "line-0", "c1", BUSINESS),
    (56, "line-1", "c2", RESIDENTIAL),
]


@pytest.mark.parametrize(
    "as_of, in_downtime, stats",
    [
        (40, [], (None, None)),
        (42, [], (None, None)),
        (44, [], (None, None)),
        (45, [("c1", "line-0", RESIDENTIAL)], (None, None)),
        (46, [("c1", "line-0", BUSINESS)], (None, None)),
        (48, [("c1", "line-0", BUSINESS)], (None, None)),
        (49, [], (None, None)),
        (50, [], (None, None)),
        (51, [("c1", "line-0", BUSINESS)], (0.0, 0)),
        (52, [], (1.0, 1)),
        (55, [], (1.0, 1)),
        (57, [("c2", "line-1", RESIDENTIAL)], (1.0, 1)),
        (58, [("c2", "line-1", RESIDENTIAL)], (1.0, 1)),
        (60, [], (1.0, 1)),
        (61, [], (1.0, 1)),
    ],
)
def test_customers_in_downtime_and_business_stats_at_each_cutoff(
    spark, as_of, in_downtime, stats
):
    feeds = make_feeds(spark, REPORTS, ASSIGNMENTS, as_of)
    assert_rows(customers_in_downtime(feeds), in_downtime)
    assert_rows(business_downtime_stats(feeds), [stats])


@pytest.mark.parametrize(
    "as_of, statuses, holders, outages",
    [
        (40, [], [], []),
        (45, [("line-0", DOWN)], [("line-0", "c1", RESIDENTIAL)], [("line-0", 45, 45)]),
        (50, [("line-0", UP)], [], [("line-0", 45, 49)]),
        (
            58,
            [("line-0", UP), ("line-1", DOWN)],
            [("line-0", "c1", BUSINESS), ("line-1", "c2", RESIDENTIAL)],
            [("line-0", 45, 49), ("line-0", 51, 52), ("line-1", 57, 58)],
        ),
    ],
)
def test_intermediate_results_at_each_cutoff(spark, as_of, statuses, holders, outages):
    feeds = make_feeds(spark, REPORTS, ASSIGNMENTS, as_of)
    assert_rows(latest_service_status(feeds), statuses)
    assert_rows(active_provisioning(feeds), holders)
    expected_periods = [
        (service, at(start), at(end), end - start) for service, start, end in outages
    ]
    assert_rows(downtime_periods(feeds), expected_periods)


@pytest.mark.parametrize(
    "reports, expected",
    [
        pytest.param([(0, UP), (1, UP)], [], id="never down"),
        pytest.param(
            [(0.9, DOWN), (1.1, UP)], [(0.9, 1.1, 1)], id="ends are floored first"
        ),
        pytest.param(
            [(100, DOWN), (101, UP)], [(100, 100, 0)], id="down at the cut-off"
        ),
        pytest.param(
            [(1, DOWN), (5, DOWN), (5, UP)], [(1, 5, 4), (5, 100, 95)], id="up first"
        ),
        pytest.param(
            [
                (0, DOWN),
                (1, "DEGRADED"),
                (2, UP),
                (3, DOWN),
                (3.5, None),
                (4, DOWN),
                (5, UP),
            ],
            [(0, 2, 2), (3, 5, 2)],
            id="other statuses are skipped",
        ),
    ],
)
def test_outage_rules(spark, reports, expected):
    feeds = make_feeds(
        spark, [(time, "s", status) for time, status in reports], as_of=100
    )
    assert_rows(
        downtime_periods(feeds),
        [("s", at(start), at(end), duration) for start, end, duration in expected],
    )


@pytest.mark.parametrize(
    "assignments, customers",
    [
        pytest.param([(10, "c", BUSINESS)], ["c"], id="assigned at the very start"),
        pytest.param([(11, "c", BUSINESS)], [], id="assigned after the start"),
        pytest.param(
            [(1, "c", BUSINESS), (15, "d", RESIDENTIAL)], ["c"], id="changed midway"
        ),
        pytest.param(
            [(1, "c", BUSINESS), (5, "", BUSINESS)], [], id="segment without customer"
        ),
        pytest.param(
            [(1, "c", BUSINESS), (1, "d", BUSINESS), (1, None, None)], ["d"], id="tie"
        ),
    ],
)
def test_attribution_rules(spark, assignments, customers):
    rows = [(time, "s", *customer_fields) for time, *customer_fields in assignments]
    feeds = make_feeds(spark, [(10, "s", DOWN), (20, "s", UP)], rows, as_of=100)
    assert_rows(
        business_downtimes(feeds).select("customer_id"),
        [(customer_id,) for customer_id in customers],
    )


def test_latest_status_tie_breaking(spark):
    tied_statuses = {
        "a": [UP, DOWN, "BROKEN"],
        "b": [None, UP, "DEGRADED"],
        "c": ["", None],
    }
    reports = [
        (5, service, status)
        for service, statuses in tied_statuses.items()
        for status in statuses
    ]
    latest_df = latest_service_status(
        make_feeds(spark, [*reports, (4, "c", DOWN)], as_of=5)
    )
    assert_rows(latest_df, [("a", DOWN), ("b", "DEGRADED"), ("c", None)])


def test_timestamp_and_timestamp_ntz_produce_same_outages(spark):
    ltz_df = make_dataframe(spark, MONITORING.table_schema, [(at(5), "s", DOWN)])
    ntz_df = ltz_df.withColumn("time", lit(str(at(5))).cast("timestamp_ntz"))
    for monitoring_df in (ltz_df, ntz_df):
        outages_df = downtime_periods(Feeds(monitoring_df, as_of=format_iso(at(9))))
        assert_rows(outages_df, [("s", at(5), at(9), 4)])


def test_error_message_names_missing_input(spark):
    monitoring_df = make_feeds(spark, REPORTS).events[MONITORING]
    with pytest.raises(ValueError, match="provisioning"):
        customers_in_downtime(Feeds(monitoring_df))
    with pytest.raises(ValueError, match="as_of"):
        downtime_periods(Feeds(monitoring_df))
