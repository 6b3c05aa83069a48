"""Tests for the additional reports, using small synthetic inputs and hand-computed results."""

from datetime import date

from linewatch import Feeds
from linewatch.analytics import accounts, customers, durations, network, quality
from linewatch.analytics.outages import outage_detection_delays
from linewatch.analytics.reliability import repeat_faults
from linewatch.analytics.state import services_down
from linewatch.functions.instants import DAY, HOUR, MINUTE, WEEK
from linewatch.schemas import BUSINESS, DOWN, MONITORING, RESIDENTIAL, UP
from tests.comparison import assert_rows
from tests.samples import (
    at,
    make_feeds,
    make_dataframe,
    format_iso,
    make_outage_reports,
)

APRIL, MAY = date(2025, 4, 1), date(2025, 5, 1)


def make_feeds_with_arrivals(spark, reports: list[tuple], as_of: float) -> Feeds:
    """Build Feeds from monitoring reports whose last field is the arrival time."""
    rows = [
        (format_iso(at(event_time)), *rest, at(arrival_time))
        for event_time, *rest, arrival_time in reports
    ]
    return Feeds(
        make_dataframe(spark, MONITORING.recorded_schema, rows),
        as_of=format_iso(at(as_of)),
    )


def test_sla_breaches_split_outage_across_months(spark):
    reports = make_outage_reports("s", 30 * DAY - 3000, 30 * DAY + 1000)
    feeds = make_feeds(spark, reports, [(0, "s", "c", BUSINESS)], as_of=40 * DAY)
    expected = [
        ("c", "s", APRIL, 30 * DAY, 3000, 1 - 3000 / (30 * DAY), 3000 - 2592),
        ("c", "s", MAY, 10 * DAY, 1000, 1 - 1000 / (10 * DAY), 1000 - 864),
    ]
    assert_rows(accounts.sla_breaches(feeds), expected)


def test_sla_breach_requires_customer_share_of_downtime_to_exceed_allowance(spark):
    assignments = [(0, "s", "exact", BUSINESS), (10_000, "s", "over", BUSINESS)]
    assignments += [(20_000, "s", "over", RESIDENTIAL)]
    reports = make_outage_reports("s", 10_000 - 10, 10_000 + 11) + make_outage_reports(
        "s", 21_000, 29_000
    )
    breaches_df = accounts.sla_breaches(
        make_feeds(spark, reports, assignments, as_of=30_000)
    )
    assert_rows(breaches_df, [("over", "s", APRIL, 10_000, 11, 0.9989, 1)])


def test_office_hours_downtime_excludes_weekends(spark):
    friday_noon, monday_noon = 3.5 * DAY, 6.5 * DAY
    reports = make_outage_reports("a", friday_noon, monday_noon) + make_outage_reports(
        "b", 4 * DAY, 5 * DAY
    )
    assignments = [(0, "a", "shop", BUSINESS), (0, "b", "bank", BUSINESS)]
    downtime_df = accounts.office_hours_downtime(
        make_feeds(spark, reports, assignments, as_of=WEEK)
    )
    assert_rows(downtime_df, [("shop", 3 * DAY, 10 * HOUR), ("bank", DAY, 0)])


def test_churn_buckets_use_only_downtime_before_landmark_time(spark):
    assignments = [
        (0, service, "c", BUSINESS) for service in ("kept", "left", "hit", "dead")
    ]
    assignments += [
        (3 * WEEK, "left", None, None),
        (3 * WEEK, "hit", "other", BUSINESS),
    ]
    assignments += [
        (3 * WEEK, "kept", "c", RESIDENTIAL),
        (3 * WEEK, "new", "c", BUSINESS),
    ]
    reports = make_outage_reports("hit", WEEK, WEEK + HOUR) + make_outage_reports(
        "left", 3 * WEEK
    )
    reports += make_outage_reports("dead", 2 * WEEK - 30)
    churn_df = accounts.churn_by_downtime(
        make_feeds(spark, reports, assignments, as_of=4 * WEEK)
    )
    assert_rows(
        churn_df,
        [("none", 2, 1, 0.5), ("under_an_hour", 1, 0, 0), ("under_a_day", 1, 1, 1)],
    )


def test_counts_repeat_faults_within_one_week_of_recovery(spark):
    reports = (
        make_outage_reports("twice", 0, 10)
        + make_outage_reports("twice", 20, 30)
        + make_outage_reports("twice", WEEK + 30)
    )
    reports += make_outage_reports("lasting", 0, 50) + make_outage_reports(
        "lasting", WEEK + 51
    )
    reports += make_outage_reports("too recent", 2 * DAY, 3 * DAY + 1) + [
        (5, "never down", UP)
    ]
    assert_rows(
        repeat_faults(make_feeds(spark, reports, as_of=10 * DAY)),
        [(APRIL, 3, 2, 2, 1, 0.5)],
    )


def test_outage_is_detected_at_earliest_report_arrival(spark):
    reports = [(0, "overtaken", DOWN, 900), (60, "overtaken", DOWN, 300)]
    reports += [
        (0, "over", DOWN, 300),
        (200, "over", UP, 300),
        (500, "fast clock", DOWN, 300),
    ]
    expected = [
        ("overtaken", at(0), at(300), 300, False),
        ("over", at(0), at(300), 300, True),
        ("fast clock", at(500), at(300), 0, False),
    ]
    assert_rows(
        outage_detection_delays(make_feeds_with_arrivals(spark, reports, as_of=HOUR)),
        expected,
    )


def test_delivery_delays_are_bucketed_with_cumulative_share(spark):
    reports = [(0, "s", UP, delay) for delay in (-1, 0, 10 * MINUTE - 1, HOUR, WEEK)]
    expected = [
        ("ahead_of_time", 1, -1, 0.2),
        ("under_ten_minutes", 2, 599, 0.6),
        ("under_a_day", 1, HOUR, 0.8),
        ("a_week_or_more", 1, WEEK, 1.0),
    ]
    assert_rows(
        quality.delivery_delays(make_feeds_with_arrivals(spark, reports, 0)).drop(
            "feed"
        ),
        expected,
    )


def test_counts_events_and_finds_down_services_from_latest_report(spark):
    reports = [
        (5, "tie", UP),
        (5, "tie", DOWN),
        (1, "vague", DOWN),
        (2, "vague", "UNKNOWN"),
    ]
    reports += [(10, "at the cut-off", DOWN), (11, "at the cut-off", UP), (3, "", DOWN)]
    feeds = make_feeds(spark, reports, [(0, None, "c", BUSINESS)], as_of=10)
    assert_rows(
        quality.event_counts(feeds), [("monitoring", 7, 5), ("provisioning", 1, 0)]
    )
    assert_rows(services_down(feeds), [("tie", at(5)), ("at the cut-off", at(10))])


def test_blackout_requires_all_services_down_for_multi_service_customer(spark):
    assignments = [
        (0, "a", "c", BUSINESS),
        (0, "b", "c", BUSINESS),
        (0, "only", "single", BUSINESS),
    ]
    assignments += [(70, "spare", "c", BUSINESS), (80, "spare", None, None)]
    reports = (
        make_outage_reports("a", 10, 90)
        + make_outage_reports("b", 20, 30)
        + make_outage_reports("b", 60, 95)
        + make_outage_reports("only", 0)
    )
    expected = [("c", at(start), at(start + 10), 10) for start in (20, 60, 80)]
    assert_rows(
        customers.customer_blackouts(make_feeds(spark, reports, assignments, 100)),
        expected,
    )


def test_availability_is_weighted_by_assignment_duration(spark):
    assignments = [(0, "a", "c", BUSINESS), (18 * HOUR, "b", "d", BUSINESS)]
    assignments += [(DAY + HOUR, "b", "d", RESIDENTIAL)]
    feeds = make_feeds(
        spark,
        make_outage_reports("b", 21 * HOUR, DAY + 2 * HOUR),
        assignments,
        DAY + 3 * HOUR,
    )
    expected = [
        (APRIL, BUSINESS, 30 * HOUR, 3 * HOUR, 0.9),
        (date(2025, 4, 2), BUSINESS, 4 * HOUR, HOUR, 0.75),
        (date(2025, 4, 2), RESIDENTIAL, 2 * HOUR, HOUR, 0.5),
    ]
    assert_rows(customers.segment_daily_availability(feeds), expected)


def test_surge_requires_one_day_baseline_and_minimum_service_count(spark):
    services_by_outage_start = {0: "abcdefghi", DAY: "abcde", DAY + HOUR: "abcd"}
    reports = [
        row
        for t, services in services_by_outage_start.items()
        for service in services
        for row in make_outage_reports(service, t, t + 1)
    ]
    surges_df = network.outage_surges(make_feeds(spark, reports, as_of=WEEK))
    assert_rows(surges_df, [(at(DAY), 5, 9 / 144)])


def test_recovery_curve_treats_open_outages_as_right_censored(spark):
    reports = (
        make_outage_reports("s", 0, 10)
        + make_outage_reports("s", 20, 50)
        + make_outage_reports("s", 60, 100)
        + make_outage_reports("s", 180)
    )
    feeds = make_feeds(spark, reports, [(0, "s", "c", BUSINESS)], as_of=200)
    expected = [(10, 4, 1, 0.75), (30, 2, 1, 0.375), (40, 1, 1, 0.0)]
    assert_rows(durations.business_recovery_curve(feeds), expected)


def test_hourly_peaks_cover_every_hour_since_far_past_timestamp(spark):
    reports = make_outage_reports("old", -20_000 * HOUR) + make_outage_reports(
        "new", 10, 20
    )
    peaks_df = network.hourly_peak_outages(make_feeds(spark, reports, as_of=HOUR))
    assert_rows(peaks_df.groupBy("peak_down").count(), [(1, 20_000), (2, 1)])
