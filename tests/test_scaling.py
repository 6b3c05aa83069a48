"""Scalability tests for skew handling, shuffle counts, predicate pushdown and column pruning."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, when

from linewatch import Feeds
from linewatch.analytics.outages import downtime_periods
from linewatch.analytics.quality import out_of_order_events
from linewatch.operators.lookup import join_aggregate
from linewatch.operators.sampling import Sample
from linewatch.operators.slicing import Slicing
from linewatch.plans import downtime
from linewatch.plans.catalogue import QUERIES
from linewatch.plans.defaults import REPORT_TIME
from linewatch.plans.inputs import read_monitoring
from linewatch.schemas import BOTH_FEEDS
from linewatch.session import settings
from linewatch.sources.scratch import materialize
from linewatch.streaming.ingest import FeedStore
from tests.comparison import assert_rows, get_physical_plan
from tests.samples import at, format_iso

ROW_COUNT = 600_000


def make_skewed_rows(spark, trunk_seconds: str) -> DataFrame:
    """Build a skewed DataFrame in which the "trunk" service has a third of the rows.

    `trunk_seconds` is a SQL expression over `id` giving that service's times in epoch seconds.
    """
    is_trunk = col("id") % 3 == 0
    service = when(is_trunk, "trunk").otherwise((col("id") % 5000).cast("string"))
    time = timestamp_seconds(when(is_trunk, expr(trunk_seconds)).otherwise(col("id")))
    return spark.range(ROW_COUNT).select(
        service.alias("service_id"), time.alias("time")
    )


@pytest.mark.parametrize(
    "trunk_seconds",
    [
        pytest.param("id", id="steady"),
        pytest.param("id / 100000", id="all within six seconds"),
        pytest.param("if(id % 999 = 0, -2e9, id)", id="with stray ancient times"),
        pytest.param("if(id % 2 = 0, 5000 + id / 1e5, id)", id="half in one burst"),
    ],
)
def test_hot_key_is_split_into_small_slices(spark, trunk_seconds):
    df = make_skewed_rows(spark, trunk_seconds)
    slicing = Slicing.measure("service_id", "time", df)
    slice_counts = df.groupBy("service_id", slicing.slice_of("time")).count()
    assert slice_counts.agg(F.max("count")).first()[0] < ROW_COUNT / 50
    assert slice_counts.where(col("service_id") != "trunk").count() == 5000
    assert not slicing.piled


def test_identical_rows_are_deduplicated_before_shuffle(spark):
    df = make_skewed_rows(spark, "7")
    deduplicated = Slicing.measure("service_id", "time", df).unpile(df)
    assert deduplicated.where(col("service_id") == "trunk").count() == 1


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    df = make_skewed_rows(spark, "id")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined = join_aggregate(df, df.groupBy("service_id").count(), "service_id")
        assert joined.toArrow().num_rows == ROW_COUNT
        assert "skew=true" in get_physical_plan(joined)


def test_out_of_order_events_returns_join_free_plan_for_large_delivery(
    spark, eager_slicing
):
    # The report at second 150 arrives first; all the others follow in a single delivery.
    reports = spark.range(200).select(
        timestamp_seconds("id").alias("time"),
        lit("trunk").alias("service_id"),
        lit("UP").alias("status"),
        timestamp_seconds(expr("if(id = 150, 300, 600)")).alias("arrived_at"),
    )
    result = out_of_order_events(Feeds(reports))
    # A join left in the returned plan would run under the caller's Spark config.
    assert "Join" not in get_physical_plan(result)
    assert_rows(result, [("monitoring", "trunk", 200, 150, 150)])


def test_outages_use_one_scan_and_one_shuffle(spark, small_dir):
    plan = get_physical_plan(downtime.downtime_periods(spark, small_dir))
    assert plan.count(") Scan parquet") == 1
    assert plan.count(") Exchange") == 1


def test_attribution_reuses_outage_shuffle(spark, small_dir):
    assert (
        get_physical_plan(downtime.business_downtimes(spark, small_dir)).count(
            ") Exchange"
        )
        == 1
    )


def test_sliced_attribution_avoids_join_and_shuffles_outages_once(
    spark, small_dir, eager_slicing
):
    plan = get_physical_plan(downtime.business_downtimes(spark, small_dir))
    assert "Join" not in plan
    # One shuffle for the events, one for the outages, and two with a single row per slice.
    assert plan.count(") Exchange") == 4


def test_slicing_detects_all_hot_keys(spark, eager_slicing):
    df = spark.range(1500).select(col("id").alias("key"))
    sample = Sample([(key, float(time)) for key in range(1500) for time in range(12)])
    assert df.where(Slicing.of(spark, "key", sample).busy).count() == 1500


def test_store_query_does_not_resample(
    spark, folders, tmp_path, monkeypatch, eager_slicing
):
    store = FeedStore(spark, f"{tmp_path}/store")
    input_dirs = dict(zip(BOTH_FEEDS, folders))
    store.catch_up(input_dirs)
    assert not store.feeds().slicing.cuts
    lines = (f"{format_iso(at(second))},trunk,UP\n" for second in range(2000))
    (tmp_path / "monitoring" / "busy.csv").write_text("".join(lines))
    store.catch_up(input_dirs)

    monkeypatch.delattr(Sample, "draw")
    store.catch_up(input_dirs)
    assert store.feeds().slicing.cuts
    assert downtime.business_downtimes(spark, store.path).count() == 1


@pytest.mark.parametrize(
    "name, tables",
    [
        ("shared_fault_groups", 1),
        ("outage_incidents", 2),
        ("repair_time_weibull_fit", 1),
    ],
)
def test_iterative_queries_clean_up_unused_intermediate_tables(
    spark, small_dir, shared, name, tables
):
    assert QUERIES[name](spark, small_dir).collect()
    assert len(list(shared.iterdir())) == tables


def test_cutoff_pushdown_and_column_pruning_with_string_timestamps(spark, small_dir):
    plan = get_physical_plan(downtime.customers_in_downtime(spark, small_dir))
    assert plan.count("LessThan(time,2025-04-11") == 2
    assert "arrived_at" not in plan


def test_cutoff_pushdown_with_typed_timestamps(spark, small_dir):
    table = materialize(read_monitoring(spark, small_dir).reports)
    plan = get_physical_plan(downtime_periods(Feeds(table, as_of=REPORT_TIME)))
    assert "LessThanOrEqual(time" in plan
