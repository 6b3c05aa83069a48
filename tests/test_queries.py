"""Test each query against its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from linewatch.plans.catalogue import QUERIES
from linewatch.plans.sql import get_reference_sql
from linewatch.session import settings
from linewatch.sources.scratch import scratch_scope
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.samples import EAGER_SLICING_CONF

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
EMPTY_INPUT_ROW_COUNTS = {"ingest_resume_after_stop": 6, "outage_volume_forecast": 72}

CASES = [
    *(("small_dir", name) for name in QUERIES_WITH_SQL),
    *(("awkward_dir", name) for name in QUERIES_WITH_SQL),
    *(("empty_dir", name) for name in QUERIES),
]


@pytest.mark.parametrize("tables, name", CASES)
def test_query(checks, tables, name):
    checks[tables, name].result()


def check(spark: SparkSession, data_dir: str, name: str, cut_into_slices: bool) -> None:
    with scratch_scope(), settings(
        spark, EAGER_SLICING_CONF if cut_into_slices else {}
    ):
        result_df = QUERIES[name](spark, data_dir)
        if name in QUERIES_WITH_SQL:
            assert_matches_sql(result_df, get_reference_sql(name), data_dir)
        else:
            assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
        assert_scalable(result_df)


def assert_scalable(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def watched_writes(spark) -> Iterator[None]:
    """Check the physical plan of every DataFrame written, including streaming micro-batches."""
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def checked_write(df: DataFrame) -> DataFrameWriter:
        assert_scalable(df)
        return original_write(df)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(dataframe_cls, "write", property(checked_write))
        yield


@pytest.fixture(scope="module")
def checks(spark, request, watched_writes) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    selected = (
        item.callspec.params for item in request.session.items if item.obj is test_query
    )
    pool, futures = ThreadPoolExecutor(5), {}
    for case in selected:
        tables, name = case["tables"], case["name"]
        data_dir = request.getfixturevalue(tables)
        use_slicing = tables == "awkward_dir"
        futures[tables, name] = pool.submit(
            check, spark.newSession(), data_dir, name, use_slicing
        )
    yield futures
    pool.shutdown(cancel_futures=True)
