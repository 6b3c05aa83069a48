"""Tests for the CLI that runs a single query."""

from linewatch.llm.__main__ import main
from linewatch.llm.sql import URL_VERDICTS
from linewatch.session import settings
from tests.comparison import assert_matches_sql


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    # The CLI sets the session time zone to UTC, so restore it afterwards for other tests.
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(["url_verdicts", small_dir, f"{tmp_path}/verdicts"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/verdicts"), URL_VERDICTS, small_dir
    )
