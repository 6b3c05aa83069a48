"""Collect job metrics from Spark's event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def records_read(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Log events to `folder` and yield a counter of input records per job group, filled on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield (records_by_group := Counter())
        context.listenerBus().waitUntilEmpty(120_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()

    group_by_stage = {}
    with (folder / "events").open() as log_file:
        for event in map(json.loads, log_file):
            if event["Event"] == "SparkListenerStageSubmitted":
                group = event["Properties"].get("spark.jobGroup.id")
                group_by_stage[event["Stage Info"]["Stage ID"]] = group
            elif "Task Metrics" in event:
                record_count = event["Task Metrics"]["Input Metrics"]["Records Read"]
                records_by_group[group_by_stage.get(event["Stage ID"])] += record_count
