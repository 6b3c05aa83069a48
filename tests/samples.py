"""Test data builders. All services, customers and faults here are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from linewatch import Feeds
from linewatch.operators.slicing import HOT_KEY_ROWS_CONF
from linewatch.plans.defaults import REPORT_TIME
from linewatch.schemas import MONITORING, PROVISIONING
from linewatch.sources.recorded import (
    DELIVERY_SCHEMA,
    INQUIRY_SCHEMA,
    QUERY_TIME_SCHEMA,
)

ORIGIN = datetime(2025, 4, 1)
CUTOFF = datetime.fromisoformat(REPORT_TIME).replace(tzinfo=None)

# Lower the hot key threshold so that even small inputs trigger slicing.
EAGER_SLICING_CONF = {HOT_KEY_ROWS_CONF: "12"}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TABLE_SCHEMAS = {
    "monitoring_events": MONITORING.recorded_schema,
    "provisioning_events": PROVISIONING.recorded_schema,
    "monitoring_files": DELIVERY_SCHEMA,
    "provisioning_files": DELIVERY_SCHEMA,
    "query_times": QUERY_TIME_SCHEMA,
    "customer_inquiries": INQUIRY_SCHEMA,
}
INVALID_TIMES = [
    None,
    "",
    "soon",
    "2025-02-30T10:00:00Z",
    "2025-04-01T25:00:00Z",
    "01/04/2025",
]


def at(seconds: float | None) -> datetime | None:
    """Return the UTC timestamp `seconds` after `ORIGIN`."""
    return None if seconds is None else ORIGIN + timedelta(seconds=seconds)


def format_iso(time: datetime, offset_minutes: int = 0) -> str:
    """Format a UTC timestamp in the feeds' ISO 8601 format, using the given UTC offset."""
    tz = timezone(timedelta(minutes=offset_minutes))
    return (
        time.replace(tzinfo=timezone.utc)
        .astimezone(tz)
        .isoformat()
        .replace("+00:00", "Z")
    )


def make_outage_reports(
    service: str, start: float, end: float | None = None
) -> list[tuple]:
    """Build the status reports for one outage, as input for `make_feeds`."""
    return [(start, service, "DOWN"), *([] if end is None else [(end, service, "UP")])]


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from the rows, treating naive timestamps as UTC."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_feeds(
    spark: SparkSession,
    reports: Iterable[Sequence] = (),
    assignments: Iterable[Sequence] = (),
    as_of: float | None = None,
) -> Feeds:
    """Build raw feeds. Each row's first value and `as_of` are in seconds after `ORIGIN`."""
    events = {
        feed: make_dataframe(
            spark,
            feed.wire_schema,
            [(format_iso(at(time)), *rest) for time, *rest in rows],
        )
        for feed, rows in ((MONITORING, reports), (PROVISIONING, assignments))
    }
    return Feeds.of(events, None if as_of is None else format_iso(at(as_of)))


def write_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the recorded tables as Parquet files. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in _TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write small, skewed tables with many ties, duplicates, late rows and invalid values."""
    return write_tables(output_dir, **_EdgeCaseGenerator(seed).tables())


class _EdgeCaseGenerator:
    SERVICES = ["trunk", "a", "A", "a ", "b,1", 'q"x', "väst", "東", "c", "d", "e", "f"]
    CUSTOMERS = ["big"] * 4 + ["x", "X", "y", "z", "z", "", None]
    SEGMENTS = ["BUSINESS"] * 5 + ["RESIDENTIAL"] * 2 + ["business", "", None]
    STATUSES = ["UP"] * 6 + ["DOWN"] * 7 + ["DEGRADED", "down", "", None]

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        choice = self.random.choice
        reports = [
            (self.time(), self.service(), choice(self.STATUSES)) for _ in range(900)
        ]
        reports += self.joint_failures() + [(self.time(), "unsold", "DOWN")]
        reports += [(self.time(), "trunk", "DOWN")] * 60
        assignments = [
            (self.time(), self.service(), choice(self.CUSTOMERS), choice(self.SEGMENTS))
            for _ in range(160)
        ]
        assignments.append((CUTOFF - timedelta(days=30), "unwatched", "y", "BUSINESS"))
        return {
            "monitoring_events": self.delivered(reports),
            "provisioning_events": self.delivered(assignments),
            "query_times": [(i, self.text(self.time())) for i in range(40)],
            "customer_inquiries": [
                (i, choice([*self.CUSTOMERS, "nobody"]), self.text(self.time()))
                for i in range(150)
            ],
        }

    def time(self) -> datetime:
        """Sample a timestamp near a coarse grid so that ties and boundary values are common."""
        choice = self.random.choice
        return CUTOFF + timedelta(
            hours=choice([-432, -420, -96, -60, -12, -8, -4, -1, -1, 0, 0, 0, 12]),
            minutes=5 * self.random.randint(-6, 6),
            microseconds=choice([0] * 6 + [1, -1, 900_000, 1_100_000]),
        )

    def service(self) -> str | None:
        return self.random.choice(["trunk"] * 6 + self.SERVICES + ["", None])

    def joint_failures(self) -> list[tuple]:
        rows = []
        for incident in range(9):
            start = CUTOFF - timedelta(days=8, hours=3 * incident)
            for service in self.random.sample(self.SERVICES, 8 if incident == 0 else 3):
                rows.append((start - timedelta(hours=1), service, "UP"))
                rows.append(
                    (start + timedelta(seconds=self.random.random()), service, "DOWN")
                )
                rows.append((start + timedelta(minutes=7), service, "UP"))
        return rows

    def text(self, time: datetime) -> str | None:
        if self.random.random() < 0.04:
            return self.random.choice(INVALID_TIMES)
        return format_iso(time, self.random.choice([0, 0, 0, 330, -300]))

    def delivered(self, events: list[tuple]) -> list[tuple]:
        rows = []
        for time, *values in events + self.random.sample(events, len(events) // 10):
            delay = timedelta(
                minutes=self.random.choice([0, 5, 5, 5, 5, 65, 600, 30_000, -10])
            )
            rows.append(
                (
                    self.text(time),
                    *values,
                    time.replace(second=0, microsecond=0) + delay,
                )
            )
        self.random.shuffle(rows)
        return rows
