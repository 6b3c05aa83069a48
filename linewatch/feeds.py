"""The `Feeds` container used as input to every analysis."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta, timezone
from functools import cached_property, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit
from pyspark.sql.types import StringType, TimestampNTZType

from linewatch.functions.instants import Instant, parse_instant, to_instant
from linewatch.functions.text import null_if_empty
from linewatch.operators.slicing import Slicing
from linewatch.schemas import BOTH_FEEDS, MONITORING, PROVISIONING, TABLE_NAMES, Feed

_LAST_DAY = datetime(9999, 12, 31, tzinfo=timezone.utc)


class Feeds:
    """A network's monitoring and provisioning events as of a point in time.

    The DataFrames may be raw (string timestamps, `customer_segment`) or typed, batch or streaming.
    A feed that an analysis does not read may be omitted. Without `as_of`, no cutoff is applied.
    Passing a `slicing` precomputed on similar data avoids the scan needed to measure one.
    """

    def __init__(
        self,
        monitoring: DataFrame | None = None,
        provisioning: DataFrame | None = None,
        as_of: Instant | None = None,
        slicing: Slicing | None = None,
    ):
        inputs = {MONITORING: monitoring, PROVISIONING: provisioning}
        self.events = {feed: df for feed, df in inputs.items() if df is not None}
        self.as_of = None if as_of is None else to_instant(as_of)
        self._known_slicing = slicing

    @classmethod
    def of(
        cls,
        events: dict[Feed, DataFrame],
        as_of: Instant | None = None,
        slicing: Slicing | None = None,
    ) -> "Feeds":
        """Create `Feeds` from a mapping of feed to DataFrame."""
        return cls(events.get(MONITORING), events.get(PROVISIONING), as_of, slicing)

    @classmethod
    def split(cls, merged: DataFrame) -> "Feeds":
        """Create `Feeds` by splitting a DataFrame produced by `merged`."""
        events_by_feed = {
            feed: merged.where(col("feed") == feed.name) for feed in BOTH_FEEDS
        }
        return cls.of(
            {feed: df.select(feed.columns) for feed, df in events_by_feed.items()}
        )

    def merged(self) -> DataFrame:
        """Union the usable rows of both feeds so they can be processed as a single stream."""
        return union_feed_checks(
            BOTH_FEEDS, lambda feed: self.usable(feed).select(feed.columns)
        )

    @cached_property
    def reports(self) -> DataFrame:
        """Usable monitoring rows: `time`, `service_id`, `status` and any additional columns."""
        return self.usable(MONITORING)

    @cached_property
    def assignments(self) -> DataFrame:
        """Usable provisioning rows: `time`, `service_id`, `customer_id`, `segment` and so on."""
        return self.usable(PROVISIONING)

    @property
    def cutoff(self) -> Column:
        """`as_of` as a literal column, for analyses that need an end time for open intervals."""
        if self.as_of is None:
            raise ValueError("this analysis needs feeds with an as_of instant")
        return lit(self.as_of)

    @cached_property
    def slicing(self) -> Slicing:
        """The plan for splitting skewed services across tasks. Computed once, on first use."""
        parsed_events = (
            df.withColumn("time", _time_as_instant(df)) for df in self.events.values()
        )
        return self._known_slicing or Slicing.measure(
            "service_id", "time", *parsed_events
        )

    def usable(self, feed: Feed) -> DataFrame:
        """Return a feed's typed rows with a service ID and a valid time at or before `as_of`."""
        if feed not in self.events:
            raise ValueError(f"this analysis needs the {feed.name} feed")
        df = self.events[feed].where(col("service_id") != "")
        if isinstance(df.schema["time"].dataType, StringType):
            df = _parse_times_once(df, self.as_of)
        time = col("time")
        in_range = time.isNotNull() if self.as_of is None else time <= self.cutoff
        return normalize_feed(df, feed).where(in_range)

    def loads(self, boundaries: Sequence[Instant]) -> list["Feeds"]:
        """Split events by `arrived_at` into one batch per inclusive boundary, plus the remainder."""
        return [
            Feeds.of(
                {feed: df.where(in_batch) for feed, df in self.events.items()},
                self.as_of,
            )
            for in_batch in arrival_ranges(boundaries)
        ]


def arrival_ranges(boundaries: Sequence[Instant]) -> list[Column]:
    """Build predicates that split rows by `arrived_at`; boundaries are inclusive upper bounds."""
    bound_predicates = [
        col("arrived_at") <= lit(bound) for bound in sorted(map(to_instant, boundaries))
    ]
    return [
        ~previous & current
        for previous, current in pairwise([lit(False), *bound_predicates, lit(True)])
    ]


def union_feed_checks(
    feeds: Iterable[Feed], check: Callable[[Feed], DataFrame]
) -> DataFrame:
    """Apply `check` to each feed and union the results, with the `feed` name as the first column.

    Columns missing from one feed's result are filled with null.
    """
    results = (check(feed).select(lit(feed.name).alias("feed"), "*") for feed in feeds)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )


def normalize_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Apply table column names and null out invalid times and empty strings, keeping all rows."""
    string_cols = {name: null_if_empty(col(name)) for name in feed.columns[1:]}
    return df.withColumnsRenamed(TABLE_NAMES).withColumns(
        {"time": _time_as_instant(df), **string_cols}
    )


def _time_as_instant(df: DataFrame) -> Column:
    """Return the `time` column as a timestamp, interpreting TIMESTAMP_NTZ values as UTC."""
    time = col("time")
    time_type = df.schema["time"].dataType
    if isinstance(time_type, StringType):
        return parse_instant("time")
    if isinstance(time_type, TimestampNTZType):
        return concat(time.cast("string"), lit("Z")).cast("timestamp")
    return time


def _parse_times_once(df: DataFrame, as_of: datetime | None) -> DataFrame:
    """Parse string timestamps, the most expensive part of a scan, for as few rows as possible."""
    if as_of is not None and as_of < _LAST_DAY:
        # Unlike a filter on the parsed timestamp, this string predicate is pushed down to the scan.
        # The one-day margin is safe because no time zone is a full day ahead of UTC.
        df = df.where(col("time") < (as_of + timedelta(days=1)).isoformat())
    # Wrap in a generator so Catalyst does not inline the parse expression into every filter on it.
    return df.withColumn("time", explode(array(parse_instant("time"))))
