"""Registry of ready-to-run queries by name. A query is any public function of a topic module."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from linewatch.plans import (
    customer_impact,
    downtime,
    feed_quality,
    ingestion,
    live,
    network_health,
    predictions,
    stored_tables,
)

TOPICS = (
    downtime,
    ingestion,
    feed_quality,
    customer_impact,
    network_health,
    stored_tables,
    live,
    predictions,
)


def get_topic_queries(topic: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a topic module's queries in definition order."""
    return {
        name: value
        for name, value in vars(topic).items()
        if inspect.isfunction(value)
        and value.__module__ == topic.__name__
        and name[0] != "_"
    }


def summary(obj: object) -> str:
    """Return the first line of an object's docstring."""
    return inspect.getdoc(obj).splitlines()[0]


QUERIES = {
    name: query for topic in TOPICS for name, query in get_topic_queries(topic).items()
}
