"""As-of join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from linewatch.operators.running import compute_running_aggregates
from linewatch.operators.slicing import Slicing


def asof_join(
    left: DataFrame,
    right: DataFrame,
    slicing: Slicing,
    left_time: str,
    right_time: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    Right columns are null where there is no match. Ties on time go to the greatest right row,
    comparing columns in order with nulls first. With `forward`, the match is the earliest right
    row at or after the left time, and ties go to the smallest.

    Both sides are unioned into one timeline and the right row is propagated by a running aggregate,
    so the work is linear, whereas a range join would pair each left row with all earlier right rows.
    If keys are sliced, their right rows are read twice.
    """
    candidates = prepare_asof_right(right, slicing, right_time)
    probes = left.withColumns({"_at": col(left_time), "_is_probe": lit(True)})
    timeline = compute_running_aggregates(
        probes.unionByName(candidates, allowMissingColumns=True),
        slicing,
        "_at",
        {"_match": F.min if forward else F.max},
        ties=["_is_probe"],
        reverse=forward,
        contributors=candidates,
    )
    return timeline.where("_is_probe").select(*left.columns, "_match.*")


def prepare_asof_right(right: DataFrame, slicing: Slicing, time_col: str) -> DataFrame:
    """Select the keys, the time as `_at`, and a `_match` struct of non-key columns, time first for sorting."""
    value_cols = [
        time_col,
        *(name for name in right.columns if name not in (*slicing.keys, time_col)),
    ]
    return slicing.unpile(right).select(
        *slicing.keys, col(time_col).alias("_at"), struct(*value_cols).alias("_match")
    )
