"""Sessionization: a key starts a new session whenever inactivity exceeds a gap.

Time is bucketed into slots as long as the gap, so rows in the same slot are in the same session.
Each slot is aggregated first, and only the slot summaries are sorted. This reduces a hot key to at
most one row per slot before the shuffle, and lets a stream maintain the summaries incrementally.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, when

from transitlake.operators.joins import join_lookup
from transitlake.operators.ordered import KeyOrder, lead_struct, max_before, previous


@dataclass(frozen=True)
class Sessions:
    """Gap-based sessionization per `key` over a column of positive epoch seconds."""

    key: Sequence[str]
    time: str
    gap: int

    def slots(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per key and `slot`, with `first_time`, `last_time` and the aggregates."""
        return (
            self._with_slot(df)
            .groupBy(*self.key, "slot")
            .agg(
                F.min(self.time).alias("first_time"),
                F.max(self.time).alias("last_time"),
                *aggregates,
            )
        )

    def link(self, slots_df: DataFrame) -> DataFrame:
        """Assign each slot to a session by adding `session_start`."""
        window = Window.partitionBy(*self.key).orderBy("slot")
        within_gap = col("first_time") - lag("last_time").over(window) <= self.gap
        marked_df = slots_df.withColumn(
            "_opens", when(within_gap, None).otherwise(col("first_time"))
        )
        return marked_df.withColumn("session_start", F.max("_opens").over(window)).drop(
            "_opens"
        )

    def label(self, df: DataFrame, source: DataFrame | None = None) -> DataFrame:
        """Add `session_start` to each row. `source` is a cheaper input with the same timestamps."""
        sessionized_df = self.link(self.slots(df if source is None else source))
        slots_df = sessionized_df.select(*self.key, "slot", "session_start")
        return join_lookup(self._with_slot(df), slots_df, [*self.key, "slot"]).drop(
            "slot"
        )

    def _with_slot(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self.time} div {self.gap} AS slot")


def with_session_end(
    df: DataFrame, desc_order: KeyOrder, gap: int, *columns: str
) -> DataFrame:
    """Add the time and `columns` of each session's final row as `last`, then drop that row.

    `is_first` marks a session's first row. `desc_order` must be a descending ordering whose first
    sort column is the time column.
    """
    time_col = desc_order.order[0]
    flagged_df = desc_order.scan(
        df, _later=previous(time_col), _earlier=lead_struct(time_col)
    ).selectExpr(
        "* EXCEPT (_later, _earlier)",
        f"coalesce({time_col} - _earlier.{time_col} > {gap}, true) AS is_first",
        f"coalesce(_later.{time_col} - {time_col} > {gap}, true) AS is_last",
    )
    # In descending order the nearest session end is the earliest seen, so maximize negated time.
    session_end = expr(
        f"IF(is_last, struct(-{time_col}, {time_col}, {', '.join(columns)}), NULL)"
    )
    return (
        desc_order.scan(flagged_df, last=max_before(session_end))
        .where("NOT is_last")
        .drop("is_last")
    )
