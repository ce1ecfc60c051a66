"""Resolution of events scored more than once.

An event (site, date, field replicate, collection method) normally has one
biological score.  When it has several rows, re-scored survey codes are
dropped and the highest remaining score wins; a NULL score never wins.  A
lone row is always kept.

The rule only needs three running values per event (row count, the row
itself when alone, and the best eligible row), so it is written as one
mergeable aggregation: Spark combines it map-side before the shuffle, a hot
event never concentrates raw rows in one task, and the same aggregation runs
unchanged as streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import RESCORE_MARKER
from .cleaning import EVENT


def _eligible() -> Column:
    rescored = F.coalesce(F.instr(F.col("stationcode"), RESCORE_MARKER) > 0, F.lit(False))
    return ~rescored & F.col("csci").isNotNull()


def event_score_aggregates() -> list[Column]:
    """Aggregates per event; struct max orders by score, then station code."""
    row = F.struct(F.col("csci"), F.col("stationcode"))
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.max(row).alias("any_row"),
        F.max(F.when(_eligible(), row)).alias("best_row"),
    ]


def event_score_state(rows: DataFrame) -> DataFrame:
    """Per-event aggregate state from site-resolved score rows."""
    return rows.groupBy(*EVENT).agg(*event_score_aggregates())


def resolve_event_scores(state: DataFrame) -> DataFrame:
    """One row per kept event: event columns, csci and the kept station code."""
    chosen = F.when(F.col("n_rows") == 1, F.col("any_row")).otherwise(F.col("best_row"))
    return (state.withColumn("_chosen", chosen)
            .where(F.col("_chosen").isNotNull())
            .select(*EVENT,
                    F.col("_chosen.csci").alias("csci"),
                    F.col("_chosen.stationcode").alias("stationcode")))
