"""Order statistics over the comparator values of one target and analyte.

A pool is an array of (value, score) in order of the values.  The comparators of
an event are those above some score, so each event's sample is a part of the
target's pool that is still in order.  Quantiles are then read off by position:
a target's values are sorted once, and no event is joined with its comparators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POOL_KEY = ("test_site", "analytename")


def value_pools(rows: DataFrame) -> DataFrame:
    """One row per target and analyte of ``rows`` (comp_result, comp_csci).

    ``pool`` leaves out NULL values; ``n``, ``x_min`` and ``x_max`` describe the others,
    and ``best`` is the highest comparator score, whether or not it has a value.
    """
    item = F.struct(F.col("comp_result").alias("value"), F.col("comp_csci").alias("score"))
    return (rows.groupBy(*POOL_KEY)
            .agg(F.array_sort(F.collect_list(F.when(F.col("comp_result").isNotNull(), item))).alias("pool"),
                 F.count("comp_result").alias("n"), F.min("comp_result").alias("x_min"), F.max("comp_result").alias("x_max"),
                 F.max("comp_csci").alias("best")))


def values_where(condition) -> Column:
    """The values of ``pool``, in order, whose score meets ``condition``."""
    return F.transform(F.filter("pool", lambda item: condition(item["score"])), lambda item: item["value"])


def quantile(values: str, share: float) -> Column:
    """Exact quantile of an ordered array, interpolated between neighbours; NULL if it is empty."""
    place = (F.size(values) - 1) * F.lit(share)
    before, after = F.floor(place), F.ceil(place)
    low, high = F.get(values, before.cast("int")), F.get(values, after.cast("int"))
    return F.when(low == high, low).otherwise((after - place) * low + (place - before) * high)


def box(values: str) -> list[Column]:
    """Quartiles, whiskers (the outermost values within 1.5 interquartile ranges) and outliers of an ordered array."""
    reach = F.lit(1.5) * (F.col("q3") - F.col("q1"))
    low, high = F.col("q1") - reach, F.col("q3") + reach
    return [F.array_min(F.filter(values, lambda v: v >= low)).alias("lower_whisker"),
            F.array_max(F.filter(values, lambda v: v <= high)).alias("upper_whisker"),
            F.size(F.filter(values, lambda v: (v < low) | (v > high))).cast("long").alias("n_outliers")]
