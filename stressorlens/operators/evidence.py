"""Scoring rules of the three lines of evidence and their roll-up.

All rules are CASE expressions evaluated in the JVM.  Labels follow the
method's first-match order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUPPORTING = "Supporting"
WEAKENING = "Weakening"
INDETERMINATE = "Indeterminate"
NO_EVIDENCE = "No Evidence"
NO_TEST_DATA = "No Test Data"
PASSING = "Passing CSCI"

# Line labels in the order a module's label is chosen.
LABEL_ORDER = (SUPPORTING, WEAKENING, INDETERMINATE, NO_EVIDENCE, NO_TEST_DATA)
LABEL_COLUMNS = {
    SUPPORTING: "supporting",
    WEAKENING: "weakening",
    INDETERMINATE: "indeterminate",
    NO_EVIDENCE: "no_evidence",
    NO_TEST_DATA: "no_test_data",
    PASSING: "passing",
}


def quantile_label(min_n: int, high_neg: str, low_neg: str, low_pos: str, high_pos: str) -> Column:
    """Label of the target value ``test_result`` against comparator quantiles.

    Negative direction (high values harm): above ``high_neg`` supports, below
    ``low_neg`` weakens.  Positive direction (low values harm): below
    ``low_pos`` supports, above ``high_pos`` weakens.  Otherwise indeterminate.
    """
    x = F.col("test_result")
    neg = F.col("direction") == "Negative"
    pos = F.col("direction") == "Positive"
    return (F.when(F.col("n") <= F.lit(min_n - 1), F.lit(NO_EVIDENCE))
            .when(x.isNull(), F.lit(NO_TEST_DATA))
            .when(neg & (x > F.col(high_neg)), F.lit(SUPPORTING))
            .when(neg & (x < F.col(low_neg)), F.lit(WEAKENING))
            .when(pos & (x < F.col(low_pos)), F.lit(SUPPORTING))
            .when(pos & (x > F.col(high_pos)), F.lit(WEAKENING))
            .otherwise(F.lit(INDETERMINATE)))


def passing(csci: str = "csci", check_value: str = "check_value") -> Column:
    """Strictly above the check value; a NULL on either side never passes."""
    return F.coalesce(F.col(csci) > F.col(check_value), F.lit(False))


def mask_passing(df: DataFrame, label_col: str, null_cols) -> DataFrame:
    """Where the event passes: label 'Passing CSCI' and the statistics NULL."""
    is_passing = F.col("_passing")
    out = df.withColumn(label_col, F.when(is_passing, F.lit(PASSING)).otherwise(F.col(label_col)))
    for c in null_cols:
        out = out.withColumn(c, F.when(is_passing, F.lit(None)).otherwise(F.col(c)))
    return out


def rollup_aggregates() -> list[Column]:
    """Counts of each label over a module's analyte rows."""
    return [F.count_if(F.col("score") == F.lit(label)).cast("long").alias(name)
            for label, name in LABEL_COLUMNS.items()]


def module_line_label() -> Column:
    """First present of Supporting, Weakening, Indeterminate, No Evidence, No Test Data."""
    expr = None
    for label in LABEL_ORDER:
        cond = F.col(LABEL_COLUMNS[label]) > 0
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(PASSING))


def vote_aggregates() -> list[Column]:
    s = F.col("score")
    return [
        F.count_if(s == SUPPORTING).alias("s"),
        F.count_if(s == WEAKENING).alias("w"),
        F.count_if(s == INDETERMINATE).alias("i"),
        F.count_if(s.isin(NO_EVIDENCE, NO_TEST_DATA)).alias("e"),
        F.count_if(s == PASSING).alias("p"),
    ]


def verdict(min_passing_lines: int = 2) -> Column:
    s, w, i, e, p = (F.col(c) for c in ("s", "w", "i", "e", "p"))
    return (F.when(p >= F.lit(min_passing_lines), F.lit("Passing CSCI"))
            .when(s > w, F.lit("Likely Cause"))
            .when(w > s, F.lit("Unlikely Cause"))
            .when(((s == w) & (s > 0)) | ((s == 0) & (w == 0) & (i > 0)), F.lit("Indeterminate Cause"))
            .when((e > 0) & (s == 0) & (w == 0) & (i == 0) & (p == 0), F.lit("Cannot be Evaluated"))
            .otherwise(F.lit("ERROR")))
