"""Row-level cleaning operators shared by the feed preparation jobs.

Each operator is a DataFrame -> DataFrame function meant for
``DataFrame.transform``.  They only use built-in expressions and joins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import PSEUDO_SITES, SAMPLE_TYPE_ACCEPTED, SAMPLE_TYPE_EXCLUDED
from ..functions.columns import contains_any, utc_date

VISIT = ("masterid", "sampledate")
EVENT = ("masterid", "sampledate", "fieldreplicate", "collectionmethodcode")


def station_sites(stations: DataFrame) -> DataFrame:
    """Station code -> site lookup; codes without a site are left out."""
    return (stations.select("stationid", "masterid")
            .where(F.col("masterid").isNotNull()))


def resolve_sites(df: DataFrame, stations: DataFrame, code_col: str = "stationcode") -> DataFrame:
    """Inner join of station codes to their site id; unknown codes vanish."""
    lookup = station_sites(stations).withColumnRenamed("stationid", "_stationid")
    return (df.join(lookup, F.col(code_col) == F.col("_stationid"), "inner")
            .drop("_stationid"))


def drop_pseudo_sites(df: DataFrame, site_col: str = "masterid") -> DataFrame:
    """Removes field-blank and placeholder sites."""
    return df.where(~F.col(site_col).isin(*PSEUDO_SITES))


def with_visit_date(df: DataFrame, ts_col: str = "sampledate") -> DataFrame:
    """Replaces the sample timestamp with its UTC calendar date."""
    return df.withColumn(ts_col, utc_date(ts_col))


def keep_scored_visits(df: DataFrame, scores: DataFrame, keys=VISIT) -> DataFrame:
    """Keeps rows whose visit (or site, for keys=('masterid',)) has a score event."""
    visits = scores.select(*keys)
    return df.join(visits, list(keys), "left_semi")


def sample_type_ok(type_col: str = "sampletypecode") -> Column:
    """Routine field samples only: no duplicates, QA or blanks; NULL types fail."""
    lowered = F.lower(F.col(type_col))
    excluded = contains_any(lowered, SAMPLE_TYPE_EXCLUDED)
    accepted = contains_any(lowered, SAMPLE_TYPE_ACCEPTED)
    return F.coalesce(~excluded & accepted, F.lit(False))


def catalogue_name(raw_col: str, spellings: Mapping[str, str]) -> Column:
    """Catalogue name of a raw analyte spelling; NULL for others.

    The spelling list is a fixed handful of literals, so this is an inline CASE expression.
    """
    mapped = None
    for spelling, name in sorted(spellings.items()):
        cond = F.col(raw_col) == F.lit(spelling)
        mapped = F.when(cond, F.lit(name)) if mapped is None else mapped.when(cond, F.lit(name))
    return mapped


def canonical_analytes(df: DataFrame, spellings: Mapping[str, str], raw_col: str = "analytename") -> DataFrame:
    """Maps raw analyte spellings to catalogue names; others are dropped by a filter that reaches the scan."""
    return (df.where(F.col(raw_col).isin(*sorted(spellings)))
            .withColumn(raw_col, catalogue_name(raw_col, spellings)))


# Fraction words, in the order they are looked for.
FRACTION_WORDS = ("Dissolved", "Particulate", "Total", "Not Recorded")


def fraction_class(name_col: str = "analytename", fraction_col: str = "fractionname") -> Column:
    """First fraction word found in the raw analyte name, else in the fraction name (case-sensitive).

    Returned in lower case; a fraction name containing 'None' is 'not recorded';
    anything else is 'error'.
    """
    name, frac = F.col(name_col), F.col(fraction_col)
    expr = None
    for word in FRACTION_WORDS:
        found = F.coalesce(F.instr(name, word) > 0, F.lit(False)) | F.coalesce(F.instr(frac, word) > 0, F.lit(False))
        expr = F.when(found, F.lit(word.lower())) if expr is None else expr.when(found, F.lit(word.lower()))
    return (expr.when(F.coalesce(F.instr(frac, "None") > 0, F.lit(False)), F.lit("not recorded"))
            .otherwise(F.lit("error")))


def mean_if_complete(c: str) -> Column:
    """Mean that is NULL as soon as one contributing value is NULL."""
    return F.when(F.count(F.col(c)) == F.count(F.lit(1)), F.avg(F.col(c)))


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (event keys may be NULL).

    Spark plans null-safe equality as an ordinary hash or sort-merge join key.
    Only inner, left and semi/anti joins are supported; the left keys are kept.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    renamed = {k: f"_r_{k}" for k in keys}
    r = right
    for k, v in renamed.items():
        r = r.withColumnRenamed(k, v)
    cond = None
    for k, v in renamed.items():
        term = left[k].eqNullSafe(r[v])
        cond = term if cond is None else (cond & term)
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*renamed.values())
