"""What becomes of every reported measurement: used, or left out for one reason.

Each value of the four measurement feeds gets the first reason that applies on
its way into the assessment.  Rules that need only the row and its site are
column expressions, and the many values that they leave out go straight to the
quarantine: only the others are shuffled, to meet their visits.  Repeats and implausible means depend on other rows: the
value that stands for its repeats is found by a mergeable minimum over row ids,
so a reading reported a million times needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import FALLBACK_FIELD_SPELLINGS, HABITAT_METRICS, PSEUDO_SITES
from ..functions.columns import parse_number, utc_date
from ..operators.cleaning import VISIT, catalogue_name, station_sites
from ..sources.raw import RawTables
from .prepare import implausible, lab_values, nonnegative_expr, nutrient_values, samplewater

USED = "used"
REPORTED = ("stationcode", "sampletime", "fieldreplicate", "labreplicate", "reported_name", "reported_result", "reported_unit")
VALUE = ("feed", "source", *REPORTED, "analytename", "result", "sample_ok", "result_needed", "unit_ok")


def _chemistry(raw: RawTables) -> DataFrame:
    kept = raw.chemistry.withColumns({"reported_name": F.col("analytename"), "reported_result": F.col("result"),
                                      "reported_unit": F.col("unit"), "sampletime": F.col("sampledate")})
    return (lab_values(kept)
            .withColumns({"source": F.col("feed"), "feed": F.lit("chemistry"), "result_needed": F.lit(True)})
            .select(*VALUE))


def _field_readings(raw: RawTables) -> DataFrame:
    return raw.field_readings.select(
        F.lit("field_readings").alias("feed"), F.lit("fallback").alias("source"), "stationcode",
        F.col("sampledate").alias("sampletime"), F.col("replicate").alias("fieldreplicate"), F.lit(1).alias("labreplicate"),
        F.col("analytename").alias("reported_name"), F.col("result").alias("reported_result"),
        F.col("unitname").alias("reported_unit"), catalogue_name("analytename", FALLBACK_FIELD_SPELLINGS).alias("analytename"),
        nonnegative_expr(parse_number("result")).alias("result"), samplewater().alias("sample_ok"),
        F.lit(True).alias("result_needed"), F.lit(True).alias("unit_ok"))


def _habitat_metrics(raw: RawTables) -> DataFrame:
    none = F.lit(None).cast("int")
    return raw.habitat_metrics.select(
        F.lit("habitat_metrics").alias("feed"), F.lit("habitat").alias("source"), "stationcode",
        F.col("sampledate").alias("sampletime"), none.alias("fieldreplicate"), none.alias("labreplicate"),
        F.col("variable").alias("reported_name"), F.col("result").alias("reported_result"), F.col("unit").alias("reported_unit"),
        F.when(F.col("variable").isin(*HABITAT_METRICS), F.col("variable")).alias("analytename"),
        parse_number("result").alias("result"), F.lit(True).alias("sample_ok"),
        F.lit(False).alias("result_needed"), F.lit(True).alias("unit_ok"))


def _nutrients(raw: RawTables) -> DataFrame:
    """Two values per row; these rows name their site themselves."""
    text = F.lit(None).cast("string")
    return nutrient_values(raw.nutrients).select(
        F.lit("nutrients").alias("feed"), F.lit("nutrient").alias("source"), text.alias("stationcode"),
        F.col("sampledate").alias("sampletime"), "fieldreplicate", "labreplicate", F.col("analytename").alias("reported_name"),
        F.col("result").cast("string").alias("reported_result"), F.lit("mg/l").alias("reported_unit"), "analytename", "result",
        F.col("keep").alias("sample_ok"), F.lit(False).alias("result_needed"), F.lit(True).alias("unit_ok"),
        "masterid", F.lit(True).alias("site_ok"))


def _row_reason() -> Column:
    """The first reason that the row and its site give; NULL if there is none."""
    return (F.when(F.col("analytename").isNull(), "unused analyte")
            .when(~F.col("sample_ok"), "excluded sample")
            .when(~F.col("site_ok"), "unknown site"))


def _visit_reason() -> Column:
    """The first reason that the visit, the result and its unit give; NULL if there is none."""
    return (F.when(F.col("scored").isNull(), "no scored visit")
            .when(F.col("result_needed") & F.col("result").isNull(), "no result")
            .when(~F.col("unit_ok"), "wrong unit"))


def reported_values(raw: RawTables) -> DataFrame:
    """Every reported value with its site, visit date and the reason that its own row or site gives."""
    by_station = _chemistry(raw).unionByName(_field_readings(raw)).unionByName(_habitat_metrics(raw))
    sites = station_sites(raw.stations).withColumnRenamed("stationid", "stationcode")
    located = (by_station.join(sites, "stationcode", "left")
               .withColumn("site_ok", F.coalesce(~F.col("masterid").isin(*PSEUDO_SITES), F.lit(False))))
    return (located.unionByName(_nutrients(raw))
            .withColumn("sampledate", utc_date("sampletime"))
            .withColumn("reason", _row_reason())
            .withColumn("analytename", F.coalesce("analytename", "reported_name")))


def visit_values(reported: DataFrame, scores: DataFrame) -> DataFrame:
    """The values without a reason so far, with ``value_id`` and the reason that their visit, result or unit gives.

    The ids hold for one evaluation only, so store the result before using them twice.
    """
    visits = scores.select(*VISIT).distinct().withColumn("scored", F.lit(True))
    return (reported.where(F.col("reason").isNull())
            .join(visits, list(VISIT), "left")
            .select("feed", "source", *VISIT, *REPORTED, "analytename", "result", _visit_reason().alias("reason"),
                    F.monotonically_increasing_id().alias("value_id")))


def without_superseded(values: DataFrame) -> DataFrame:
    """Gives fallback readings their reason on visits that have usable field chemistry from a laboratory."""
    usable = F.col("reason").isNull()
    fallback = usable & (F.col("source") == "fallback")
    primary = (values.where(usable & (F.col("source") == "field")).select(*VISIT).distinct()
               .withColumn("_primary", F.lit("superseded")))
    readings = values.where(fallback).join(primary, list(VISIT), "left").withColumn("reason", F.col("_primary")).drop("_primary")
    return values.where(~fallback).unionByName(readings)


def value_outcomes(values: DataFrame) -> DataFrame:
    """``value_id`` and outcome of the values that enter a mean: used, or part of an implausible mean.

    Of repeated values only the one with the smallest id enters; nutrient values all do.
    A mean is taken beside its values, which are shuffled once for it.
    """
    mean = Window.partitionBy("source", *VISIT, "analytename")
    own = F.when(F.col("source") == "nutrient", F.col("value_id"))
    entering = (values.where(F.col("reason").isNull())
                .groupBy("feed", "source", *VISIT, "analytename", "fieldreplicate", "labreplicate", "result", own.alias("_own"))
                .agg(F.min("value_id").alias("value_id")))
    complete = F.count("result").over(mean) == F.count(F.lit(1)).over(mean)
    return (entering.withColumn("result", F.when(complete, F.avg("result").over(mean)))
            .select("value_id", "feed", "analytename", F.when(implausible(), "implausible").otherwise(USED).alias("outcome")))


def quarantined(reported: DataFrame, values: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every value that is not used, as reported, with its reason."""
    open_values = values.where(F.col("reason").isNull()).join(outcomes.select("value_id", "outcome"), "value_id", "left")
    late = open_values.withColumn("reason", F.coalesce("outcome", F.lit("repeat"))).where(F.col("reason") != USED)
    columns = ["feed", "masterid", *REPORTED, "analytename", "reason"]
    early = [df.where(F.col("reason").isNotNull()).select(*columns) for df in (reported, values)]
    return early[0].unionByName(early[1]).unionByName(late.select(*columns))


def reason_counts(quarantine: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Number of values per feed, analyte and reason, the used ones among them."""
    used = outcomes.where(F.col("outcome") == USED).select("feed", "analytename", F.col("outcome").alias("reason"))
    return (quarantine.select("feed", "analytename", "reason").unionByName(used)
            .groupBy("feed", "analytename", "reason").agg(F.count(F.lit(1)).alias("n")))
