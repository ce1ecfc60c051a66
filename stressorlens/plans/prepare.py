"""Preparation of the base tables from the raw monitoring feeds.

* scores: one biological score per sampling event;
* observations: every scored event times every catalogue analyte, with the
  cleaned visit mean or NULL;
* taxa: expected taxa with capture probabilities per scored site;
* sites: location, hydrologic unit, reach id and name of sites with taxa.

Chemistry is read once for the three lab feeds (algae, ions, field
chemistry): the analyte, matrix and sample-type filters are plain predicates
that Spark pushes into the Parquet scan, and only the needed columns are read.
Averages are per visit (site, date) after removing repeated reports.  The
distinct step shuffles on all of (visit, replicates, analyte, result), so the
many lab replicates of a hot logger station spread over many tasks; the mean
is then combined map-side, and only one row per (visit, analyte) meets the
scored-visit semi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    ALGAE_SPELLINGS,
    ALGAE_UNIT_FACTORS,
    ANALYTE_UNITS,
    CHLOROPHYLL_FROM_G_M2,
    FALLBACK_FIELD_SPELLINGS,
    FIELD_SPELLINGS,
    HABITAT_METRICS,
    ION_SPELLINGS,
    PLAUSIBLE_BOUNDS,
)
from ..functions.columns import contains_any, parse_number, utc_date
from ..operators.cleaning import (
    EVENT,
    VISIT,
    canonical_analytes,
    catalogue_name,
    drop_pseudo_sites,
    keep_scored_visits,
    mean_if_complete,
    resolve_sites,
    sample_type_ok,
    with_visit_date,
)
from ..operators.scores import event_score_state, resolve_event_scores
from ..session import stored
from ..sources.raw import RawTables

MEASUREMENT_COLUMNS = ("masterid", "sampledate", "analytename", "result")

# ---------------------------------------------------------------------------
# scores


def score_rows(bio_scores: DataFrame, stations: DataFrame) -> DataFrame:
    """Score rows with their site and UTC sample date; unknown stations dropped."""
    return (bio_scores.select("stationcode", "sampledate", "fieldreplicate", "collectionmethodcode", "csci")
            .transform(resolve_sites, stations)
            .withColumn("sampledate", utc_date("sampledate")))


def prepare_scores(raw: RawTables) -> DataFrame:
    """One score per event; events scored twice are resolved to one row."""
    rows = score_rows(raw.bio_scores, raw.stations)
    return resolve_event_scores(event_score_state(rows))


# ---------------------------------------------------------------------------
# lab chemistry feeds
#
# Algae, ions and lab field chemistry come from the same chemistry table with
# disjoint analyte spellings.  They are cleaned in one pass: one scan with the
# union of the spellings pushed into the reader, one join to the station
# lookup, one distinct and one mean.  Each row carries its feed, and the
# per-feed rules (matrix words, the NULL-qualifier rule, unit rules) are
# column expressions chosen by that tag.

# (feed, raw spellings, matrix words)
LAB_FEEDS = (
    ("algae", ALGAE_SPELLINGS, ("benthic", "samplewater")),
    ("ion", ION_SPELLINGS, ("samplewater",)),
    ("field", FIELD_SPELLINGS, ("samplewater",)),
)
LAB_FEED_NAMES = tuple(f for f, _, _ in LAB_FEEDS)
REPLICATES = ("fieldreplicate", "labreplicate")


def _case(pairs, default=None) -> Column:
    """CASE WHEN cond THEN value ... over (condition, value) pairs."""
    expr = None
    for cond, value in pairs:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if default is None else expr.otherwise(default)


def _lab_result(null_qualifier_keeps: bool) -> Column:
    """Result text to number; 'ND' means zero.  A NULL qualifier keeps or drops the value."""
    number = parse_number("result")
    qualifier = F.col("resqualcode")
    value = F.when(qualifier == "ND", F.lit(0.0)).otherwise(number)
    if not null_qualifier_keeps:
        value = F.when(qualifier.isNotNull(), value)
    return value


def nonnegative_expr(c: Column) -> Column:
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def _unit_factor(feed: Column) -> Column:
    """(mult, div) turning a row's result into its reporting unit; NULL drops the row.

    Algae: area units to g/m2.  Ions: only mg/l is accepted.  Field: mS/cm
    results are scaled to uS/cm, every other unit passes unchanged.
    """
    unit = F.lower(F.col("unit"))

    def factor(mult: float, div: float) -> Column:
        return F.struct(F.lit(mult).alias("mult"), F.lit(div).alias("div"))

    algae = _case([(unit == F.lit(name), factor(m, d)) for name, (m, d) in ALGAE_UNIT_FACTORS.items()])
    ion = F.when(unit == "mg/l", factor(1.0, 1.0))
    field = F.when(unit == "ms/cm", factor(1000.0, 1.0)).otherwise(factor(1.0, 1.0))
    return _case([(feed == "algae", algae), (feed == "ion", ion), (feed == "field", field)])


def lab_values(chemistry: DataFrame, feeds=LAB_FEED_NAMES) -> DataFrame:
    """Chemistry rows with their feed, catalogue name and result in the reporting unit.

    ``feed`` and ``analytename`` are NULL for spellings that no chosen feed
    accepts, and ``result`` is NULL where it is unusable.  ``sample_ok`` and
    ``unit_ok`` say whether the feed accepts the row's sample and its unit.
    """
    chosen = [f for f in LAB_FEEDS if f[0] in feeds]
    spellings = {raw_name: name for _, sp, _ in chosen for raw_name, name in sp.items()}
    name = F.col("analytename")
    feed = _case([(name.isin(*sorted(sp)), F.lit(tag)) for tag, sp, _ in chosen])
    matrix_ok = _case([(F.col("feed") == tag, F.coalesce(contains_any("matrixname", words), F.lit(False)))
                       for tag, _, words in chosen], F.lit(False))
    result = F.when(F.col("feed") == "field", _lab_result(False)).otherwise(_lab_result(True))
    scaled = F.col("result") * F.col("_f.mult") / F.col("_f.div")
    is_chl = (F.col("feed") == "algae") & (F.col("analytename") == "Chlorophyll a")
    return (chemistry.withColumn("feed", feed)
            .withColumn("sample_ok", matrix_ok & sample_type_ok())
            .withColumn("analytename", catalogue_name("analytename", spellings))
            .withColumn("result", nonnegative_expr(result))
            .withColumn("_f", _unit_factor(F.col("feed")))
            .withColumn("unit_ok", F.col("_f").isNotNull())
            .withColumn("result", F.when(~F.col("unit_ok"), F.col("result"))
                        .when(is_chl, scaled * F.lit(CHLOROPHYLL_FROM_G_M2)).otherwise(scaled))
            .drop("_f"))


def lab_rows(raw: RawTables, feeds=LAB_FEED_NAMES) -> DataFrame:
    """Cleaned lab chemistry rows of the chosen feeds, before de-duplication.

    Columns: visit, replicates, catalogue analytename, result (reporting
    unit), unit and feed.  Rows outside the sample-type screen, with an
    unusable result or an unaccepted unit, of pseudo-sites or of unknown
    stations are gone.
    """
    spellings = {raw_name for tag, sp, _ in LAB_FEEDS if tag in feeds for raw_name in sp}
    chem = (raw.chemistry
            .select("stationcode", "sampledate", "matrixname", *REPLICATES, "sampletypecode",
                    "analytename", "unit", "result", "resqualcode")
            .where(F.col("analytename").isin(*sorted(spellings)))
            .transform(lab_values, feeds)
            .where(F.col("sample_ok") & F.col("result").isNotNull() & F.col("unit_ok")))
    is_chl = F.col("analytename") == "Chlorophyll a"
    out_unit = _case([(F.col("feed") == "ion", F.lit("mg/l")),
                      ((F.col("feed") == "algae") & is_chl, F.lit("ug/cm2")),
                      (F.col("feed") == "algae", F.lit("g/m2"))])
    return (chem.withColumn("unit", out_unit)
            .transform(resolve_sites, raw.stations)
            .transform(drop_pseudo_sites)
            .transform(with_visit_date)
            .select(*VISIT, *REPLICATES, "analytename", "result", "unit", "feed"))


def spread_distinct(rows: DataFrame) -> DataFrame:
    """The distinct ``rows``, which are dealt to tasks by all of their columns first.

    A plain distinct starts in the tasks that looked up the rows' sites, where it would
    hold all values of a logger station in the memory of one task.
    """
    return rows.repartition(*rows.columns).distinct()


def _deduplicated_mean(rows: DataFrame, extra=()) -> DataFrame:
    """Distinct (visit, replicates, analyte, result), then the mean per (visit, analyte).

    The distinct step is keyed on all of those columns, so one visit's many
    replicates spread over many tasks; the mean is then combined map-side.
    """
    distinct = spread_distinct(rows.select(*VISIT, *REPLICATES, "analytename", "result", *extra))
    return (distinct.groupBy(*VISIT, "analytename", *extra)
            .agg(F.avg("result").alias("result")))


def lab_means(raw: RawTables, feeds=LAB_FEED_NAMES) -> DataFrame:
    """Mean per (visit, analyte) of the chosen lab feeds, for all visits."""
    return _deduplicated_mean(lab_rows(raw, feeds), extra=("unit", "feed"))


def prepare_algae(raw: RawTables, scores: DataFrame | None = None) -> DataFrame:
    """Mean ash-free dry mass (g/m2) and chlorophyll a (ug/cm2) per scored visit."""
    scores = prepare_scores(raw) if scores is None else scores
    return keep_scored_visits(lab_means(raw, ("algae",)), scores).select(*VISIT, "analytename", "result", "unit")


def prepare_ions(raw: RawTables, scores: DataFrame | None = None) -> DataFrame:
    """Mean chloride, sulfate and total dissolved solids (mg/l) per scored visit."""
    scores = prepare_scores(raw) if scores is None else scores
    return keep_scored_visits(lab_means(raw, ("ion",)), scores).select(*VISIT, "analytename", "result", "unit")


def samplewater() -> Column:
    """True for water samples; a NULL matrix is none."""
    return F.coalesce(F.instr(F.col("matrixname"), "samplewater") > 0, F.lit(False))


def field_fallback_rows(raw: RawTables) -> DataFrame:
    """Field-survey meter readings, in the shape of the lab rows (no unit change)."""
    readings = (raw.field_readings
                .select("stationcode", "sampledate", "matrixname", "replicate", "analytename", "result")
                .where(F.col("analytename").isin(*sorted(FALLBACK_FIELD_SPELLINGS)))
                .where(samplewater()))
    return (readings.transform(canonical_analytes, FALLBACK_FIELD_SPELLINGS)
            .withColumn("result", nonnegative_expr(parse_number("result")))
            .where(F.col("result").isNotNull())
            .transform(resolve_sites, raw.stations)
            .transform(drop_pseudo_sites)
            .transform(with_visit_date)
            .select(*VISIT, F.col("replicate").alias("fieldreplicate"), F.lit(1).alias("labreplicate"),
                    "analytename", "result"))


def with_fallback_means(lab: DataFrame, raw: RawTables) -> DataFrame:
    """Per-visit lab means plus fallback means of the visits without any lab field-chemistry mean."""
    fallback = (_deduplicated_mean(field_fallback_rows(raw))
                .select(*VISIT, "analytename", "result", F.lit(None).cast("string").alias("unit"),
                        F.lit("fallback").alias("feed")))
    return without_spare_fallback(lab.select(*VISIT, "analytename", "result", "unit", "feed").unionByName(fallback))


def without_spare_fallback(stacked: DataFrame) -> DataFrame:
    """Drops the fallback rows of visits that have lab field chemistry.

    ``stacked`` holds a few rows per visit with a ``feed`` column.  A window over
    them replaces a join of the fallback readings to a second pass over
    chemistry, and only these aggregated rows are shuffled for it.
    """
    has_lab_field = F.max((F.col("feed") == "field").cast("int")).over(Window.partitionBy(*VISIT))
    return (stacked.withColumn("_lab_field", has_lab_field)
            .where((F.col("feed") != "fallback") | (F.col("_lab_field") == 0))
            .drop("_lab_field"))


def field_means(raw: RawTables) -> DataFrame:
    """Mean conductivity, oxygen and temperature per visit, with their source."""
    means = with_fallback_means(lab_means(raw, ("field",)), raw)
    source = F.when(F.col("feed") == "fallback", F.lit("fallback")).otherwise(F.lit("primary"))
    return means.select(*VISIT, "analytename", "result", source.alias("source"))


def prepare_field_chemistry(raw: RawTables, scores: DataFrame | None = None) -> DataFrame:
    """Mean conductivity, dissolved oxygen and temperature per scored visit."""
    scores = prepare_scores(raw) if scores is None else scores
    return keep_scored_visits(field_means(raw), scores).select(*VISIT, "analytename", "result", "source")


# ---------------------------------------------------------------------------
# nutrients and habitat


def nutrient_values(nutrients: DataFrame) -> DataFrame:
    """Wide nitrogen/phosphorus columns unpivoted to long rows; ``keep`` is true for accepted methods."""
    pairs = F.array(
        F.struct(F.lit("Nitrogen,Total").alias("analytename"),
                 F.col("total_n_mgl").alias("result"),
                 F.coalesce(F.col("total_n_mgl_method").isin("reported", "calculated"), F.lit(False)).alias("keep")),
        F.struct(F.lit("Phosphorus as P").alias("analytename"),
                 F.col("total_p_mgl").alias("result"),
                 F.coalesce(F.col("total_p_mgl_method") == "calculated", F.lit(False)).alias("keep")),
    )
    return nutrients.select(*VISIT, *REPLICATES, F.inline(pairs))


def nutrient_rows(raw: RawTables) -> DataFrame:
    """Nitrogen and phosphorus values of accepted methods, by visit."""
    return (nutrient_values(raw.nutrients).where("keep")
            .transform(with_visit_date)
            .select(*VISIT, "analytename", "result"))


def nutrient_means(raw: RawTables) -> DataFrame:
    """Mean nitrogen and phosphorus per visit; any NULL replicate makes the mean NULL."""
    return (nutrient_rows(raw)
            .groupBy(*VISIT, "analytename")
            .agg(mean_if_complete("result").alias("result")))


def prepare_nutrients(raw: RawTables, scores: DataFrame | None = None) -> DataFrame:
    """Total nitrogen and phosphorus (mg/l) per scored visit; any NULL makes the mean NULL."""
    scores = prepare_scores(raw) if scores is None else scores
    return keep_scored_visits(nutrient_means(raw), scores).withColumn("unit", F.lit("mg/l"))


def habitat_rows(raw: RawTables) -> DataFrame:
    """Distinct reported values of the five habitat metrics per scored visit."""
    hab = (raw.habitat_metrics
           .select("stationcode", "sampledate", "variable", "result")
           .where(F.col("variable").isin(*HABITAT_METRICS)))
    return (hab.transform(resolve_sites, raw.stations)
            .transform(drop_pseudo_sites)
            .transform(with_visit_date)
            .select(*VISIT, F.col("variable").alias("analytename"), parse_number("result").alias("result"))
            .distinct())


def habitat_means(raw: RawTables) -> DataFrame:
    """Mean of the distinct values of each habitat metric per visit; a NULL value makes it NULL."""
    return (habitat_rows(raw)
            .groupBy(*VISIT, "analytename")
            .agg(mean_if_complete("result").alias("result")))


def prepare_habitat(raw: RawTables, scores: DataFrame | None = None) -> DataFrame:
    """Mean of the distinct values of each habitat metric per scored visit."""
    scores = prepare_scores(raw) if scores is None else scores
    return keep_scored_visits(habitat_means(raw), scores)


# ---------------------------------------------------------------------------
# observations


def measurements(raw: RawTables, scores: DataFrame) -> DataFrame:
    """One row per scored (visit, analyte) of the five cleaned feeds, plausibility-screened.

    The three lab feeds share one pass over chemistry; the scored-visit
    filter is one semi-join on the union of the per-visit means.
    """
    union = (with_fallback_means(lab_means(raw), raw).select(*MEASUREMENT_COLUMNS)
             .unionByName(nutrient_means(raw).select(*MEASUREMENT_COLUMNS))
             .unionByName(habitat_means(raw).select(*MEASUREMENT_COLUMNS)))
    return keep_scored_visits(union.where(~F.coalesce(implausible(), F.lit(False))), scores)


def implausible() -> Column:
    """True for results outside the plausible range of their analyte."""
    expr = None
    for name, low, high in PLAUSIBLE_BOUNDS:
        bad = None
        if high is not None:
            bad = F.col("result") > high
        if low is not None:
            below = F.col("result") < low
            bad = below if bad is None else (bad | below)
        term = (F.col("analytename") == name) & bad
        expr = term if expr is None else (expr | term)
    return expr


def analyte_unit() -> Column:
    """Reporting unit from the analyte name alone."""
    expr = None
    for name, unit in ANALYTE_UNITS.items():
        cond = F.col("analytename") == name
        expr = F.when(cond, F.lit(unit)) if expr is None else expr.when(cond, F.lit(unit))
    return expr


def complete_grid(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each event once per catalogue analyte: the output is that grid, so this one join has no key."""
    return events.crossJoin(catalogue.select("analytename").where(F.col("analytename").isNotNull()).distinct())


def prepare_observations(raw: RawTables, scores: DataFrame | None = None) -> DataFrame:
    """Every scored event times every catalogue analyte, with its visit result or NULL."""
    scores = prepare_scores(raw) if scores is None else scores
    events = scores.select(*EVENT, "csci")
    grid = complete_grid(events, raw.analyte_catalogue)
    return (grid.join(measurements(raw, scores), [*VISIT, "analytename"], "left")
            .select(*EVENT, "csci", "analytename", analyte_unit().alias("unit"), "result"))


def feeds_of_sites(raw: RawTables, sites: DataFrame) -> RawTables:
    """The feeds of :func:`prepare_observations` for ``sites`` (masterid) only.

    Measurements are tied to sites by their station, so those of other sites go with
    the stations, before anything is averaged.  The stations are stored: their size
    then tells Spark whether to broadcast them, which spares a shuffle of every feed.
    """
    stations = raw.stations.select("stationid", "masterid").join(sites, "masterid", "left_semi")
    return RawTables.from_frames(raw.spark, {
        "stations": stored(stations, "stations"), "nutrients": raw.nutrients.join(sites, "masterid", "left_semi"),
        **{name: raw.table(name) for name in ("chemistry", "field_readings", "habitat_metrics", "analyte_catalogue")}})


def cleaned_row_counts(raw: RawTables) -> DataFrame:
    """Per (visit, analyte): the cleaned rows of the five feeds just before their mean."""
    keys = [*VISIT, "analytename", "feed"]
    readings = spread_distinct(
        lab_rows(raw).select(*keys, *REPLICATES, "result")
        .unionByName(field_fallback_rows(raw).withColumn("feed", F.lit("fallback")).select(*keys, *REPLICATES, "result")))
    counts = without_spare_fallback(readings.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))).drop("feed")
    for rows in (nutrient_rows(raw), habitat_rows(raw)):
        counts = counts.unionByName(rows.groupBy(*VISIT, "analytename").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy(*VISIT, "analytename").agg(F.sum("n").alias("n"))


def audit_duplicates(raw: RawTables, scores: DataFrame | None = None) -> DataFrame:
    """(event, analyte) keys with more than one cleaned row before averaging."""
    scores = prepare_scores(raw) if scores is None else scores
    per_visit = cleaned_row_counts(raw).where(F.col("n") > 1)
    return (scores.select(*EVENT)
            .join(per_visit, list(VISIT), "inner")
            .select(*EVENT, "analytename", "n"))


# ---------------------------------------------------------------------------
# taxa and sites


def site_locations(stations: DataFrame) -> DataFrame:
    """One location per site: its main station (code equal to the site id) first."""
    order = F.struct((F.col("stationid") != F.col("masterid")).alias("alias"), F.col("stationid"))
    loc = F.struct("latitude", "longitude", "county")
    return (stations.where(F.col("masterid").isNotNull())
            .groupBy("masterid")
            .agg(F.min_by(loc, order).alias("_loc"))
            .select("masterid", "_loc.latitude", "_loc.longitude", "_loc.county"))


def prepare_taxa(raw: RawTables, scores: DataFrame | None = None) -> DataFrame:
    """Distinct (site, otu, capture probability) for scored sites, with the site's location."""
    scores = prepare_scores(raw) if scores is None else scores
    # Stations are few beside taxa, so they are checked first; one shuffle by site serves all that follows.
    stations = raw.stations.transform(drop_pseudo_sites).transform(keep_scored_visits, scores, ("masterid",))
    taxa = (raw.taxa_expectations.select("stationcode", "otu", "captureprob")
            .where(F.col("otu").isNotNull() & (F.col("otu") != "Unambiguous_NotAtRefCal"))
            .transform(resolve_sites, stations)
            .select("masterid", "otu", F.coalesce(F.col("captureprob"), F.lit(0.0)).alias("captureprob"))
            .repartition("masterid").distinct())
    return taxa.join(site_locations(raw.stations), "masterid", "left")


def prepare_sites(raw: RawTables, taxa: DataFrame | None = None) -> DataFrame:
    """Sites with taxa, with hydrologic unit, reach id and name of each matching station."""
    taxa = prepare_taxa(raw) if taxa is None else taxa
    locs = taxa.select("masterid", "latitude", "longitude", "county").distinct()
    st = (raw.stations.where(F.col("masterid").isNotNull())
          .select(F.col("masterid").alias("_m"), F.col("latitude").alias("_lat"),
                  F.col("longitude").alias("_lon"), F.col("county").alias("_county"),
                  "huc", "comid", "stationname"))
    cond = ((locs.masterid == st._m) & locs.latitude.eqNullSafe(st._lat)
            & locs.longitude.eqNullSafe(st._lon) & locs.county.eqNullSafe(st._county))
    return (locs.join(st, cond, "left")
            .select("masterid", "latitude", "longitude", "county", "huc", "comid", "stationname"))


def clean_classes(channel_classes: DataFrame) -> DataFrame:
    """Channel classes of known sites, as (masterid, class)."""
    return (channel_classes.where(F.col("masterid").isNotNull())
            .select("masterid", F.col("channel_engineering_class").alias("class")))
