"""Report, drill-down and map tables derived from an assessment.

These replace the charts, workbook sheets and map-layer edits of an
interactive workflow with plain tables that any tool can render: timelines
per site and year, comparator distributions behind each label, fitted
response curves, a stable numbering of report rows, and the map features
with the add/update/delete diff against the published layer.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import LOE_RCC, LOE_SCO, LOE_SR, MODULE_LABELS, MODULES
from ..functions.columns import event_sample_id, mercator_x, mercator_y
from ..operators import evidence as ev
from ..operators.cleaning import join_null_safe
from ..operators.logistic import eta_standard_error
from ..operators.pools import POOL_KEY, box, quantile
from ..session import materialize
from .assess import TEST_EVENT, Assessment

# The 0.9 quantile of the standard normal distribution (two-sided 80% band).
Z_80 = 1.2815515655446004
CURVE_POINTS = 80


def passing_label(c: str) -> Column:
    """Display form of a label: 'Passing CSCI' is shown as 'CSCI > 0.79'."""
    return F.when(F.col(c) == ev.PASSING, F.lit("CSCI > 0.79")).otherwise(F.col(c))


def best_rows(df: DataFrame, keys, first: str, descending: bool, ties) -> DataFrame:
    """Per group of ``keys``, the row with the largest (or smallest) ``first``, ties broken by ``ties``.

    The best value of ``first`` comes from a mergeable aggregate, combined
    map-side, and only the rows sharing it reach the window that breaks the
    remaining ties.  A group holding a large share of the rows is never
    sorted in one task.  Rows whose ``first`` is NULL are never chosen.
    """
    best = (df.groupBy(*keys)
            .agg((F.max if descending else F.min)(first).alias("_best")))
    candidates = df.join(best, list(keys), "inner").where(F.col(first) == F.col("_best"))
    order = Window.partitionBy(*keys).orderBy(*ties)
    return (candidates.withColumn("_rn", F.row_number().over(order))
            .where(F.col("_rn") == 1)
            .drop("_rn", "_best"))


def latest_module_summary(module_summary: DataFrame) -> DataFrame:
    """Most recent assessed event per site with its verdicts (the map-layer content)."""
    latest = best_rows(module_summary, ["test_site"], "sampledate", True,
                       [F.col("csci").desc_nulls_last(), F.col("fieldreplicate").asc_nulls_last(),
                        F.col("collectionmethodcode").asc_nulls_last(), F.col("comid").asc_nulls_last(),
                        F.col("latitude").asc_nulls_last(), F.col("longitude").asc_nulls_last()])
    return latest.select(
        F.col("test_site").alias("masterid"),
        event_sample_id("test_site", "sampledate", "collectionmethodcode", "fieldreplicate").alias("csci_sampleid"),
        "sampledate", "csci", *[m.lower() for m in MODULES], "latitude", "longitude")


def score_timeline(module_summary: DataFrame) -> DataFrame:
    """Each assessed event's score against its reach expectation, four-way, by year."""
    csci, q10, q90 = F.col("csci"), F.col("qt10"), F.col("qt90")
    expectation = (F.when(csci.isNull() | q10.isNull() | q90.isNull(), F.lit("Indeterminate"))
                   .when(csci > q90, F.lit("Over Scoring"))
                   .when(csci >= q10, F.lit("Expected"))
                   .otherwise(F.lit("Under Scoring")))
    return module_summary.select(*TEST_EVENT, F.year("sampledate").alias("year"), "csci", "qt10", "qt90",
                                 expectation.alias("expectation"))


def _event_ties() -> list[Column]:
    """Ties between events of equal score: the earliest date, then the smallest replicate and method."""
    return [F.col("sampledate").asc(), F.col("fieldreplicate").asc_nulls_last(),
            F.col("collectionmethodcode").asc_nulls_last()]


def yearly_module_timeline(module_summary: DataFrame) -> DataFrame:
    """Per site and year: module verdicts of the best-scoring assessed event."""
    events = (module_summary.where(F.col("csci").isNotNull())
              .select(*TEST_EVENT, "csci", *[m.lower() for m in MODULES])
              .dropDuplicates(list(TEST_EVENT))
              .withColumn("year", F.year("sampledate")))
    best = best_rows(events, ["test_site", "year"], "csci", True, _event_ties())
    modules = F.array(*[F.struct(F.lit(m).alias("module"), F.lit(MODULE_LABELS[m]).alias("module_label"),
                                 F.col(m.lower()).alias("verdict")) for m in MODULES])
    return (best.select("test_site", "year", "sampledate", "csci", F.inline(modules))
            .withColumn("verdict_label", passing_label("verdict")))


def yearly_evidence_timeline(rollup: DataFrame, scores: DataFrame) -> DataFrame:
    """Per site, year, module and line: the label at the best-scoring event having that line."""
    csci = scores.select(F.col("masterid").alias("test_site"), "sampledate", "fieldreplicate",
                         "collectionmethodcode", "csci")
    rows = (join_null_safe(rollup, csci, TEST_EVENT, "left")
            .where(F.col("csci").isNotNull())
            .withColumn("year", F.year("sampledate")))
    best = best_rows(rows, ["test_site", "year", "module", "loe"], "csci", True, _event_ties())
    return best.select("test_site", "year", "module", "loe", "sampledate", "csci", "score",
                       passing_label("score").alias("score_label"))


def evidence_index(a: Assessment) -> DataFrame:
    """Which (site, sample, module, line) drill-downs have scored rows."""
    return (a.scored_lines
            .select("test_site",
                    event_sample_id("test_site", "sampledate", "collectionmethodcode", "fieldreplicate")
                    .alias("sampleid"), "module", "loe")
            .distinct())


def _line_pool(a: Assessment, loe: str) -> tuple[DataFrame, DataFrame, str]:
    if loe == LOE_SCO:
        return a.pair_better_scoring, a.score_cooccurrence, "sco_score"
    if loe == LOE_RCC:
        return a.pair_reference, a.score_reference, "rcc_score"
    if loe == LOE_SR:
        return a.pair_evidence.where(F.col("comp_site").isNotNull()), a.score_response, "sr_score"
    raise ValueError(f"unknown line of evidence {loe!r}")


def drilldown_points(a: Assessment, site: str, sampleid: str, module: str, loe: str) -> DataFrame:
    """Comparator points behind one sample's label for one module and line."""
    sid = event_sample_id("test_site", "sampledate", "collectionmethodcode", "fieldreplicate")
    try:
        pool, scored, label_col = _line_pool(a, loe)
    except ValueError:
        return a.pair_better_scoring.sparkSession.createDataFrame(
            [], "analytename string, test_result double, comp_site string, comp_csci_sampleid string, "
                "comp_csci double, comp_result double, label string")
    pick = (F.col("test_site") == F.lit(site)) & (sid == F.lit(sampleid)) & (F.col("module") == F.lit(module))
    labels = scored.where(pick).select(*TEST_EVENT, "analytename", F.col(label_col).alias("label"))
    return (join_null_safe(pool.where(pick), labels, [*TEST_EVENT, "analytename"], "left")
            .select("analytename", "test_result", "comp_site", "comp_csci_sampleid", "comp_csci",
                    "comp_result", "label"))


def box_statistics(a: Assessment) -> DataFrame:
    """Comparator distribution per (event, analyte) for the two quantile lines.

    The reference pool is the same for all events of a target, so it is
    summarised once per (target, analyte).
    """
    events = [*TEST_EVENT, "analytename"]
    quartiles = {name: quantile("values", p) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))}

    def boxes(rows: DataFrame, scored: DataFrame, label: str, loe: str) -> DataFrame:
        labels = scored.select(*events, F.col(label).alias("label"))
        return (join_null_safe(rows, labels, events, "left").withColumns(quartiles)
                .select(*events, F.lit(loe).alias("loe"), F.size("values").cast("long").alias("n"), *quartiles, *box("values"),
                        "test_result", "label"))

    reference = a.target_observations.join(a.reference_values, [*POOL_KEY])
    return (boxes(a.better_values, a.score_cooccurrence, "sco_score", LOE_SCO)
            .unionByName(boxes(reference, a.score_reference, "rcc_score", LOE_RCC)))


def response_thresholds(a: Assessment) -> DataFrame:
    return a.fit_response_models.select("test_site", "analytename", "n",
                                        F.col("p_value").alias("model_p_value"), "threshold_60", "threshold_40")


def response_curves(a: Assessment, points: int = CURVE_POINTS, z: float = Z_80) -> DataFrame:
    """Fitted curve and band on the logit scale over each model's comparator range."""
    models = (a.fit_response_models.where(F.col("b1").isNotNull())
              .join(a.pool_stats.select("test_site", "analytename", "x_min", "x_max"),
                    ["test_site", "analytename"], "inner"))
    step = (F.col("x_max") - F.col("x_min")) / F.lit(points - 1)
    grid = models.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("x_min") + F.col("i") * step
    grid = grid.withColumn("x", x)
    eta = F.col("b0") + F.col("b1") * F.col("x")
    s = eta_standard_error(F.col("x"))

    def expit(e: Column) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-e))

    return grid.select("test_site", "analytename", F.col("i").cast("int").alias("i"), "x",
                       expit(eta).alias("fit"), expit(eta - F.lit(z) * s).alias("lower"),
                       expit(eta + F.lit(z) * s).alias("upper"))


def number_rows(df: DataFrame, order_cols, id_col: str = "objectid") -> DataFrame:
    """Adds a gap-free 1-based ``id_col`` in the order of ``order_cols`` (ascending, NULLs last).

    The rows are range-partitioned and sorted on the order columns, then
    checkpointed, which fixes every partition's contents.  Each partition's
    row count (one small row per partition, never per data row) gives its
    offset, and a row's id is its partition's offset plus its position in
    the partition.  No step sends all rows, or all sites, through one task.
    """
    spark = df.sparkSession
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    ordered = materialize(df.repartitionByRange(*order)
                          .sortWithinPartitions(*order)
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_pos", F.monotonically_increasing_id()))
    counts = sorted((r["_pid"], r["_n"]) for r in
                    ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets.append((pid, total))
        total += n
    offset_table = spark.createDataFrame(offsets, "_pid int, _offset long")
    position = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ordered.join(F.broadcast(offset_table), "_pid", "inner")
            .withColumn(id_col, (F.col("_offset") + position + F.lit(1)).cast("long"))
            .drop("_pid", "_pos", "_offset"))


def number_report_rows(module_summary: DataFrame) -> DataFrame:
    """Stable 1-based ids of the module-summary rows, ordered by site, event and reach."""
    keys = [*TEST_EVENT, "comid"]
    return number_rows(module_summary.select(*keys), keys).select("objectid", *keys)


def map_features(latest: DataFrame) -> DataFrame:
    """Web Mercator points with formatted dates and all attributes as JSON text."""
    located = latest.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    stamp = F.date_format(F.col("sampledate").cast("timestamp"), "yyyy-MM-dd HH:mm:ss")
    attrs = F.struct(*[(stamp if c == "sampledate" else F.col(c)).alias(c) for c in latest.columns])
    return located.select("masterid", mercator_x("longitude").alias("x"), mercator_y("latitude").alias("y"),
                          stamp.alias("sampledate"),
                          F.to_json(attrs, {"ignoreNullFields": "false"}).alias("attributes"))


def layer_changes(incoming: DataFrame, current: DataFrame, delete_missing: bool = False) -> DataFrame:
    """Diff of the latest summaries against the published layer: add, update or delete."""
    inc = incoming.select("masterid", "csci_sampleid", "latitude", "longitude").withColumn("_in", F.lit(True))
    cur = current.select(F.col("masterid"), F.col("objectid"), F.col("csci_sampleid").alias("_cur_sid"),
                         F.col("latitude").alias("_cur_lat"), F.col("longitude").alias("_cur_lon")) \
        .withColumn("_cur", F.lit(True))
    both = inc.join(cur, "masterid", "full_outer")
    is_in, is_cur = F.coalesce(F.col("_in"), F.lit(False)), F.coalesce(F.col("_cur"), F.lit(False))
    action = (F.when(is_in & is_cur, F.lit("update"))
              .when(is_in, F.lit("add"))
              .otherwise(F.lit("delete")))
    rows = both.withColumn("action", action)
    if not delete_missing:
        rows = rows.where(F.col("action") != "delete")
    lat = F.when(is_in, F.col("latitude")).otherwise(F.col("_cur_lat"))
    lon = F.when(is_in, F.col("longitude")).otherwise(F.col("_cur_lon"))
    return rows.select("masterid", "action",
                       F.when(F.col("action") == "add", F.lit(None)).otherwise(F.col("objectid"))
                       .cast("long").alias("objectid"),
                       F.when(is_in, F.col("csci_sampleid")).otherwise(F.col("_cur_sid")).alias("csci_sampleid"),
                       mercator_x(lon).alias("x"), mercator_y(lat).alias("y"))


def comparator_detail(a: Assessment) -> DataFrame:
    """Each comparator pair with every observation of the comparator site."""
    obs = a.observations.select(F.col("masterid").alias("comp_site"), "sampledate", "fieldreplicate",
                                     "collectionmethodcode", "csci", "analytename", "result")
    return (a.comparators.select("test_site", "comp_site", "bc_dist", "comparator_quality")
            .join(obs, "comp_site", "left")
            .select("test_site", "comp_site", "bc_dist", "comparator_quality", "sampledate", "fieldreplicate",
                    "collectionmethodcode", "csci", "analytename", "result"))


def comparator_catalogue(a: Assessment) -> DataFrame:
    """Sites able to be anyone's comparator: profiled, located, with a county."""
    sites = (a.locations.join(a.profiles.select("masterid").distinct(), "masterid", "left_semi")
             .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("county").isNotNull())
             .select("masterid", "latitude", "longitude", "county"))
    if sites.limit(2).count() < 2:
        return sites.limit(0)
    return sites




def next_layer_snapshot(latest: DataFrame, current: DataFrame, changes: DataFrame) -> DataFrame:
    """The published layer after applying ``changes``.

    Updated features keep their object id with the new attributes; added
    features get ids after the largest existing one; features not in the
    changes stay as published; deleted ones are left out.
    """
    attrs = ["masterid", "csci_sampleid", "sampledate", "csci", *[m.lower() for m in MODULES],
             "latitude", "longitude"]
    max_id = current.agg(F.max("objectid").alias("m")).first()["m"] or 0
    incoming = latest.select(*attrs).withColumn("sampledate", F.col("sampledate").cast("timestamp"))
    acted = changes.select("masterid", "action", F.col("objectid").alias("_oid"))
    updated = (incoming.join(acted.where(F.col("action") == "update"), "masterid", "inner")
               .select(F.col("_oid").alias("objectid"), *attrs))
    added = number_rows(incoming.join(acted.where(F.col("action") == "add"), "masterid", "left_semi"),
                        ["masterid"], "_n")
    added = added.select((F.lit(max_id) + F.col("_n")).cast("long").alias("objectid"), *attrs)
    untouched = (current.join(acted, "masterid", "left_anti")
                 .select("objectid", *attrs))
    return (untouched.unionByName(updated).unionByName(added)
            .withColumn("edited_at", F.current_timestamp()))
