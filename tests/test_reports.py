"""Report-level laws: target independence, layer snapshots, timelines and exports."""

from __future__ import annotations

import datetime as dt
import json
import math
from types import SimpleNamespace

from pyspark.sql import functions as F

from stressorlens import jobs
from stressorlens.config import LOE_SCO
from stressorlens.plans.assess import Assessment, Targets
from stressorlens.plans.reports import (
    drilldown_points,
    evidence_index,
    latest_module_summary,
    map_features,
    next_layer_snapshot,
    response_curves,
    score_timeline,
    yearly_evidence_timeline,
    yearly_module_timeline,
)
from stressorlens.session import output_root

from .conftest import data_dir


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_targets_results_do_not_depend_on_the_other_targets(spark):
    tables = data_dir("sf0.01")
    full = jobs._assessment(spark, tables)
    ids = sorted(r["masterid"] for r in full.targets.ids.collect())
    half = set(ids[::2])
    subset = Targets(full.targets.frame.where(F.col("masterid").isin(*half)), True)
    part = Assessment(full.base, subset, full.config, checkpoint=True)
    for name in ("comparators", "score_cooccurrence", "score_reference", "score_response", "module_summary",
                 "monitoring_needs"):
        whole = getattr(full, name).where(F.col("test_site").isin(*half))
        assert rows_of(getattr(part, name)) == rows_of(whole), name


def test_layer_snapshot_keeps_ids_and_numbers_new_features_after_the_largest(spark):
    when = dt.date(2020, 6, 1)
    cols = ("masterid string, csci_sampleid string, sampledate date, csci double, conductivity string, "
            "eutrophication string, habitat string, temperature string, latitude double, longitude double")
    latest = spark.createDataFrame([(m, f"{m}_s", when, 0.5, "Likely Cause", None, None, None, 34.0, -118.0)
                                    for m in ("B", "C", "D")], cols)
    current = spark.createDataFrame(
        [(7, "A", "A_old", dt.datetime(2019, 1, 1), 0.4, None, None, None, None, 33.0, -117.0, None),
         (9, "B", "B_old", dt.datetime(2019, 1, 1), 0.4, None, None, None, None, 33.0, -117.0, None)],
        "objectid long, masterid string, csci_sampleid string, sampledate timestamp, csci double, "
        "conductivity string, eutrophication string, habitat string, temperature string, latitude double, "
        "longitude double, edited_at timestamp")
    changes = spark.createDataFrame([("B", "update", 9), ("C", "add", None), ("D", "add", None)],
                                    "masterid string, action string, objectid long")
    snap = {r["masterid"]: (r["objectid"], r["csci_sampleid"])
            for r in next_layer_snapshot(latest, current, changes).collect()}
    assert snap == {"A": (7, "A_old"), "B": (9, "B_s"), "C": (10, "C_s"), "D": (11, "D_s")}


def test_score_timeline_four_way_scale(spark):
    rows = [("S", dt.date(2010, 5, 1), 1, "M", 0.95, 0.5, 0.9), ("S", dt.date(2011, 5, 1), 1, "M", 0.9, 0.5, 0.9),
            ("S", dt.date(2012, 5, 1), 1, "M", 0.4, 0.5, 0.9), ("S", dt.date(2013, 5, 1), 1, "M", 0.6, None, 0.9)]
    df = spark.createDataFrame(rows, "test_site string, sampledate date, fieldreplicate int, "
                                     "collectionmethodcode string, csci double, qt10 double, qt90 double")
    got = [r["expectation"] for r in score_timeline(df).orderBy("sampledate").collect()]
    assert got == ["Over Scoring", "Expected", "Under Scoring", "Indeterminate"]


def test_export_row_counts_equal_the_datasets(spark):
    tables = data_dir("sf0.001")
    counts = {r["dataset"]: r["rows"] for r in jobs.export_results(spark, tables).collect()}
    assert len(counts) == 12
    assert counts["target_scores"] == jobs.target_event_scores(spark, tables).count()
    assert counts["module_summary"] == jobs.module_summary(spark, tables).count()
    assert counts["pair_evidence"] == jobs.pair_evidence(spark, tables).count()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{output_root(spark)}/export-*")
    assert {r.path.rpartition("/")[2].partition(".")[2] for r in files.select("path").collect()} == {"csv.gz"}


def test_scape_mode_checks_scores_against_the_reach_low_quantile(spark):
    from stressorlens import AssessmentConfig
    tables = data_dir("sf0.01")
    a = jobs._assessment(spark, tables)
    scape = Assessment(a.base, a.targets, AssessmentConfig(threshold_mode="scape"), checkpoint=True)
    checks = scape.check_scores.where(F.col("csci_check") == "yes")
    assert checks.where(~F.col("check_value").eqNullSafe(F.col("qt10"))).count() == 0
    sco = scape.score_cooccurrence.join(
        checks.select(F.col("masterid").alias("test_site"), "sampledate", "fieldreplicate", "collectionmethodcode",
                      "check_value").distinct(),
        ["test_site", "sampledate", "fieldreplicate", "collectionmethodcode"], "left")
    passing = F.coalesce(F.col("csci") > F.col("check_value"), F.lit(False))
    assert sco.where(passing & (F.col("sco_score") != "Passing CSCI")).count() == 0
    assert sco.where(~passing & (F.col("sco_score") == "Passing CSCI")).count() == 0


def test_best_rows_breaks_ties_in_order_and_never_picks_null(spark):
    from stressorlens.plans.reports import best_rows
    rows = [("A", 2020, 0.9, dt.date(2020, 7, 1), 2), ("A", 2020, 0.9, dt.date(2020, 5, 1), 3),
            ("A", 2020, 0.9, dt.date(2020, 5, 1), 1), ("A", 2020, 0.5, dt.date(2020, 4, 1), 1),
            ("A", 2021, None, dt.date(2021, 4, 1), 1), ("A", 2021, 0.2, dt.date(2021, 6, 1), None),
            ("B", 2020, None, dt.date(2020, 4, 1), 1)]
    df = spark.createDataFrame(rows, "site string, year int, csci double, day date, rep int")
    ties = [F.col("day").asc(), F.col("rep").asc_nulls_last()]
    got = {(r["site"], r["year"]): (r["csci"], r["day"], r["rep"])
           for r in best_rows(df, ["site", "year"], "csci", True, ties).collect()}
    assert got == {("A", 2020): (0.9, dt.date(2020, 5, 1), 1), ("A", 2021): (0.2, dt.date(2021, 6, 1), None)}


def test_run_summary_counts_agree_with_the_votes(spark):
    a = jobs._assessment(spark, data_dir("sf0.01"))
    summary = a.run_summary
    assert summary.count() == a.targets.ids.count()
    kinds = ["likely_cause", "unlikely_cause", "indeterminate_cause", "cannot_be_evaluated", "passing_csci", "error"]
    totals = summary.agg(*[F.sum(k).alias(k) for k in kinds], F.sum("n_events").alias("e"),
                         F.sum("n_assessed_events").alias("a")).first()
    assert sum(totals[k] for k in kinds) == a.weigh_evidence.count()
    assert totals["e"] == a.target_events.count()
    assert totals["a"] == a.module_summary.select(*["test_site", "sampledate", "fieldreplicate",
                                                    "collectionmethodcode"]).distinct().count()


SUMMARY = ("test_site string, sampledate date, fieldreplicate int, collectionmethodcode string, comid string, "
           "latitude double, longitude double, csci double, conductivity string, eutrophication string, "
           "habitat string, temperature string")


def summary_rows(spark):
    """Two events of one site in 2020, a later one in 2021, and a site without location or score."""
    def row(site, day, csci, verdict, lat=34.0, lon=-118.0):
        return (site, day, 1, "M", "7", lat, lon, csci, verdict, "Unlikely Cause", "Indeterminate Cause", "Passing CSCI")

    return spark.createDataFrame([row("A", dt.date(2020, 5, 1), 0.3, "Likely Cause"),
                                  row("A", dt.date(2020, 8, 1), 0.6, "Unlikely Cause"),
                                  row("A", dt.date(2021, 6, 1), 0.5, "Likely Cause"),
                                  row("B", dt.date(2019, 6, 1), None, None, None, None)], SUMMARY)


def test_yearly_module_timeline_shows_each_years_best_event(spark):
    got = {(r["test_site"], r["year"], r["module"]): (r["sampledate"], r["csci"], r["verdict"], r["verdict_label"])
           for r in yearly_module_timeline(summary_rows(spark)).collect()}
    assert len(got) == 8
    assert got["A", 2020, "Conductivity"] == (dt.date(2020, 8, 1), 0.6, "Unlikely Cause", "Unlikely Cause")
    assert got["A", 2021, "Conductivity"] == (dt.date(2021, 6, 1), 0.5, "Likely Cause", "Likely Cause")
    assert got["A", 2021, "Temperature"][2:] == ("Passing CSCI", "CSCI > 0.79")


def test_yearly_evidence_timeline_takes_the_best_event_with_that_line(spark):
    rollup = spark.createDataFrame([("A", dt.date(2020, 5, 1), 1, "M", "Habitat", "sco", "Supporting"),
                                    ("A", dt.date(2020, 8, 1), 1, "M", "Habitat", "sco", "Weakening"),
                                    ("A", dt.date(2020, 5, 1), 1, "M", "Habitat", "rcc", "Passing CSCI")],
                                   "test_site string, sampledate date, fieldreplicate int, collectionmethodcode string, "
                                   "module string, loe string, score string")
    scores = summary_rows(spark).withColumnRenamed("test_site", "masterid")
    got = {r["loe"]: (r["sampledate"], r["csci"], r["score"], r["score_label"])
           for r in yearly_evidence_timeline(rollup, scores).collect()}
    assert got == {"sco": (dt.date(2020, 8, 1), 0.6, "Weakening", "Weakening"),
                   "rcc": (dt.date(2020, 5, 1), 0.3, "Passing CSCI", "CSCI > 0.79")}


def test_latest_summary_and_map_features(spark):
    latest = latest_module_summary(summary_rows(spark))
    got = {r["masterid"]: (r["csci_sampleid"], r["csci"], r["conductivity"]) for r in latest.collect()}
    assert got == {"A": ("A_2021-06-01_M_1", 0.5, "Likely Cause"), "B": ("B_2019-06-01_M_1", None, None)}
    feature, = map_features(latest).collect()
    assert feature["masterid"] == "A" and feature["sampledate"] == "2021-06-01 00:00:00"
    assert math.isclose(feature["x"], 6378137 * math.radians(-118))
    assert math.isclose(feature["y"], 6378137 * math.log(math.tan(math.pi / 4 + math.radians(34) / 2)))
    attributes = json.loads(feature["attributes"])
    assert list(attributes) == latest.columns
    assert attributes["sampledate"] == "2021-06-01 00:00:00" and attributes["temperature"] == "Passing CSCI"


def test_response_curve_of_a_known_model(spark):
    models = spark.createDataFrame([("A", "Chloride", -2.0, 0.5, 0.04, 0.0, 0.0), ("A", "Sulfate", 1.0, None, None, None, None)],
                                   "test_site string, analytename string, b0 double, b1 double, v00 double, v01 double, v11 double")
    ranges = spark.createDataFrame([("A", "Chloride", 0.0, 8.0), ("A", "Sulfate", 3.0, 3.0)],
                                   "test_site string, analytename string, x_min double, x_max double")
    curve = response_curves(SimpleNamespace(fit_response_models=models, pool_stats=ranges), points=3, z=1.0)
    got = [tuple(r)[2:] for r in curve.orderBy("i").collect()]

    def expit(e):
        return 1 / (1 + math.exp(-e))

    want = [(i, x, expit(e), expit(e - 0.2), expit(e + 0.2)) for i, x, e in ((0, 0.0, -2.0), (1, 4.0, 0.0), (2, 8.0, 2.0))]
    assert [[round(v, 9) for v in r] for r in got] == [[round(v, 9) for v in r] for r in want]


def test_drilldown_of_one_site_equals_the_whole_run(spark):
    tables = data_dir("sf0.01")
    a = jobs._assessment(spark, tables)
    pick = evidence_index(a).where(F.col("loe") == LOE_SCO).orderBy("test_site", "sampleid", "module").first()
    assert pick is not None
    own = jobs.drilldown_points(spark, tables, pick["test_site"], pick["sampleid"], pick["module"], pick["loe"])
    assert rows_of(own) == rows_of(drilldown_points(a, pick["test_site"], pick["sampleid"], pick["module"], pick["loe"]))
    assert own.count() > 0
