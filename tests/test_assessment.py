"""A whole assessment of three invented targets whose verdicts can be worked out by hand.

T scores poorly and has far more chloride than its comparators; P is in good
condition; U was never scored.  Nobody measured temperature.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

from stressorlens import jobs
from stressorlens.plans.assess import Assessment, BaseTables, targets_from_list

from .conftest import data_dir

DAY = dt.date(2020, 6, 1)
EVENT = "masterid string, sampledate date, fieldreplicate int, collectionmethodcode string, csci double"
# Site: score and chloride.
SITES = {"T": (0.5, 100.0), "P": (0.95, 2.0), "C1": (0.9, 1.0), "C2": (0.9, 2.0), "C3": (0.9, 3.0), "C4": (0.9, 4.0),
         "C5": (0.9, 5.0), "C6": (0.97, 6.0)}


@pytest.fixture(scope="module")
def assessment(spark) -> Assessment:
    place = (34.0, -118.0, "Ventura")
    base = BaseTables(
        scores=spark.createDataFrame([(s, DAY, 1, "M", csci, s) for s, (csci, _) in SITES.items()], f"{EVENT}, stationcode string"),
        observations=spark.createDataFrame(
            [(s, DAY, 1, "M", csci, name, unit, value) for s, (csci, chloride) in SITES.items()
             for name, unit, value in (("Chloride", "mg/L", chloride), ("Temperature", "deg C", None))],
            f"{EVENT}, analytename string, unit string, result double"),
        taxa=spark.createDataFrame([(s, otu, 0.9, *place) for s in SITES for otu in ("Baetis", "Simulium")],
                                   "masterid string, otu string, captureprob double, latitude double, longitude double, county string"),
        sites=spark.createDataFrame([(s, *place, 1, "7" if s == "T" else "8", s) for s in SITES],
                                    "masterid string, latitude double, longitude double, county string, huc int, comid string, "
                                    "stationname string"),
        classes=spark.createDataFrame([(s, "NAT") for s in SITES], "masterid string, class string"),
        catalogue=spark.createDataFrame([("Chloride", "Conductivity", "Negative"), ("Temperature", "Temperature", "Negative")],
                                        "analytename string, module string, direction string"),
        expectations=spark.createDataFrame([(7, 0.6, 0.8, 0.9), (8, 0.6, 0.0, 0.9)], "comid long, qt10 double, qt50 double, qt90 double"))
    listed = spark.createDataFrame([("T", "NAT"), ("P", "NAT"), ("U", "NAT")], "masterid string, channel_engineering_class string")
    return Assessment(base, targets_from_list(listed), checkpoint=True)


def test_module_summary(assessment):
    got = {r.test_site: tuple(r)[1:] for r in assessment.module_summary.collect()}
    assert got == {
        "T": (DAY, 1, "M", "7", 34.0, -118.0, 0.5, 0.6, 0.8, 0.9, "Below Expectation", "< 0.79",
              "Likely Cause", None, None, "Cannot be Evaluated"),
        "P": (DAY, 1, "M", "8", 34.0, -118.0, 0.95, 0.6, None, 0.9, "Within or Above Expectation", "≥ 0.79",
              "Passing CSCI", None, None, "Passing CSCI")}


def test_lines_of_evidence_behind_the_verdict(assessment):
    labels = {(r.loe, r.module): r.score for r in assessment.rollup_modules.where("test_site = 'T'").collect()}
    assert labels == {("Spatial Co-Occurrence", "Conductivity"): "Supporting", ("Reference Condition", "Conductivity"): "Supporting",
                      ("Stressor Response", "Conductivity"): "No Evidence", ("Spatial Co-Occurrence", "Temperature"): "No Evidence",
                      ("Reference Condition", "Temperature"): "No Evidence", ("Stressor Response", "Temperature"): "No Evidence"}
    row = assessment.score_cooccurrence.where("test_site = 'T' and analytename = 'Chloride'").first()
    assert (row.n, row.p25, row.p50, row.p75) == (7, 2.0, 3.0, 4.5)


def test_monitoring_needs_and_target_summary(assessment):
    needs = {r.analytename: (r.n_comp_samples, r.n_test_samples, r.comp_analyte_priority, r.test_priority)
             for r in assessment.monitoring_needs.where("test_site = 'T'").collect()}
    assert needs == {"Chloride": (7, 1, "Moderate", "Moderate"), "Temperature": (0, 0, "Very High", "Very High")}
    assert {tuple(r) for r in assessment.target_summary.collect()} == {
        ("T", 1, 7, 2, True), ("P", 1, 7, 2, True), ("U", 0, 0, 0, False)}


def test_reports_have_their_published_columns(spark, assessment):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.write_reports(assessment, root)
    run = jobs.store.finished_sites(spark, root).first().folder

    def columns(report):
        return spark.read.parquet(f"{root}/{run}/report={report}").columns

    assert columns("comparators") == ["test_lat", "test_long", "comparator_site", "bray_curtis_dissimilarity", "comparator_quality",
                                      "comparator_lat", "comparator_long", "comparator_county", "test_site"]
    for report, own in (("sco", assessment.score_cooccurrence), ("rcc", assessment.score_reference),
                        ("sr", assessment.score_response), ("loe_summary", assessment.rollup_modules),
                        ("monitoring", assessment.monitoring_needs), ("module_summary", assessment.module_summary)):
        assert sorted(columns(report)) == sorted(own.columns)


def test_constant_comparator_values_give_their_share_of_poor_events(spark, assessment):
    """Ten comparator events with one chloride value; 3, 5 or 7 of them are in poor condition."""
    a = Assessment(assessment.base, assessment.targets)
    a.target_observations = spark.createDataFrame(
        [(f"S{poor}", DAY, 1, "M", "Chloride", "Conductivity", "Negative", 9.0, "mg/L", 0.5) for poor in (3, 5, 7)],
        "test_site string, sampledate date, fieldreplicate int, collectionmethodcode string, analytename string, module string, "
        "direction string, test_result double, unit string, csci double")
    a.pool = spark.createDataFrame([(f"S{poor}", "Chloride", 4.0, 0.5 if i < poor else 0.9) for poor in (3, 5, 7) for i in range(10)],
                                   "test_site string, analytename string, comp_result double, comp_csci double")
    got = {r.test_site: (round(r.prob_of_poor, 9), round(r.se_of_prob, 6), r.model_p_value, r.sr_score) for r in a.score_response.collect()}
    assert got == {"S3": (0.3, 0.144914, None, "Weakening"), "S5": (0.5, 0.158114, None, "Indeterminate"),
                   "S7": (0.7, 0.144914, None, "Supporting")}


def test_only_targets_and_comparators_have_their_observations_prepared(spark):
    tables = data_dir("sf0.001")
    a = jobs._assessment(spark, tables)

    def rows(df):
        return Counter((*r[:6], None if r["result"] is None else round(r["result"], 9)) for r in df.collect())

    sites = {r[0] for r in a.targets.ids.collect()} | {r["comp_site"] for r in a.comparators.collect()}
    whole = rows(jobs.prepare_observations(spark, tables))
    assert rows(a.observations) == Counter({r: n for r, n in whole.items() if r[0] in sites})
    assert 0 < rows(a.observations).total() < whole.total() and "observations" not in vars(a.base)
