"""Every reported measurement is accounted for, once, with the first reason that keeps it out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stressorlens import jobs
from stressorlens.plans import prepare, reconcile
from stressorlens.sources.raw import RawTables

from .conftest import data_dir, raw_tables, ts

VISIT_DAY, SECOND_DAY, UNSCORED_DAY = ts("2020-06-01"), ts("2020-06-02"), ts("2020-07-01")


def lab(**changes):
    row = dict(stationcode="A", sampledate=VISIT_DAY, matrixname="samplewater", fieldreplicate=1, labreplicate=1,
               sampletypecode="Grab", analytename="Chloride", unit="mg/L", result="5", resqualcode="=")
    return row | changes


def reading(**changes):
    return dict(stationcode="A", sampledate=VISIT_DAY, matrixname="samplewater", replicate=1, analytename="Temperature",
                result="20") | changes


def small_tables(spark) -> RawTables:
    score = dict(stationcode="A", sampleid="1", fieldreplicate=1, collectionmethodcode="M", csci=0.8)
    nutrient = dict(masterid="S", sampledate=VISIT_DAY, total_n_mgl=1.0, total_n_mgl_method="reported", total_p_mgl=5.0,
                    total_p_mgl_method="calculated")
    metric = dict(stationcode="A", sampledate=VISIT_DAY, variable="XCMG")
    return raw_tables(
        spark,
        stations=[dict(stationid="A", masterid="S"), dict(stationid="B"), dict(stationid="FBLANK", masterid="FBLANK")],
        bio_scores=[score | dict(sampledate=VISIT_DAY), score | dict(sampledate=SECOND_DAY)],
        chemistry=[lab(), lab(result=" 5.0 "), lab(result="5", labreplicate=2), lab(unit="ug/L"), lab(unit="ug/L", result="x"),
                   lab(sampletypecode="FieldDup"), lab(matrixname=None, stationcode="B"), lab(stationcode="B"), lab(stationcode="Z"),
                   lab(stationcode="FBLANK"), lab(sampledate=UNSCORED_DAY), lab(analytename="Zinc", matrixname=None),
                   lab(analytename="Temperature", result="50"), lab(analytename="Temperature", result="39"),
                   lab(analytename="Temperature", result="39", resqualcode=None)],
        field_readings=[reading(), reading(), reading(analytename="pH"), reading(sampledate=SECOND_DAY),
                        reading(sampledate=SECOND_DAY), reading(sampledate=SECOND_DAY, result=None)],
        nutrients=[nutrient, nutrient, nutrient | dict(total_n_mgl_method=None, total_p_mgl_method="reported")],
        habitat_metrics=[metric | dict(result=r) for r in ("3", " 3 ", "", None)] + [metric | dict(variable="W", result="1")])


def test_each_value_gets_its_first_reason(spark, monkeypatch):
    monkeypatch.setattr(jobs, "_raw", lambda session, folder: small_tables(session))
    found = {tuple(r)[:3]: r.n for r in jobs.reconcile_measurements(spark, "").collect()}
    assert found == {
        ("chemistry", "Chloride", "used"): 2, ("chemistry", "Chloride", "repeat"): 1,
        ("chemistry", "Chloride", "wrong unit"): 1, ("chemistry", "Chloride", "no result"): 1,
        ("chemistry", "Chloride", "excluded sample"): 2, ("chemistry", "Chloride", "unknown site"): 3,
        ("chemistry", "Chloride", "no scored visit"): 1, ("chemistry", "Zinc", "unused analyte"): 1,
        ("chemistry", "Temperature", "implausible"): 2, ("chemistry", "Temperature", "no result"): 1,
        ("field_readings", "Temperature", "superseded"): 2, ("field_readings", "pH", "unused analyte"): 1,
        ("field_readings", "Temperature", "used"): 1, ("field_readings", "Temperature", "repeat"): 1,
        ("field_readings", "Temperature", "no result"): 1,
        ("nutrients", "Nitrogen,Total", "used"): 2, ("nutrients", "Nitrogen,Total", "excluded sample"): 1,
        ("nutrients", "Phosphorus as P", "implausible"): 2, ("nutrients", "Phosphorus as P", "excluded sample"): 1,
        ("habitat_metrics", "XCMG", "used"): 2, ("habitat_metrics", "XCMG", "repeat"): 2,
        ("habitat_metrics", "W", "unused analyte"): 1,
    }


def test_only_values_that_their_row_and_site_admit_meet_their_visits(spark):
    raw = small_tables(spark)
    values = reconcile.visit_values(reconcile.reported_values(raw), prepare.prepare_scores(raw))
    assert {r.reason for r in values.collect()} == {None, "no scored visit", "no result", "wrong unit"}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_counts_add_up_to_the_feeds_and_agree_with_the_cleaned_rows(spark, tables):
    folder = data_dir(tables)
    raw = RawTables(spark, folder)
    counts = jobs.reconcile_measurements(spark, folder).collect()
    for feed, per_row in (("chemistry", 1), ("field_readings", 1), ("habitat_metrics", 1), ("nutrients", 2)):
        assert sum(r.n for r in counts if r.feed == feed) == per_row * raw.table(feed).count()
    cleaned = (prepare.keep_scored_visits(prepare.cleaned_row_counts(raw), prepare.prepare_scores(raw))
               .groupBy("analytename").agg(F.sum("n").alias("n")))
    entering: dict[str, int] = {}
    for r in counts:
        if r.reason in (reconcile.USED, "implausible"):
            entering[r.analytename] = entering.get(r.analytename, 0) + r.n
    assert entering == {r.analytename: r.n for r in cleaned.collect()}
