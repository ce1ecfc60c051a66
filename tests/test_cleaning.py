"""Cleaning rules of the preparation jobs, on small hand-built feeds."""

from __future__ import annotations

import pytest

from stressorlens.plans import prepare as P

from .conftest import catalogue_rows, raw_tables, ts

STATIONS = [
    dict(stationid="S1", masterid="S1", latitude=34.0, longitude=-118.0, county="A", huc=1, comid="11"),
    dict(stationid="S1_2", masterid="S1", latitude=34.1, longitude=-118.1, county="A", huc=1, comid="11"),
    dict(stationid="SMCR8_1", masterid="S1"),
    dict(stationid="S2", masterid="S2", latitude=35.0, longitude=-117.0, county="B", huc=2, comid="22"),
    dict(stationid="UNK1", masterid=None),
    dict(stationid="FBLANK", masterid="FBLANK"),
]
DAYS = ["2010-06-01", "2011-06-01", "2012-06-01", "2013-06-01", "2014-06-01"]


def scores_for(site="S1", days=DAYS):
    return [dict(stationcode=site, sampleid=f"{site}-{d}", sampledate=ts(d), fieldreplicate=1,
                 collectionmethodcode="BMI_RW", csci=0.5) for d in days]


def chem(day, analyte, result, qualifier="=", unit="mg/L", matrix="samplewater", sampletype="Grab",
         fr=1, lr=1, site="S1"):
    return dict(stationcode=site, sampledate=ts(day), matrixname=matrix, fieldreplicate=fr, labreplicate=lr,
                sampletypecode=sampletype, analytename=analyte, unit=unit, result=result, resqualcode=qualifier)


def by_date(df):
    return {(str(r["sampledate"]), r["analytename"]): r["result"] for r in df.collect()}


def test_sample_type_screen_keeps_routine_samples_only(spark):
    rows = [chem(DAYS[0], "Chloride", "1", sampletype="Field_Grab", lr=1),
            chem(DAYS[0], "Chloride", "2", sampletype="GrabDup", lr=2),
            chem(DAYS[0], "Chloride", "4", sampletype="Composite", lr=3),
            chem(DAYS[0], "Chloride", "8", sampletype=None, lr=4)]
    raw = raw_tables(spark, stations=STATIONS, bio_scores=scores_for(), chemistry=rows)
    assert by_date(P.prepare_ions(raw)) == {("2010-06-01", "Chloride"): 1.0}


def test_non_detects_and_negatives_by_feed(spark):
    cases = [("ND", "5"), ("=", "-3"), (None, "5"), ("=", None)]
    ions = [chem(DAYS[i], "Chloride", r, q) for i, (q, r) in enumerate(cases)]
    field = [chem(DAYS[i], "Temperature", r, q, unit="deg C") for i, (q, r) in enumerate(cases)]
    raw = raw_tables(spark, stations=STATIONS, bio_scores=scores_for(), chemistry=ions + field)
    assert by_date(P.prepare_ions(raw)) == {
        ("2010-06-01", "Chloride"): 0.0, ("2011-06-01", "Chloride"): 0.0, ("2012-06-01", "Chloride"): 5.0}
    assert by_date(P.prepare_field_chemistry(raw)) == {
        ("2010-06-01", "Temperature"): 0.0, ("2011-06-01", "Temperature"): 0.0}


def test_algal_area_units(spark):
    rows = [chem(DAYS[0], "Ash Free Dry Mass", " 2 ", unit="mg/cm2", matrix="benthic"),
            chem(DAYS[1], "Chlorophyll a, Total", "50", unit="mg/m2", matrix="benthic"),
            chem(DAYS[2], "Chlorophyll a", "1", unit="mg/m3", matrix="benthic"),
            chem(DAYS[3], "AFDM_Algae, Total", "1", unit="kg/m2", matrix="benthic")]
    raw = raw_tables(spark, stations=STATIONS, bio_scores=scores_for(), chemistry=rows)
    out = {(str(r["sampledate"]), r["analytename"]): (r["result"], r["unit"]) for r in P.prepare_algae(raw).collect()}
    assert out == {("2010-06-01", "AFDM_Algae"): (20.0, "g/m2"), ("2011-06-01", "Chlorophyll a"): (5.0, "ug/cm2")}


def test_plausibility_bounds_keep_edges_and_nulls(spark):
    values = ["9.9", "10", "20000", "20001"]
    rows = [chem(DAYS[i], "SpecificConductivity", v, unit="uS/cm") for i, v in enumerate(values)]
    raw = raw_tables(spark, stations=STATIONS, bio_scores=scores_for(), chemistry=rows,
                     analyte_catalogue=catalogue_rows())
    obs = P.prepare_observations(raw)
    assert obs.count() == 5 * 15
    got = {str(r["sampledate"]): r["result"] for r in obs.where("analytename = 'SpecificConductivity'").collect()}
    assert got == {DAYS[0]: None, DAYS[1]: 10.0, DAYS[2]: 20000.0, DAYS[3]: None, DAYS[4]: None}
    units = {r["analytename"]: r["unit"] for r in obs.select("analytename", "unit").distinct().collect()}
    assert units["SpecificConductivity"] == "uS/cm" and units["Temperature"] == "deg C"


def test_replicates_are_deduplicated_then_averaged(spark):
    rows = [chem(DAYS[0], "Sulfate", "2", fr=1), chem(DAYS[0], "Sulfate", "2", fr=1),
            chem(DAYS[0], "Sulfate, Dissolved", "2.0", fr=1), chem(DAYS[0], "Sulfate", "8", fr=2)]
    raw = raw_tables(spark, stations=STATIONS, bio_scores=scores_for(), chemistry=rows)
    assert by_date(P.prepare_ions(raw)) == {("2010-06-01", "Sulfate"): 5.0}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lab_values_of_one_station_are_dealt_out_before_repeats_are_removed(spark):
    raw = raw_tables(spark, stations=[dict(stationid="S1", masterid="S1")], chemistry=[chem(DAYS[0], "Chloride", "1")])
    feeds_first_aggregate = _plan(P.lab_means(raw)).rpartition("HashAggregate")[2].splitlines()[1]
    assert "Exchange hashpartitioning(masterid" in feeds_first_aggregate
    # Only rows that are dealt out on purpose have this mark.
    assert "REPARTITION_BY_COL" in _plan(P.cleaned_row_counts(raw))


def test_nutrient_mean_is_null_when_a_replicate_is_null(spark):
    rows = [dict(masterid="S1", sampledate=ts(DAYS[0]), fieldreplicate=1, total_n_mgl=2.0,
                 total_n_mgl_method="reported", total_p_mgl=0.5, total_p_mgl_method="reported"),
            dict(masterid="S1", sampledate=ts(DAYS[0]), fieldreplicate=2, total_n_mgl=None,
                 total_n_mgl_method="calculated", total_p_mgl=0.7, total_p_mgl_method="calculated"),
            dict(masterid="S1", sampledate=ts(DAYS[1]), fieldreplicate=1, total_n_mgl=-1.0,
                 total_n_mgl_method="calculated")]
    raw = raw_tables(spark, stations=STATIONS, bio_scores=scores_for(), nutrients=rows)
    assert by_date(P.prepare_nutrients(raw)) == {
        ("2010-06-01", "Nitrogen,Total"): None, ("2010-06-01", "Phosphorus as P"): 0.7,
        ("2011-06-01", "Nitrogen,Total"): -1.0}


def test_fallback_readings_only_on_visits_without_lab_rows(spark):
    lab = [chem(DAYS[0], "Temperature", "15", unit="deg C")]
    readings = [dict(stationcode="S1", sampledate=ts(DAYS[0]), matrixname="samplewater", replicate=1,
                     analytename="Oxygen, Dissolved", result="9"),
                dict(stationcode="S1_2", sampledate=ts(DAYS[1]), matrixname="samplewater", replicate=1,
                     analytename="Oxygen, Dissolved", result="7"),
                dict(stationcode="S1", sampledate=ts(DAYS[1]), matrixname="samplewater", replicate=2,
                     analytename="Oxygen, Dissolved", result="8"),
                dict(stationcode="S1", sampledate=ts(DAYS[2]), matrixname="air", replicate=1,
                     analytename="Temperature", result="30")]
    raw = raw_tables(spark, stations=STATIONS, bio_scores=scores_for(), chemistry=lab, field_readings=readings)
    out = {(str(r["sampledate"]), r["analytename"]): (r["result"], r["source"])
           for r in P.prepare_field_chemistry(raw).collect()}
    assert out == {("2010-06-01", "Temperature"): (15.0, "primary"),
                   ("2011-06-01", "Dissolved Oxygen"): (7.5, "fallback")}


def test_habitat_mean_of_distinct_values(spark):
    rows = [dict(stationcode="S1", sampledate=ts(DAYS[0]), variable="XCMG", result="10"),
            dict(stationcode="S1_2", sampledate=ts(DAYS[0]), variable="XCMG", result="10"),
            dict(stationcode="S1", sampledate=ts(DAYS[0]), variable="XCMG", result="20"),
            dict(stationcode="S1", sampledate=ts(DAYS[1]), variable="H_AqHab", result="n/a"),
            dict(stationcode="S1", sampledate=ts(DAYS[1]), variable="H_AqHab", result="1"),
            dict(stationcode="FBLANK", sampledate=ts(DAYS[1]), variable="XCMG", result="1")]
    raw = raw_tables(spark, stations=STATIONS, bio_scores=scores_for(), habitat_metrics=rows)
    assert by_date(P.prepare_habitat(raw)) == {("2010-06-01", "XCMG"): 15.0, ("2011-06-01", "H_AqHab"): None}


def test_event_scored_twice_keeps_highest_non_rescored_row(spark):
    ev = dict(sampledate=ts(DAYS[0]), fieldreplicate=1, collectionmethodcode="BMI_RW")
    lone = dict(sampledate=ts(DAYS[1]), fieldreplicate=None, collectionmethodcode="BMI_RW")
    rows = [dict(stationcode="SMCR8_1", sampleid="a", csci=0.9, **ev),
            dict(stationcode="S1", sampleid="b", csci=0.6, **ev),
            dict(stationcode="S1_2", sampleid="c", csci=0.7, **ev),
            dict(stationcode="S1_2", sampleid="c", csci=0.7, **ev),
            dict(stationcode="SMCR8_1", sampleid="d", csci=0.4, **lone),
            dict(stationcode="UNK1", sampleid="e", csci=0.3, **lone),
            dict(stationcode="NOPE", sampleid="f", csci=0.3, **lone)]
    raw = raw_tables(spark, stations=STATIONS, bio_scores=rows)
    got = {(str(r["sampledate"]), r["fieldreplicate"]): (r["csci"], r["stationcode"])
           for r in P.prepare_scores(raw).collect()}
    assert got == {("2010-06-01", 1): (0.7, "S1_2"), ("2011-06-01", None): (0.4, "SMCR8_1")}


def test_event_with_only_rescored_or_null_scores_vanishes(spark):
    ev = dict(sampledate=ts(DAYS[0]), fieldreplicate=1, collectionmethodcode="BMI_RW")
    rows = [dict(stationcode="SMCR8_1", sampleid="a", csci=0.9, **ev),
            dict(stationcode="S1", sampleid="b", csci=None, **ev)]
    raw = raw_tables(spark, stations=STATIONS, bio_scores=rows)
    assert P.prepare_scores(raw).count() == 0


@pytest.mark.parametrize("name,fraction,expected", [
    ("Chloride, Dissolved", "Total", "dissolved"),
    ("Chlorophyll a", "Particulate", "particulate"),
    ("Temperature", None, "error"),
    ("Temperature", "None", "not recorded"),
    ("Sulfate", "Not Recorded", "not recorded"),
])
def test_fraction_classes(spark, name, fraction, expected):
    from stressorlens.operators.cleaning import fraction_class
    df = spark.createDataFrame([(name, fraction)], "analytename string, fractionname string")
    assert df.select(fraction_class().alias("c")).first()["c"] == expected
