"""Quantile lines of evidence, the logistic model, roll-up, vote and priorities."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stressorlens.functions.columns import mercator_x, mercator_y
from stressorlens.operators import evidence as ev
from stressorlens.operators.logistic import (
    eta_standard_error,
    fit_logistic,
    fit_models,
    logit_threshold,
    predicted_probability,
)
from stressorlens.plans.reports import layer_changes


def test_interpolated_quantiles_ignore_nulls(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 4.0, 8.0, 16.0, None)], "x double")
    probs = F.array(*[F.lit(p) for p in (0.1, 0.25, 0.5, 0.75, 0.9)])
    row = df.agg(F.count("x").alias("n"), F.percentile("x", probs).alias("q")).first()
    assert row["n"] == 5
    assert row["q"] == pytest.approx([1.4, 2.0, 4.0, 8.0, 12.8])


def label_rows(spark, rows, high_neg, low_neg, low_pos, high_pos):
    df = spark.createDataFrame(rows, "direction string, test_result double, n long, "
                                     "p10 double, p25 double, p50 double, p75 double, p90 double")
    return [r["l"] for r in df.select(ev.quantile_label(5, high_neg, low_neg, low_pos, high_pos).alias("l")).collect()]


POOL = (1.4, 2.0, 4.0, 8.0, 12.8)


def test_cooccurrence_labels(spark):
    rows = [("Negative", x, 5, *POOL) for x in (9.0, 8.0, 4.0, 3.0, None)] + [("Negative", None, 4, *POOL)]
    assert label_rows(spark, rows, "p75", "p50", "p25", "p50") == [
        "Supporting", "Indeterminate", "Indeterminate", "Weakening", "No Test Data", "No Evidence"]


def test_reference_labels_positive_direction(spark):
    rows = [("Positive", x, 5, *POOL) for x in (1.0, 2.0, 3.0)]
    assert label_rows(spark, rows, "p90", "p75", "p10", "p25") == ["Supporting", "Indeterminate", "Weakening"]


def two_point_data():
    x = np.array([0.0, 0.0, 1.0, 1.0])
    y = np.array([1.0, 0.0, 1.0, 0.0])
    w = np.array([2.0, 8.0, 8.0, 2.0])
    return x, y, w


def test_logistic_fit_closed_form():
    res = fit_logistic(*two_point_data())
    assert res["b0"] == pytest.approx(-math.log(4), abs=1e-9)
    assert res["b1"] == pytest.approx(math.log(16), abs=1e-9)
    assert math.sqrt(res["v11"]) == pytest.approx(math.sqrt(1.25), abs=1e-7)
    assert res["p_value"] == pytest.approx(0.0131427, abs=1e-6)
    assert res["converged"]


def test_prediction_error_and_thresholds(spark):
    res = fit_logistic(*two_point_data())
    rows = [(res["b0"], res["b1"], res["v00"], res["v01"], res["v11"], x) for x in (0.0, 0.5, 1.0)]
    df = spark.createDataFrame(rows, "b0 double, b1 double, v00 double, v01 double, v11 double, x double")
    x = F.col("x")
    p = predicted_probability(x)
    out = df.select(p.alias("p"), (p * (1 - p) * eta_standard_error(x)).alias("se"),
                    logit_threshold(0.6).alias("t60"), logit_threshold(0.4).alias("t40")).collect()
    assert [r["p"] for r in out] == pytest.approx([0.2, 0.5, 0.8], abs=1e-9)
    assert [r["se"] for r in out] == pytest.approx([0.126491, 0.139754, 0.126491], abs=1e-6)
    assert out[0]["t60"] == pytest.approx(0.646241, abs=1e-6)
    assert out[0]["t40"] == pytest.approx(0.353759, abs=1e-6)


def test_separated_and_one_class_groups_give_no_evidence_p_values():
    x = np.arange(1.0, 11.0)
    sep = fit_logistic(x, (x > 5).astype(float), np.ones(10))
    assert sep["p_value"] > 0.1
    one = fit_logistic(x, np.ones(10), np.ones(10))
    assert one["p_value"] > 0.1
    for res in (sep, one):
        assert all(v is None or math.isfinite(v) for v in res.values() if not isinstance(v, bool))


def test_widely_spread_separated_levels_are_no_evidence():
    x = np.array([0.001, 0.037, 0.045, 0.053, 0.06, 0.148, 1.348, 1.353, 3.933, 8.689, 19.693, 97.787, 19597.217])
    for y in (x > 0.01, x < 0.01):
        assert fit_logistic(x, y.astype(float), np.ones(13))["p_value"] > 0.1


def test_every_fit_ends_at_the_optimum():
    """Random groups, some with levels that no measurement has; at the optimum the likelihood's slopes are 0."""
    rng = np.random.default_rng(4)
    for i in range(4000):
        x = np.exp(rng.normal(0, (0.3, 1, 4, 12)[i % 4], rng.integers(10, 50)))
        x[0] = (x[0], np.nan, np.inf, 1e160, 0.0)[i % 5]
        y = (rng.random(len(x)) < rng.random()).astype(float)
        w = rng.integers(1, 4, len(x)).astype(float)
        fit = fit_logistic(x, y, w)
        if fit["converged"]:
            x, y, w = (v[np.isfinite(x)] for v in (x, y, w))
            rest = w * (y - 1 / (1 + np.exp(-np.clip(fit["b0"] + fit["b1"] * x, -700, 700))))
            assert abs(rest.sum()) < 1e-5 and abs((rest * x).sum()) < 1e-5 * x.max()
        else:
            assert fit["p_value"] > 0.1


def test_constant_predictor_leaves_slope_null():
    res = fit_logistic(np.full(10, 3.0), np.array([1.0] * 3 + [0.0] * 7), np.ones(10))
    assert res["b1"] is None and res["v11"] is None and res["p_value"] is None
    assert 1 / (1 + math.exp(-res["b0"])) == pytest.approx(0.3)


def test_grouped_fit_runs_per_group(spark):
    pts = [("T1", "Chloride", 0.0, 1, 2.0), ("T1", "Chloride", 0.0, 0, 8.0),
           ("T1", "Chloride", 1.0, 1, 8.0), ("T1", "Chloride", 1.0, 0, 2.0),
           ("T2", "Chloride", 5.0, 1, 3.0), ("T2", "Chloride", 5.0, 0, 7.0)]
    df = spark.createDataFrame(pts, "test_site string, analytename string, x double, y int, w double")
    got = {r["test_site"]: r for r in fit_models(df).collect()}
    assert got["T1"]["b1"] == pytest.approx(math.log(16), abs=1e-9)
    assert got["T2"]["b1"] is None


def rollup(spark, labels):
    df = spark.createDataFrame([(lab,) for lab in labels], "score string")
    return df.agg(*ev.rollup_aggregates()).select(ev.module_line_label().alias("s")).first()["s"]


def test_module_label_order(spark):
    assert rollup(spark, ["Supporting", "Weakening", "Weakening", "Weakening"]) == "Supporting"
    assert rollup(spark, ["No Test Data", "No Evidence"]) == "No Evidence"
    assert rollup(spark, ["Passing CSCI", "Passing CSCI"]) == "Passing CSCI"


def vote(spark, labels):
    df = spark.createDataFrame([(lab,) for lab in labels], "score string")
    return df.agg(*ev.vote_aggregates()).select(ev.verdict(2).alias("v")).first()["v"]


@pytest.mark.parametrize("labels,expected", [
    (["Supporting", "Weakening", "Weakening"], "Unlikely Cause"),
    (["Supporting", "Weakening", "No Evidence"], "Indeterminate Cause"),
    (["Supporting", "Supporting", "Weakening"], "Likely Cause"),
    (["Indeterminate", "No Evidence"], "Indeterminate Cause"),
    (["No Evidence", "No Test Data"], "Cannot be Evaluated"),
    (["Passing CSCI", "Passing CSCI", "Passing CSCI"], "Passing CSCI"),
    (["Passing CSCI"], "ERROR"),
])
def test_vote(spark, labels, expected):
    assert vote(spark, labels) == expected


def test_passing_is_strict_and_null_never_passes(spark):
    df = spark.createDataFrame([(0.79, 0.79), (0.80, 0.79), (None, 0.79), (0.9, None)],
                               "csci double, check_value double")
    assert [r["p"] for r in df.select(ev.passing().alias("p")).collect()] == [False, True, False, False]


def test_mercator_projection(spark):
    df = spark.createDataFrame([(34.0, -118.0)], "lat double, lon double")
    row = df.select(mercator_x("lon").alias("x"), mercator_y("lat").alias("y")).first()
    assert row["x"] == pytest.approx(-13135699.914, abs=1e-3)
    assert row["y"] == pytest.approx(4028802.026, abs=1e-3)


def test_layer_changes(spark):
    current = spark.createDataFrame([(1, "A", "A_s", 34.0, -118.0), (2, "B", "B_s", 35.0, -117.0)],
                                    "objectid long, masterid string, csci_sampleid string, "
                                    "latitude double, longitude double")
    incoming = spark.createDataFrame([("B", "B_t", 35.0, -117.0), ("C", "C_t", None, None)],
                                     "masterid string, csci_sampleid string, latitude double, longitude double")
    keep = {r["masterid"]: (r["action"], r["objectid"], r["csci_sampleid"], r["x"] is None)
            for r in layer_changes(incoming, current, False).collect()}
    assert keep == {"B": ("update", 2, "B_t", False), "C": ("add", None, "C_t", True)}
    drop = {r["masterid"]: r["action"] for r in layer_changes(incoming, current, True).collect()}
    assert drop == {"A": "delete", "B": "update", "C": "add"}
