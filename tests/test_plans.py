"""Physical-plan checks: no all-pairs joins, one scan of chemistry, Python only in the model fit."""

from __future__ import annotations

import re

from stressorlens import jobs
from stressorlens.plans import prepare as P
from stressorlens.sources.raw import RawTables

from .conftest import data_dir

ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_STAGES = ("FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def all_pairs(plan: str) -> int:
    """Joins without a key in a plan."""
    return sum(len(re.findall(rf"\b{op}\b", plan)) for op in ALL_PAIRS)


def scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*/{table}\.parquet\]", plan))


def test_observations_plan_scans_chemistry_once(spark):
    plan = plan_of(P.prepare_observations(RawTables(spark, data_dir("sf0.01"))))
    assert all_pairs(plan) == 1  # the grid of events and analytes, which is the output
    assert scans_of(plan, "chemistry") == 1
    assert "PushedFilters: [In(analytename" in plan


def test_assessment_plans_have_no_all_pairs_and_python_only_in_the_fit(spark):
    a = jobs._assessment(spark, data_dir("sf0.01"))
    a.checkpoint = False
    for name in ("comparators", "pair_evidence", "score_cooccurrence", "score_reference", "monitoring_needs"):
        plan = plan_of(getattr(a, name))
        assert all_pairs(plan) == (name == "monitoring_needs"), name
        assert not any(op in plan for op in PYTHON_STAGES), name
    fit = plan_of(a.fit_response_models)
    assert "FlatMapGroupsInPandas" in fit and not any(op in fit for op in ALL_PAIRS)
