"""Studies over whole assessments: screening, sampling plans, firmness and change of verdicts."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stressorlens import jobs
from stressorlens.plans.assess import Assessment
from stressorlens.session import run_folder
from stressorlens.sources.raw import RawTables

from .conftest import data_dir

DAY = dt.date(2020, 6, 1)
VERDICTS = "test_site string, sampledate date, fieldreplicate int, collectionmethodcode string, module string, verdict string"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_variant_equals_an_assessment_of_its_own(spark):
    a = jobs._assessment(spark, data_dir("sf0.001"))
    changed = {"max_bc": 0.05, "threshold_mode": "scape"}
    own = Assessment(a.base, a.targets, replace(a.config, **changed), checkpoint=True)
    assert rows_of(a.variant(max_bc=0.05).variant(threshold_mode="scape").weigh_evidence) == rows_of(own.weigh_evidence)
    with pytest.raises(ValueError):
        a.variant(max_bc=0.2)


def test_updated_verdicts_equal_the_new_ones_and_a_rerun_changes_nothing(spark):
    raw = RawTables(spark, data_dir("sf0.001"))
    earlier = RawTables(spark, data_dir("sf0.001"))
    earlier._frames["bio_scores"] = raw.bio_scores.where(F.year("sampledate") < 2015)
    root = run_folder(spark, "verdicts")
    first = jobs.update_verdicts(earlier, root)
    assert first.where("old_verdict is not null").isEmpty()
    changes = jobs.update_verdicts(raw, root)
    kept = {tuple(r)[:5]: r.new_verdict for r in first.collect()}
    kept |= {tuple(r)[:5]: r.new_verdict for r in changes.collect()}
    verdicts = {tuple(r)[:5]: r.verdict for r in jobs.weigh_evidence(spark, data_dir("sf0.001")).collect()}
    assert {k: v for k, v in kept.items() if v} == verdicts
    assert jobs.store.stored_verdicts(spark, root).count() == len(verdicts)
    assert jobs.update_verdicts(raw, root).isEmpty()


def test_only_the_neighbours_of_new_data_are_assessed_again(spark, monkeypatch):
    """One new chemistry result: the targets assessed again are its site and those that compare themselves with it."""
    raw = RawTables(spark, data_dir("sf0.01"))
    root = run_folder(spark, "verdicts")
    jobs.update_verdicts(raw, root)
    pairs = jobs.store.last_run(spark, root)["comparators"]
    site = pairs.groupBy("comp_site").count().orderBy("count", "comp_site").first().comp_site
    later = RawTables(spark, data_dir("sf0.01"))
    later._frames["nutrients"] = raw.nutrients.where(F.col("masterid") != site)
    assessed = []
    monkeypatch.setattr(jobs, "Assessment", lambda base, targets, *args, **kwargs: assessed.append(targets) or Assessment(
        base, targets, *args, **kwargs))
    changes = jobs.update_verdicts(later, root)
    near = {r.test_site for r in pairs.where(F.col("comp_site") == site).collect()} | {site}
    again = {r.masterid for r in assessed[1].ids.collect()}
    assert again and again <= near and {r.test_site for r in changes.collect()} <= again
