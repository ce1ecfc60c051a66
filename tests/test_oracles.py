"""Spark jobs against independent SQL statements of the same definitions, run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb
import pytest

from stressorlens import jobs
from stressorlens.plans import assess_sql as A
from stressorlens.plans import prepare_sql as Q

from .conftest import data_dir

CASES = {
    "prepare_scores": (jobs.prepare_scores, Q.EVENT_SCORES),
    "stream_event_scores": (jobs.stream_event_scores, Q.EVENT_SCORES),
    "prepare_algae": (jobs.prepare_algae, Q.ALGAE_MEANS),
    "prepare_ions": (jobs.prepare_ions, Q.ION_MEANS),
    "prepare_field_chemistry": (jobs.prepare_field_chemistry, Q.FIELD_CHEMISTRY_MEANS),
    "prepare_nutrients": (jobs.prepare_nutrients, Q.NUTRIENT_MEANS),
    "prepare_habitat": (jobs.prepare_habitat, Q.HABITAT_MEANS),
    "prepare_taxa": (jobs.prepare_taxa, Q.SITE_TAXA),
    "prepare_sites": (jobs.prepare_sites, Q.SITE_TABLE),
    "prepare_observations": (jobs.prepare_observations, Q.EVENT_OBSERVATIONS),
    "audit_duplicates": (jobs.audit_duplicates, Q.REPEATED_MEASUREMENTS),
    "classify_fraction": (jobs.classify_fraction, Q.FRACTION_CLASSES),
    "clean_lookups": (jobs.clean_lookups, Q.SITE_LOOKUPS),
    "refresh_base_tables": (jobs.refresh_base_tables, Q.BASE_TABLE_ROWS),
    "clean_targets": (jobs.clean_targets, A.LISTED_TARGETS),
    "target_event_scores": (jobs.target_event_scores, A.TARGET_EVENT_SCORES),
    "targets_by_region": (jobs.targets_by_region, A.REGION_SITES),
    "check_scores": (jobs.check_scores, A.SCORE_CHECKS),
    "select_comparators": (jobs.select_comparators, A.SIMILAR_SITES),
    "comparator_catalogue": (jobs.comparator_catalogue, A.COMPARATOR_SITES),
    "pair_better_scoring": (jobs.pair_better_scoring, A.BETTER_SCORING_PAIRS),
    "pair_reference": (jobs.pair_reference, A.REFERENCE_PAIRS),
    "comparator_coverage": (jobs.comparator_coverage, A.COMPARATOR_COVERAGE),
    "score_cooccurrence": (jobs.score_cooccurrence, A.COOCCURRENCE_SCORES),
    "score_reference": (jobs.score_reference, A.REFERENCE_SCORES),
    "evidence_index": (jobs.evidence_index, A.EVIDENCE_INDEX),
    "monitoring_needs": (jobs.monitoring_needs, A.MONITORING_NEEDS),
    "pair_evidence": (jobs.pair_evidence, A.PAIRED_EVIDENCE),
    "comparator_detail": (jobs.comparator_detail, A.COMPARATOR_OBSERVATIONS),
    "box_statistics": (jobs.box_statistics, A.BOX_STATISTICS),
}


def normalise(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        return value.date().isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    got = Counter(tuple(normalise(v) for v in row) for row in df.collect())
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = Counter(tuple(normalise(v) for v in row) for row in cur.fetchall())
    assert cols == df.columns
    missing, extra = want - got, got - want
    assert not missing and not extra, (f"{name}: {sum(missing.values())} rows only in SQL, "
                                       f"{sum(extra.values())} only in Spark; e.g. "
                                       f"{list(missing)[:2]} / {list(extra)[:2]}")
