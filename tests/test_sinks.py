"""Stored outputs: per-site reports, report merge, restart, row numbering and the score stream."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stressorlens import jobs
from stressorlens.functions.columns import digits_to_long
from stressorlens.plans.reports import number_rows
from stressorlens.sources import store
from stressorlens.sources.raw import RawTables

from .conftest import data_dir


def new_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


MODULES = "test_site string, module string, analytename string"


def write_monitoring(spark, root, rows, sites, schema=MODULES):
    """Stores a run over ``sites`` with one report; returns the report's folder."""
    ids = spark.createDataFrame([(s,) for s in sites], "masterid string")
    store.write_reports({"monitoring": spark.createDataFrame(rows, schema)}, ids, root)
    latest = store.finished_sites(spark, root).where(F.col("masterid") == sites[0]).first()
    return f"{root}/{latest.folder}/report=monitoring"


def monitoring(spark, root):
    return rows_of(store.read_report(spark, root, "monitoring", MODULES), ["test_site", "module", "analytename"])


def test_rewriting_a_site_replaces_only_that_site(spark):
    root = new_dir()
    write_monitoring(spark, root, [("007", "x", "a"), ("007", "y", "a"), ("B", "x", "b"), ("C", "x", "c")], ["007", "B", "C"])
    # C is assessed again as well, and has no rows any more.
    write_monitoring(spark, root, [("007", "z", "d")], ["007", "C"])
    assert monitoring(spark, root) == [("007", "z", "d"), ("B", "x", "b")]
    assert {r.masterid for r in store.finished_sites(spark, root).collect()} == {"007", "B", "C"}


def test_reports_of_a_run_that_stopped_do_not_count(spark):
    root = new_dir()
    write_monitoring(spark, root, [("A", "x", "a")], ["A"])
    ids = spark.createDataFrame([("A",), ("B",)], "masterid string")
    new = spark.createDataFrame([("A", "y", "a"), ("B", "y", "b")], MODULES)
    with pytest.raises(Exception, match="stopped for the test"):
        store.write_reports({"monitoring": new, "sr": new.withColumn("x", F.raise_error(F.lit("stopped for the test")))}, ids, root)
    assert monitoring(spark, root) == [("A", "x", "a")]
    assert [r.masterid for r in store.finished_sites(spark, root).collect()] == ["A"]
    store.write_reports({"monitoring": new}, ids, root)
    assert monitoring(spark, root) == [("A", "y", "a"), ("B", "y", "b")]


def test_a_refresh_of_base_tables_replaces_the_earlier_one(spark):
    root = new_dir()
    raw = RawTables(spark, data_dir("sf0.001"))
    first = rows_of(jobs.refresh_base_tables_to(raw, root), ["table_name", "rows"])
    assert rows_of(jobs.refresh_base_tables_to(raw, root), ["table_name", "rows"]) == first
    assert sorted((name, df.count()) for name, df in store.read_base_tables(spark, root).items()) == first
    with pytest.raises(FileNotFoundError):
        store.read_base_tables(spark, new_dir())


def test_merge_skips_foreign_and_unreadable_files_and_fills_missing_columns(spark):
    root = new_dir()
    write_monitoring(spark, root, [("007", "Chloride", "Conductivity", 3, 1, 1, "Low", "n1", "Low", "n2")], ["007"],
                     "test_site string, analytename string, module string, n_comp_samples bigint, "
                     "n_test_samples bigint, n_test_samples_module bigint, comp_analyte_priority string, "
                     "comp_analyte_priority_note string, test_priority string, test_priority_note string")
    site_dir = write_monitoring(spark, root, [("B", "Conductivity", "Sulfate")], ["B"]) + "/test_site=B"
    # Deliberately broken and foreign files, made up for this test.
    with open(os.path.join(site_dir, "part-broken.parquet"), "wb") as fh:
        fh.write(b"not a parquet file")
    with open(os.path.join(site_dir, "notes.txt"), "w") as fh:
        fh.write("foreign file")
    merged = jobs.merge_report_tree(spark, root)
    got = {r["test_site"]: r for r in merged.collect()}
    assert set(got) == {"007", "B"}
    assert got["007"]["n_comp_samples"] == 3 and got["B"]["n_comp_samples"] is None
    assert got["B"]["source_file"].endswith(".parquet") and "broken" not in got["B"]["source_file"]


def test_resume_assesses_pending_sites_and_a_rerun_is_a_no_op(spark):
    tables = data_dir("sf0.001")
    root = new_dir() + "/reports"
    first = {r["masterid"] for r in jobs.resume(spark, tables, root).collect()}
    listed = {r["masterid"] for r in jobs.clean_targets(spark, tables).collect()}
    assert first == listed
    counts = rows_of(store.report_row_counts(spark, root), ["test_site", "report", "rows"])
    assert jobs.resume(spark, tables, root).count() == 0
    assert rows_of(store.report_row_counts(spark, root), ["test_site", "report", "rows"]) == counts
    single = new_dir() + "/reports"
    jobs.write_reports(jobs._assessment(spark, tables), single)
    assert rows_of(store.report_row_counts(spark, single), ["test_site", "report", "rows"]) == counts


def test_row_numbers_are_gap_free_and_ordered(spark):
    data = [("b", 2), ("a", None), ("a", 1), (None, 5), ("c", 0), ("a", 1)] * 7
    df = spark.createDataFrame(data, "s string, k int").repartition(5)
    out = number_rows(df, ["s", "k"]).collect()
    ids = sorted(r["objectid"] for r in out)
    assert ids == list(range(1, len(data) + 1))
    ordered = [(r["s"], r["k"]) for r in sorted(out, key=lambda r: r["objectid"])]

    def key(t):
        return tuple((v is None, v) for v in t)

    assert ordered == sorted(ordered, key=key)


def test_merge_ignores_foreign_folders_and_parquet_files(spark):
    root = new_dir()
    folder = write_monitoring(spark, root, [("A", "Conductivity", "Sulfate")], ["A"])
    # Foreign data, made up for this test.
    foreign = pa.table({"other": [1, 2]})
    os.makedirs(f"{folder}/notes")
    pq.write_table(foreign, f"{folder}/notes/x.parquet")
    pq.write_table(foreign, f"{folder}/test_site=A/x.parquet")
    assert rows_of(jobs.merge_report_tree(spark, root), ["test_site", "analytename"]) == [("A", "Sulfate")]


def test_score_stream_reads_a_file_a_folder_and_an_empty_table(spark):
    rows = pq.read_table(os.path.join(data_dir("sf0.001"), "bio_scores.parquet"))
    stations = pq.read_table(os.path.join(data_dir("sf0.001"), "stations.parquet"))
    counts = []
    for parts in (None, 3, 0):
        tables = new_dir()
        pq.write_table(stations, f"{tables}/stations.parquet")
        if parts is None:
            pq.write_table(rows, f"{tables}/bio_scores.parquet")
        else:
            os.makedirs(f"{tables}/bio_scores.parquet")
            for i in range(max(1, parts)):
                part = rows.slice(i * len(rows) // parts, (i + 1) * len(rows) // parts - i * len(rows) // parts) if parts else rows[:0]
                pq.write_table(part, f"{tables}/bio_scores.parquet/part-{i}.parquet")
        counts.append(jobs.stream_event_scores(spark, tables).count())
    assert counts[0] == counts[1] > 0 and counts[2] == 0


def test_run_from_stored_tables_equals_run_from_feeds(spark):
    tables = data_dir("sf0.001")
    raw = RawTables(spark, tables)
    folder = new_dir()
    jobs.refresh_base_tables_to(raw, f"{folder}/base")
    raw.target_sites.coalesce(1).write.option("header", True).option("nullValue", "NA").csv(f"{folder}/targets")
    got = jobs.assess_from_files(spark, f"{folder}/base", f"{folder}/targets", raw.analyte_catalogue, raw.reach_expectations)
    want = jobs.weigh_evidence(spark, tables)
    assert rows_of(got, want.columns) == rows_of(want, want.columns)


def test_reach_ids_of_nineteen_digits_are_kept(spark):
    ids = spark.createDataFrame([("1234567890123456789",), ("99999999999999999999",), ("12a",)], "comid string")
    assert [r[0] for r in ids.select(digits_to_long("comid")).collect()] == [1234567890123456789, None, None]


def test_csv_files_keep_outer_spaces(spark):
    path = new_dir() + "/ids"
    rows = [(" A ",), ("B\t",), ("007",), ("",)]
    store.write_csv(spark.createDataFrame(rows, "masterid string"), path)
    assert {r.masterid for r in store.read_targets_csv(spark, path).collect()} == {" A ", "B\t", "007", ""}


def test_all_report_kinds_merge_to_their_datasets(spark):
    a = jobs._assessment(spark, data_dir("sf0.001"))
    root = new_dir()
    jobs.write_reports(a, root)
    site = store.finished_sites(spark, root).join(a.score_response, F.col("masterid") == F.col("test_site")).first()
    # Made up for this test: a table of another kind and a broken file among the reports.
    spark.createDataFrame([("x", 1)], "note string, n int").write.mode("append").parquet(
        f"{root}/{site.folder}/report=sco/test_site={site.masterid}")
    with open(f"{root}/{site.folder}/report=sr/test_site={site.masterid}/part.parquet", "wb") as fh:
        fh.write(b"not a parquet file")
    own = {"sco": a.score_cooccurrence, "rcc": a.score_reference, "sr": a.score_response, "loe_summary": a.rollup_modules,
           "module_summary": a.module_summary, "monitoring": a.monitoring_needs}
    for _ in range(2):
        counts = {r.report: (r.rows, r.sites) for r in store.merge_all_reports(spark, root, f"{root}/merged").collect()}
        assert set(counts) == set(store.REPORT_NAMES)
        assert counts["comparators"][0] == a.comparators.count()
        for report, df in own.items():
            merged = store.last_run(spark, f"{root}/merged", [report])[report]
            assert set(merged.columns) - {"source_file"} == set(df.columns), report
            assert merged.select(df.columns).exceptAll(df).isEmpty() and counts[report][0] == df.count(), report
    assert {r.rows for r in store.merge_all_reports(spark, new_dir(), new_dir() + "/merged").collect()} == {0}
