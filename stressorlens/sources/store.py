"""Stored tables: base-table snapshots, per-site reports, exports.

* A run writes its tables to a new folder and is then listed in the log of its root,
  in one small file.  Readers take listed runs only, so they see all tables of a run
  or none, also while it is written or after it stopped half-way.  Earlier runs
  stay on storage; nothing is overwritten or removed.
* Per-site reports are Parquet folders partitioned by report and site.  The reports
  of a site are those of the latest run that assessed it, so rerunning some sites
  replaces exactly theirs.
* Exports are headed CSV folders, one per dataset.
* Report trees are read back with partition discovery, schema merging and
  corrupt-file skipping, tagging each row with the file it came from.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_TABLE_NAMES = ("scores", "observations", "taxa", "sites", "classes")

_EVENT = "test_site string, sampledate date, fieldreplicate int, collectionmethodcode string"
_ANALYTE = f"{_EVENT}, module string, direction string, test_result double, unit string"
# The columns of each report; every row has a value in the last one.
REPORT_SCHEMAS = {
    "comparators": "test_site string, test_lat double, test_long double, comparator_lat double, comparator_long double, "
                   "comparator_county string, bray_curtis_dissimilarity double, comparator_quality string, comparator_site string",
    "sco": f"{_ANALYTE}, csci double, p25 double, p50 double, p75 double, n bigint, sco_score string, analytename string",
    "rcc": f"{_ANALYTE}, p10 double, p25 double, p75 double, p90 double, n bigint, rcc_score string, analytename string",
    "sr": f"{_ANALYTE}, csci double, n bigint, prob_of_poor double, se_of_prob double, model_p_value double, "
          "threshold_60 double, threshold_40 double, sr_score string, analytename string",
    "loe_summary": f"{_EVENT}, supporting bigint, weakening bigint, indeterminate bigint, no_evidence bigint, "
                   "no_test_data bigint, passing bigint, score string, loe string, module string",
    "module_summary": f"test_site string, fieldreplicate int, collectionmethodcode string, comid string, latitude double, longitude double, csci double, qt10 double, qt50 double, "
                      "qt90 double, csci_category string, conductivity string, eutrophication string, habitat string, "
                      "temperature string, csci_category_scape string, sampledate date",
    "monitoring": "test_site string, module string, n_comp_samples bigint, n_test_samples bigint, "
                  "n_test_samples_module bigint, comp_analyte_priority string, comp_analyte_priority_note string, "
                  "test_priority_note string, test_priority string, analytename string",
}
REPORT_NAMES = tuple(REPORT_SCHEMAS)


def write_table(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def _read_or_none(spark: SparkSession, schema: str, path: str, **options) -> DataFrame | None:
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def new_run() -> str:
    """The name of a new run's folder."""
    return f"run={uuid.uuid4().hex}"


def _listed_runs(spark: SparkSession, root: str) -> DataFrame | None:
    return _read_or_none(spark, "number long, folder string", f"{root.rstrip('/')}/runs")


def list_run(spark: SparkSession, root: str, folder: str) -> None:
    """Makes a run count, as the latest one under ``root``; call it after all writes."""
    runs = _listed_runs(spark, root)
    number = 1 if runs is None else (runs.agg(F.max("number")).first()[0] or 0) + 1
    (spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1)
     .write.mode("append").parquet(f"{root.rstrip('/')}/runs"))


def store_run(tables: dict[str, DataFrame], root: str) -> None:
    """Stores tables that belong together under ``root``; readers see all of them at once."""
    folder = new_run()
    for name, df in tables.items():
        write_table(df, f"{root.rstrip('/')}/{folder}/{name}")
    list_run(next(iter(tables.values())).sparkSession, root, folder)


def last_run(spark: SparkSession, root: str, names=("verdicts", "comparators", "states")) -> dict[str, DataFrame] | None:
    """The tables that the latest finished run stored under ``root``; None before the first."""
    runs = _listed_runs(spark, root)
    latest = None if runs is None else runs.orderBy(F.desc("number"), F.desc("folder")).first()
    if latest is None:
        return None
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{latest.folder}/{name}") for name in names}


def stored_verdicts(spark: SparkSession, root: str) -> DataFrame | None:
    """The verdicts of the latest finished run under ``root``, or None before the first."""
    run = last_run(spark, root, ("verdicts",))
    return run and run["verdicts"]


def read_base_tables(spark: SparkSession, root: str, names=BASE_TABLE_NAMES) -> dict[str, DataFrame]:
    """The base tables of the latest finished refresh under ``root``."""
    tables = last_run(spark, root, names)
    if tables is None:
        raise FileNotFoundError(f"no finished refresh of base tables under {root}")
    return tables


def stored_row_counts(spark: SparkSession, root: str, names) -> DataFrame:
    """(table_name, rows) of stored tables, counted from the written files."""
    parts = [spark.read.parquet(f"{root.rstrip('/')}/{n}").select(F.lit(n).alias("table_name"))
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def report_columns(df: DataFrame) -> DataFrame:
    """Report naming: lower case, '.' replaced with '_'."""
    return df.toDF(*[c.lower().replace(".", "_") for c in df.columns])


def write_reports(reports: dict[str, DataFrame], sites: DataFrame, root: str) -> None:
    """Stores the reports of a run over ``sites`` (masterid), each partitioned by site.

    They replace all earlier reports of these sites at once, also where a site has no
    row any more.  Rows are clustered by site and sorted by site and date within each file.
    """
    spark, root, folder = sites.sparkSession, root.rstrip("/"), new_run()

    def write(name: str, df: DataFrame) -> None:
        df = report_columns(df)
        order = [c for c in ("test_site", "sampledate") if c in df.columns]
        (df.repartition("test_site").sortWithinPartitions(*order)
         .write.partitionBy("test_site").parquet(f"{root}/{folder}/report={name}"))

    # Most of a report's time goes to creating its files, so the writes share the cluster.
    with ThreadPoolExecutor(len(reports)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(write), name, df) for name, df in reports.items()]:
            done.result()
    sites.select("masterid", F.lit(folder).alias("folder")).write.mode("append").parquet(f"{root}/sites")
    list_run(spark, root, folder)


def finished_sites(spark: SparkSession, root: str) -> DataFrame:
    """(masterid, folder): sites that a finished run assessed, each with the latest such run."""
    runs = _listed_runs(spark, root)
    sites = _read_or_none(spark, "masterid string, folder string", f"{root.rstrip('/')}/sites")
    if runs is None or sites is None:
        return spark.createDataFrame([], "masterid string, folder string")
    return (sites.join(runs, "folder").groupBy("masterid").agg(F.max(F.struct("number", "folder")).alias("latest"))
            .select("masterid", "latest.folder"))


def read_report(spark: SparkSession, root: str, report: str, schema: str | None = None, **options) -> DataFrame:
    """The current rows of one report kind; ``schema`` names its columns, ``test_site`` included.

    Site ids are read as text, so ids that look like numbers keep their exact spelling.
    """
    schema, root = schema or REPORT_SCHEMAS[report], root.rstrip("/")
    rows = _read_or_none(spark, f"{schema}, run string", f"{root}/run=*/report={report}/test_site=*",
                         basePath=root, pathGlobFilter="*.parquet", **options)
    if rows is None:
        return spark.createDataFrame([], f"{schema}, source_file string")
    current = finished_sites(spark, root).select(F.col("masterid").alias("test_site"), F.substring_index("folder", "=", -1).alias("run"))
    return (rows.withColumn("source_file", F.col("_metadata.file_name")).drop("report")
            .join(current, ["test_site", "run"], "left_semi").drop("run"))


def report_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """(test_site, report, rows) of a report tree, from partition discovery."""
    parts = [read_report(spark, root, name, "test_site string").select("test_site", F.lit(name).alias("report"))
             for name in REPORT_NAMES]
    return reduce(DataFrame.unionByName, parts).groupBy("test_site", "report").agg(F.count(F.lit(1)).alias("rows"))


# Ids are text exactly as given, so CSV files keep outer spaces.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, **options) -> None:
    df.write.options(**CSV_OPTIONS, **options).csv(path)


def read_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS, **options).csv(path)


def read_targets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Target list from a headed CSV: ids as text, 'NA' as NULL."""
    return read_csv(spark, path, nullValue="NA")


def merge_reports(spark: SparkSession, root: str, report: str) -> DataFrame:
    """All rows of one report kind across a report tree, with the file that each comes from.

    Columns are matched by name, and one that a file lacks is NULL there.  Unreadable
    files, files of other kinds and folders that are no site's add nothing; site ids
    are read as text.
    """
    always_set = REPORT_SCHEMAS[report].rsplit(", ", 1)[1].split()[0]
    return read_report(spark, root, report, ignoreCorruptFiles=True).where(F.col(always_set).isNotNull())


def merge_all_reports(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Stores one merged table per report kind as a run under ``out``; returns (report, rows, sites).

    :func:`last_run` reads the tables back.  Monitoring rows keep their source file.
    """
    merged = {report: merge_reports(spark, root, report) for report in REPORT_NAMES}
    store_run({report: df if report == "monitoring" else df.drop("source_file") for report, df in merged.items()}, out)
    return reduce(DataFrame.unionByName, [
        df.agg(F.lit(report).alias("report"), F.count(F.lit(1)).alias("rows"), F.count_distinct("test_site").alias("sites"))
        for report, df in last_run(spark, out, REPORT_NAMES).items()])
