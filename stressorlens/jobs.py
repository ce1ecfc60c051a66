"""Runnable jobs: each takes a SparkSession and the folder of raw feeds.

Every job reads the raw monitoring feeds (one Parquet dataset per table in
``tables_dir``), builds its plan lazily and returns a DataFrame.  Jobs that
store results write them under a new run folder inside the cluster's shared
checkpoint folder (``spark.checkpoint.dir``; a folder in the user's home on
Hadoop's default file system when none is configured) and return a summary of what they
wrote.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import AssessmentConfig
from .operators.cleaning import fraction_class
from .plans import prepare as P
from .plans import reconcile as C
from .plans import reports as R
from .plans import studies as S
from .plans import updates as N
from .plans.assess import (
    Assessment,
    BaseTables,
    Targets,
    region_targets,
    targets_from_list,
)
from .plans.assess import clean_targets as _clean_targets
from .plans.assess import targets_by_region as _targets_by_region
from .session import run_folder, stored
from .sources import store
from .sources.raw import RawTables
from .streaming import event_scores as stream

# ---------------------------------------------------------------------------
# helpers


def _raw(spark: SparkSession, tables_dir: str) -> RawTables:
    return RawTables(spark, tables_dir)


class StoredBaseTables:
    """The base tables of one run, each prepared, stored under ``folder`` and read back on first use.

    A job touching only some of them (comparators need taxa and classes, not
    observations) prepares only those.  Reading the stored Parquet back cuts
    the lineage and gives later steps column pruning and file statistics.
    """

    def __init__(self, raw: RawTables, folder: str):
        self.raw = raw
        self.folder = folder.rstrip("/")

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        store.write_table(df, path)
        return self.raw.spark.read.parquet(path)

    @cached_property
    def scores(self) -> DataFrame:
        return self._store("scores", P.prepare_scores(self.raw))

    @cached_property
    def observations(self) -> DataFrame:
        return self._store("observations", P.prepare_observations(self.raw, self.scores))

    def observations_of(self, sites: DataFrame) -> DataFrame:
        """The observations of ``sites`` (masterid); others are not prepared for them."""
        if "observations" in self.__dict__:
            return self.observations.join(sites, "masterid", "left_semi")
        sites = stored(sites, "sites")
        scores = self.scores.join(sites, "masterid", "left_semi")
        return stored(P.prepare_observations(P.feeds_of_sites(self.raw, sites), scores), "observations")

    @cached_property
    def taxa(self) -> DataFrame:
        return self._store("taxa", P.prepare_taxa(self.raw, self.scores))

    @cached_property
    def sites(self) -> DataFrame:
        return self._store("sites", P.prepare_sites(self.raw, self.taxa))

    @cached_property
    def classes(self) -> DataFrame:
        return self._store("classes", P.clean_classes(self.raw.channel_classes))

    @cached_property
    def catalogue(self) -> DataFrame:
        return self.raw.analyte_catalogue

    @property
    def expectations(self) -> DataFrame:
        return self.raw.reach_expectations


def stored_base_tables(raw: RawTables, folder: str) -> StoredBaseTables:
    """Base tables of a run, stored under ``folder`` as they are first needed."""
    return StoredBaseTables(raw, folder)


def _assessment(spark: SparkSession, tables_dir: str, config: AssessmentConfig | None = None,
                targets: Targets | None = None) -> Assessment:
    """An assessment over base tables stored for this run, with shared steps checkpointed."""
    raw = _raw(spark, tables_dir)
    config = config or AssessmentConfig()
    base = stored_base_tables(raw, f"{run_folder(spark, 'assessment')}/base")
    if targets is None:
        targets = targets_from_list(raw.target_sites, config.target_class)
    return Assessment(base, targets, config, checkpoint=True)


def target_region_hucs(raw: RawTables, sites: DataFrame | None = None) -> DataFrame:
    """The hydrologic units holding at least one listed target: the default region.

    Assessing a region then covers every site of the units the target list
    touches, so the region grows with the list and the data.
    """
    sites = P.prepare_sites(raw) if sites is None else sites
    listed = _clean_targets(raw.target_sites).select("masterid")
    return (sites.join(listed, "masterid", "left_semi")
            .select("huc").where(F.col("huc").isNotNull()).distinct())


# ---------------------------------------------------------------------------
# preparation


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Stores one base table in a new run folder and returns it read back."""
    path = f"{run_folder(spark, 'base')}/{name}"
    store.write_table(df, path)
    return spark.read.parquet(path)


def prepare_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One biological score per sampling event; stores the scores base table."""
    return _stored(spark, "scores", P.prepare_scores(_raw(spark, tables_dir)))


def prepare_algae(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.prepare_algae(_raw(spark, tables_dir))


def prepare_ions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.prepare_ions(_raw(spark, tables_dir))


def prepare_field_chemistry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.prepare_field_chemistry(_raw(spark, tables_dir))


def prepare_nutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.prepare_nutrients(_raw(spark, tables_dir))


def prepare_habitat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.prepare_habitat(_raw(spark, tables_dir))


def prepare_taxa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected taxa of scored sites with location; stores the taxa base table."""
    return _stored(spark, "taxa", P.prepare_taxa(_raw(spark, tables_dir)))


def prepare_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites with expected taxa; stores the sites base table."""
    return _stored(spark, "sites", P.prepare_sites(_raw(spark, tables_dir)))


def prepare_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete event x analyte table; stores the scores and observations base tables."""
    raw = _raw(spark, tables_dir)
    scores = _stored(spark, "scores", P.prepare_scores(raw))
    return _stored(spark, "observations", P.prepare_observations(raw, scores))


def reconcile_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts all reported measurements by what became of them: used, or the reason why not.

    Values that are not used are stored as reported, with their reason, in a
    quarantine table, for data owners to correct.
    """
    raw = _raw(spark, tables_dir)
    reported = C.reported_values(raw)
    values = C.without_superseded(_stored(spark, "values", C.visit_values(reported, P.prepare_scores(raw))))
    outcomes = _stored(spark, "outcomes", C.value_outcomes(values))
    quarantine = _stored(spark, "quarantine", C.quarantined(reported, values, outcomes))
    return C.reason_counts(quarantine, outcomes)


def audit_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.audit_duplicates(_raw(spark, tables_dir))


def classify_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraction class of each (analyte spelling, fraction) reported in lab chemistry."""
    chem = _raw(spark, tables_dir).chemistry
    return (chem.groupBy("analytename", "fractionname").agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .select("analytename", "fractionname", fraction_class().alias("fraction_class"), "rows"))


def clean_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with a site, each with every channel class row of that site."""
    raw = _raw(spark, tables_dir)
    st = raw.stations.where(F.col("masterid").isNotNull()).select(
        "stationid", "masterid", "latitude", "longitude", "county", "huc", "comid")
    cls = raw.channel_classes.where(F.col("masterid").isNotNull())
    return st.join(cls, "masterid", "left").select(
        "stationid", "masterid", "latitude", "longitude", "county", "huc", "comid", "channel_engineering_class")


def refresh_base_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds and stores the five base tables; returns their row counts."""
    raw = _raw(spark, tables_dir)
    root = run_folder(spark, "base_tables")
    return refresh_base_tables_to(raw, root)


def refresh_base_tables_to(raw: RawTables, root: str) -> DataFrame:
    """Prepares and stores all five base tables under ``root``; returns their row counts.

    They replace those of earlier refreshes there, all at once.
    """
    run = store.new_run()
    base = StoredBaseTables(raw, f"{root.rstrip('/')}/{run}")
    for name in store.BASE_TABLE_NAMES:
        getattr(base, name)
    store.list_run(raw.spark, root, run)
    return store.stored_row_counts(raw.spark, base.folder, store.BASE_TABLE_NAMES)


# ---------------------------------------------------------------------------
# targets, checks and comparators


def clean_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_targets(_raw(spark, tables_dir).target_sites)


def target_event_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    ids = _clean_targets(raw.target_sites).select("masterid")
    return P.prepare_scores(raw).join(ids, "masterid", "left_semi")


def targets_by_region(spark: SparkSession, tables_dir: str, hucs=None) -> DataFrame:
    """Sites in the given hydrologic units (default: the units of the listed targets)."""
    raw = _raw(spark, tables_dir)
    sites = P.prepare_sites(raw)
    return _targets_by_region(sites, target_region_hucs(raw, sites) if hucs is None else hucs)


def check_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assessment(spark, tables_dir).check_scores


def select_comparators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assessment(spark, tables_dir).comparators


def comparator_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.comparator_catalogue(_assessment(spark, tables_dir))


def comparator_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.comparator_detail(_assessment(spark, tables_dir))


# ---------------------------------------------------------------------------
# paired evidence and lines of evidence


def pair_better_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assessment(spark, tables_dir).pair_better_scoring


def pair_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assessment(spark, tables_dir).pair_reference


def pair_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assessment(spark, tables_dir).pair_evidence


def comparator_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assessment(spark, tables_dir).comparator_coverage


def score_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assessment(spark, tables_dir).score_cooccurrence


def score_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assessment(spark, tables_dir).score_reference


def fit_response_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assessment(spark, tables_dir).fit_response_models


def response_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.response_thresholds(_assessment(spark, tables_dir))


def response_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.response_curves(_assessment(spark, tables_dir))


def score_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assessment(spark, tables_dir).score_response


def rollup_modules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assessment(spark, tables_dir).rollup_modules


def weigh_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assessment(spark, tables_dir).weigh_evidence


def module_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assessment(spark, tables_dir).module_summary


def monitoring_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assessment(spark, tables_dir).monitoring_needs


def target_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed target: events, passing and assessed events, and module verdicts by kind."""
    return _assessment(spark, tables_dir).run_summary


# ---------------------------------------------------------------------------
# reports and drill-downs


def latest_module_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_module_summary(_assessment(spark, tables_dir).module_summary)


def score_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.score_timeline(_assessment(spark, tables_dir).module_summary)


def yearly_module_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.yearly_module_timeline(_assessment(spark, tables_dir).module_summary)


def yearly_evidence_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _assessment(spark, tables_dir)
    return R.yearly_evidence_timeline(a.rollup_modules, a.base.scores)


def evidence_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.evidence_index(_assessment(spark, tables_dir))


def box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.box_statistics(_assessment(spark, tables_dir))


def number_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.number_report_rows(_assessment(spark, tables_dir).module_summary)


def map_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.map_features(R.latest_module_summary(_assessment(spark, tables_dir).module_summary))


def drilldown_points(spark: SparkSession, tables_dir: str, site: str | None = None, sampleid: str | None = None,
                     module: str | None = None, loe: str | None = None) -> DataFrame:
    """Comparator points behind one sample's label for one module and line.

    Without parameters it opens the first co-occurrence entry of the evidence
    index (by site, sample, module): co-occurrence rows exist only where a
    better-scoring comparator event does, so that drill-down has points.
    With a site given, only that site is assessed.
    """
    targets = None
    if site is not None:
        listed = targets_from_list(_raw(spark, tables_dir).target_sites)
        targets = Targets(listed.frame.where(F.col("masterid") == F.lit(site)), listed.has_class)
    a = _assessment(spark, tables_dir, targets=targets)
    if site is None:
        first = (R.evidence_index(a).where(F.col("loe") == R.LOE_SCO)
                 .orderBy("test_site", "sampleid", "module").first())
        if first is None:
            return R.drilldown_points(a, "", "", "", "")
        site, sampleid, module, loe = first["test_site"], first["sampleid"], first["module"], first["loe"]
    return R.drilldown_points(a, site, sampleid, module, loe)


def publish_layer_changes(spark: SparkSession, tables_dir: str, delete_missing: bool = False) -> DataFrame:
    """Add/update/delete actions against the published layer; writes the next snapshot."""
    a = _assessment(spark, tables_dir)
    latest = R.latest_module_summary(a.module_summary)
    if latest.isEmpty():
        raise ValueError("no incoming features: the assessment produced no module summary")
    current = _raw(spark, tables_dir).layer_features
    changes = R.layer_changes(latest, current, delete_missing)
    folder = run_folder(spark, "layer")
    store.write_table(changes, f"{folder}/changes")
    snapshot = R.next_layer_snapshot(latest, current, spark.read.parquet(f"{folder}/changes"))
    store.write_table(snapshot, f"{folder}/layer")
    return spark.read.parquet(f"{folder}/changes")


# ---------------------------------------------------------------------------
# studies over whole assessments


def screen_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hydrologic unit and module, at how many sites the module is a likely cause.

    Assesses every site with expected taxa, each by its latest event.
    """
    base = stored_base_tables(_raw(spark, tables_dir), f"{run_folder(spark, 'screening')}/base")
    a = Assessment(base, S.all_sites(base.sites), AssessmentConfig(), checkpoint=True)
    return S.region_screening(R.latest_module_summary(a.module_summary), base.sites)


def plan_sampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where measuring which analyte would close data gaps for the most targets."""
    a = _assessment(spark, tables_dir)
    return S.sampling_plan(a, a.observations)


def sweep_settings(spark: SparkSession, tables_dir: str, distances: tuple[float, ...] = (0.05, 0.1, 0.2),
                   usual: float = 0.1) -> DataFrame:
    """How firm each verdict is: the settings of comparator distance and threshold mode that agree with it.

    Stores the verdicts of all settings in a new run folder.
    """
    a = _assessment(spark, tables_dir, AssessmentConfig(max_bc=max(distances)))
    verdicts = _stored(spark, "verdicts", S.verdicts_by_setting(a, distances, ("default", "scape")))
    return S.verdict_firmness(verdicts, usual, "default")


def update_verdicts(raw: RawTables, root: str, config: AssessmentConfig | None = None) -> DataFrame:
    """Brings the verdicts stored under ``root`` up to date and returns those that differ.

    New data can change the verdict of an old event, because its comparators gain
    data too.  So the targets that are assessed again are those whose own data
    changed or that have a changed comparator; the others keep their verdicts.  The
    new verdicts are stored if any differs, so a rerun with the same data returns
    no rows and writes none.  In a new ``root`` every verdict is new.
    """
    spark = raw.spark
    config = config or AssessmentConfig()
    folder = run_folder(spark, "update")
    base = stored_base_tables(raw, f"{folder}/base")
    targets = targets_from_list(raw.target_sites, config.target_class)
    whole = Assessment(base, targets, config, checkpoint=True, folder=folder)
    states = stored(N.site_states(base, whole.observations, targets, config), "site-states")
    last = store.last_run(spark, root)
    if last is None:
        verdicts = whole.weigh_evidence
        old = verdicts.limit(0)
    else:
        old = last["verdicts"]
        again = stored(N.affected_targets(targets.ids, N.changed_sites(last["states"], states), last["comparators"],
                                          whole.comparators), "affected-targets")
        part = Assessment(base, Targets(targets.frame.join(again, "masterid", "left_semi"), targets.has_class), config,
                          checkpoint=True, folder=f"{folder}/affected")
        part.observations = whole.observations
        part.comparators = whole.comparators.join(again.withColumnRenamed("masterid", "test_site"), "test_site", "left_semi")
        kept = targets.ids.join(again, "masterid", "left_anti").withColumnRenamed("masterid", "test_site")
        verdicts = part.weigh_evidence.unionByName(old.join(kept, "test_site", "left_semi"))
    changes = stored(S.verdict_changes(old, verdicts), "changes")
    if not changes.isEmpty():
        store.store_run({"verdicts": verdicts, "comparators": whole.comparators, "states": states}, root)
    return changes


# ---------------------------------------------------------------------------
# end-to-end runs and sinks


def write_reports(a: Assessment, root: str) -> DataFrame:
    """Writes the seven per-site reports of an assessment under ``root``."""
    comparators = a.comparators.select(
        "test_site", F.col("test_lat"), F.col("test_long"),
        F.col("comp_site").alias("comparator_site"), F.col("bc_dist").alias("Bray_Curtis_Dissimilarity"),
        F.col("comparator_quality"), F.col("comp_lat").alias("comparator_lat"),
        F.col("comp_long").alias("comparator_long"), F.col("comp_county").alias("comparator_county"))
    reports = {
        "comparators": comparators,
        "sco": a.score_cooccurrence,
        "rcc": a.score_reference,
        "sr": a.score_response,
        "loe_summary": a.rollup_modules,
        "monitoring": a.monitoring_needs,
        "module_summary": a.module_summary,
    }
    store.write_reports(reports, a.targets.ids, root)
    return store.report_row_counts(a.base.scores.sparkSession, root)


def write_site_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the seven report tables per target site; returns rows per (site, report)."""
    a = _assessment(spark, tables_dir)
    return write_reports(a, run_folder(spark, "reports"))


def assess(spark: SparkSession, tables_dir: str, config: AssessmentConfig | None = None,
           targets: Targets | None = None, out: str | None = None) -> DataFrame:
    """Assesses all targets: stores base tables, writes summaries and reports, returns per-target counts."""
    raw = _raw(spark, tables_dir)
    config = config or AssessmentConfig()
    out = out or run_folder(spark, "assessment")
    folder = f"{out}/{store.new_run()}"
    base = stored_base_tables(raw, f"{folder}/base")
    if targets is None:
        targets = targets_from_list(raw.target_sites, config.target_class)
    a = Assessment(base, targets, config, checkpoint=True, folder=folder)
    write_reports(a, f"{out}/reports")
    return a.target_summary


def assess_from_files(spark: SparkSession, base_dir: str, targets_csv: str, catalogue: DataFrame, expectations: DataFrame,
                      cls: str | None = None, config: AssessmentConfig | None = None) -> DataFrame:
    """Verdicts for the sites of a CSV target list, from base tables that an earlier refresh stored.

    ``base_dir`` holds the five tables of :func:`refresh_base_tables_to`; a missing one
    is an error.  The CSV file has a header and NA for NULL; ``cls`` keeps the targets
    of one channel class.  Per-site reports are written to a new run folder.
    """
    base = BaseTables(**store.read_base_tables(spark, base_dir), catalogue=catalogue, expectations=expectations)
    a = Assessment(base, targets_from_list(store.read_targets_csv(spark, targets_csv), cls), config or AssessmentConfig(),
                   checkpoint=True)
    write_reports(a, run_folder(spark, "reports"))
    return a.weigh_evidence


def assess_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assesses every listed target in one run."""
    return assess(spark, tables_dir)


def assess_region(spark: SparkSession, tables_dir: str, hucs=None) -> DataFrame:
    """Assesses every site of a set of hydrologic units (no class matching).

    ``hucs`` defaults to the units holding the listed targets.
    """
    raw = _raw(spark, tables_dir)
    sites = P.prepare_sites(raw)
    targets = region_targets(sites, target_region_hucs(raw, sites) if hucs is None else hucs)
    targets = Targets(_stored(spark, "targets", targets.frame), targets.has_class)
    return assess(spark, tables_dir, targets=targets)


def resume(spark: SparkSession, tables_dir: str, report_root: str,
           config: AssessmentConfig | None = None) -> DataFrame:
    """Assesses the listed targets that are not finished in ``report_root``; returns them.

    A site is finished when a run that assessed it wrote all its reports, which
    may be none.  A run that stopped half-way counts for no site.  Only the pending
    sites' reports are written, so finished sites stay untouched and a rerun is a no-op.
    """
    raw = _raw(spark, tables_dir)
    config = config or AssessmentConfig()
    listed = targets_from_list(raw.target_sites, config.target_class)
    done = store.finished_sites(spark, report_root)
    pending_ids = listed.ids.join(done, "masterid", "left_anti")
    folder = f"{run_folder(spark, 'resume')}/pending"
    store.write_table(pending_ids, folder)
    pending_ids = spark.read.parquet(folder)
    pending = Targets(listed.frame.join(pending_ids, "masterid", "left_semi"), listed.has_class)
    if not pending_ids.isEmpty():
        base = stored_base_tables(raw, f"{run_folder(spark, 'resume')}/base")
        write_reports(Assessment(base, pending, config, checkpoint=True), report_root)
    return pending_ids


def resume_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resumes into a new report folder (so every target is pending)."""
    return resume(spark, tables_dir, run_folder(spark, "reports"))


def export_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the run's twelve datasets as headed CSV; returns rows written per dataset.

    Paired evidence repeats a target's columns in every row, so the files are compressed.
    """
    a = _assessment(spark, tables_dir)
    ids = a.targets.ids
    datasets = {
        "comparators": a.comparators,
        "pair_better_scoring": a.pair_better_scoring,
        "pair_reference": a.pair_reference,
        "pair_evidence": a.pair_evidence,
        "score_cooccurrence": a.score_cooccurrence,
        "score_reference": a.score_reference,
        "score_response": a.score_response,
        "rollup_modules": a.rollup_modules,
        "module_summary": a.module_summary,
        "monitoring_needs": a.monitoring_needs,
        "target_scores": a.base.scores.join(ids, "masterid", "left_semi"),
        "comparator_catalogue": R.comparator_catalogue(a),
    }
    folder = run_folder(spark, "export")
    rows = []
    for name, df in datasets.items():
        path = f"{folder}/{name}"
        store.write_csv(df, path, compression="gzip")
        rows.append((name, store.read_csv(spark, path).count()))
    return spark.createDataFrame(rows, "dataset string, rows bigint")


def merge_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the per-site reports of an assessment, then consolidates their monitoring rows."""
    root = run_folder(spark, "reports")
    write_reports(_assessment(spark, tables_dir), root)
    return merge_report_tree(spark, root)


def merge_report_tree(spark: SparkSession, report_root: str) -> DataFrame:
    """Monitoring rows of a report tree with their source file."""
    df = store.merge_reports(spark, report_root, "monitoring")
    return df.select("test_site", "analytename", "module", "n_comp_samples", "n_test_samples", "n_test_samples_module",
                     "comp_analyte_priority", "comp_analyte_priority_note", "test_priority", "test_priority_note", "source_file")


def stream_event_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the score rows of ``tables_dir`` into a maintained event-scores table."""
    raw = _raw(spark, tables_dir)
    folder = run_folder(spark, "event_scores")
    source = stream.score_stream(spark, f"{tables_dir}/bio_scores.parquet*")
    stream.run_event_scores(spark, source, raw.stations, f"{folder}/table", f"{folder}/checkpoint")
    return stream.read_event_scores(spark, f"{folder}/table")


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("DataFrame", "SparkSession", "F")]
