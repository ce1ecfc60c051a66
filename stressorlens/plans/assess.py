"""The causal assessment of all target sites at once.

For every target site with poor biological condition the assessment asks
which family of stressors (module) is the likely cause:

1. check each target event's score against the reference cut and the
   reach's expected range;
2. find comparator sites with similar expected taxa (Bray-Curtis join);
3. pair target observations with comparator events and score three lines of
   evidence per (event, analyte): spatial co-occurrence, reference condition
   and stressor response (logistic model);
4. roll the analyte labels up to modules, vote over the lines and report a
   verdict per module, plus the monitoring data that is missing.

The target is a column, never a loop variable: every step is one set-based
Spark plan over all targets.  The comparators' values of each target and
analyte are put in order once and feed all three lines; the
reference-condition quantiles and the response models only depend on
(target, analyte), so they are computed once per pair, not per event.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import LOE_RCC, LOE_SCO, LOE_SR, MODULES, AssessmentConfig
from ..functions.columns import digits_to_long, event_sample_id, null_if_not_positive
from ..operators import evidence as ev
from ..operators.cleaning import join_null_safe
from ..operators.logistic import (
    eta_standard_error,
    fit_models,
    logit_threshold,
    predicted_probability,
)
from ..operators.pools import POOL_KEY, quantile, value_pools, values_where
from ..operators.similarity import (
    quality_label,
    similar_pairs,
    site_locations_from_taxa,
    taxon_profiles,
    taxon_rows,
)
from ..session import run_folder
from ..sources.store import write_table
from .prepare import (
    complete_grid,
)

TEST_EVENT = ("test_site", "sampledate", "fieldreplicate", "collectionmethodcode")

# Explanations of the monitoring priorities, by priority.
COMPARATOR_NOTES = {
    "Very High": "No comparator samples for this analyte; sample comparator sites",
    "Moderate": "Few comparator samples; more would strengthen the evidence",
    "Low": "Enough comparator samples",
}
TEST_NOTES = {
    "Very High": "No test site data for any analyte of this module",
    "High": "No test site data for this analyte; other analytes of the module were sampled",
    "Moderate": "Only one test site sample for this analyte",
    "Low": "More than one test site sample",
}
EVENT = ("masterid", "sampledate", "fieldreplicate", "collectionmethodcode")


@dataclass
class BaseTables:
    """The cleaned inputs of an assessment."""

    scores: DataFrame
    observations: DataFrame
    taxa: DataFrame
    sites: DataFrame
    classes: DataFrame
    catalogue: DataFrame
    expectations: DataFrame

    def observations_of(self, sites: DataFrame) -> DataFrame:
        """The observations of ``sites`` (masterid)."""
        return self.observations.join(sites, "masterid", "left_semi")


# ---------------------------------------------------------------------------
# targets


@dataclass
class Targets:
    """Sites to assess; ``has_class`` says whether comparators must match class."""

    frame: DataFrame
    has_class: bool

    @property
    def ids(self) -> DataFrame:
        return self.frame.select("masterid").distinct()


def clean_targets(target_sites: DataFrame, cls: str | None = None) -> DataFrame:
    """Distinct (masterid, channel_engineering_class) of the target list.

    Ids are opaque: compared exactly.  An empty class means NULL; when the list
    carries a class column, rows without a class are dropped, and ``cls``
    keeps only that class.
    """
    has_class = "channel_engineering_class" in target_sites.columns
    if has_class:
        klass = F.nullif(F.col("channel_engineering_class"), F.lit(""))
    else:
        klass = F.lit(None).cast("string")
    df = target_sites.select("masterid", klass.alias("channel_engineering_class"))
    if has_class:
        df = df.where(F.col("channel_engineering_class").isNotNull())
        if cls is not None:
            df = df.where(F.col("channel_engineering_class") == F.lit(cls))
    return df.where(F.col("masterid").isNotNull()).distinct()


def targets_from_list(target_sites: DataFrame, cls: str | None = None) -> Targets:
    return Targets(clean_targets(target_sites, cls), "channel_engineering_class" in target_sites.columns)


def targets_by_region(sites: DataFrame, hucs) -> DataFrame:
    """Distinct sites whose hydrologic unit is in ``hucs``.

    ``hucs`` is a list of integer codes or a DataFrame with a ``huc`` column.
    """
    if isinstance(hucs, DataFrame):
        chosen = sites.join(hucs.select("huc").where(F.col("huc").isNotNull()).distinct(), "huc", "left_semi")
    else:
        chosen = sites.where(F.col("huc").isin(*[int(h) for h in hucs]))
    return chosen.select("masterid").distinct()


def region_targets(sites: DataFrame, hucs) -> Targets:
    frame = targets_by_region(sites, hucs).withColumn("channel_engineering_class", F.lit(None).cast("string"))
    return Targets(frame, False)


def reach_expectations(expectations: DataFrame) -> DataFrame:
    """(comid, qt10, qt50, qt90) with sentinel values at or below 0 as NULL."""
    return expectations.select(
        F.col("comid").alias("_comid"),
        null_if_not_positive("qt10").alias("qt10"),
        null_if_not_positive("qt50").alias("qt50"),
        null_if_not_positive("qt90").alias("qt90"),
    )


def with_expectations(df: DataFrame, sites: DataFrame, expectations: DataFrame, site_col: str,
                      extra_site_cols=(), per_site_row: bool = False) -> DataFrame:
    """Adds the site's reach id(s) and the reach's expected score quantiles.

    By default a row meets each distinct reach id of its site; with
    ``per_site_row`` it meets every row of the site table (one per matching
    station), as the module summary reports them.
    """
    site_rows = sites.select(F.col("masterid").alias(site_col), "comid", *extra_site_cols)
    if not per_site_row:
        site_rows = site_rows.distinct()
    exp = reach_expectations(expectations)
    return (df.join(site_rows, site_col, "left")
            .join(exp, digits_to_long(F.col("comid")) == F.col("_comid"), "left")
            .drop("_comid"))


# ---------------------------------------------------------------------------
# the assessment bundle


class Assessment:
    """Lazy DataFrames of one assessment run over all targets.

    With ``checkpoint=True`` each result that others build on (comparator pairs,
    the comparator pool, the fitted models, the scored lines, the verdicts and
    summaries) is stored once, as Parquet.  Later outputs read the columns they
    need from there, with sizes that let Spark choose its joins, and a lost
    executor never forces a recomputation past those files.  They lie in
    ``folder``, or else in a new run folder.
    """

    def __init__(self, base: BaseTables, targets: Targets, config: AssessmentConfig | None = None,
                 checkpoint: bool = False, folder: str | None = None):
        self.base = base
        self.targets = targets
        self.config = config or AssessmentConfig()
        self.checkpoint = checkpoint
        self.folder = folder

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """Stores a shared result under its name when checkpointing is on."""
        if not self.checkpoint:
            return df
        self.folder = self.folder or run_folder(df.sparkSession, "steps")
        write_table(df, f"{self.folder}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def variant(self, **settings) -> Assessment:
        """The same targets under another ``threshold_mode`` or a smaller ``max_bc``.

        Steps that the settings leave as they are come from this assessment.
        """
        other = Assessment(self.base, self.targets, replace(self.config, **settings), self.checkpoint)
        changed = {name for name, value in settings.items() if getattr(self.config, name) != value}
        if changed - {"threshold_mode", "max_bc"} or other.config.max_bc > self.config.max_bc:
            raise ValueError(f"steps cannot be shared after a change of {sorted(changed)}")
        other.observations, other.target_observations = self.observations, self.target_observations
        if "max_bc" in changed:
            other.comparators = self.comparators.where(F.col("bc_dist") <= F.lit(other.config.max_bc))
        else:
            for step in ("comparators", "pools", "fit_response_models"):
                setattr(other, step, getattr(self, step))
        return other

    # -- step 1: score check ------------------------------------------------

    @cached_property
    def target_events(self) -> DataFrame:
        return self.base.scores.join(self.targets.ids, "masterid", "left_semi")

    @cached_property
    def check_scores(self) -> DataFrame:
        cut = self.config.reference_cut
        events = self.target_events.select(*EVENT, "csci")
        rows = with_expectations(events, self.base.sites, self.base.expectations, "masterid")
        csci = F.col("csci")
        category = (F.when(csci >= F.col("qt90"), F.lit("Above Expectation"))
                    .when(csci >= F.col("qt10"), F.lit("Within Expectation"))
                    .otherwise(F.lit("Below Expectation")))
        label = F.when(csci >= F.lit(cut), F.lit("≥ 0.79" if cut == 0.79 else f"≥ {cut}")) \
            .otherwise(F.lit("< 0.79" if cut == 0.79 else f"< {cut}"))
        check_value = F.lit(cut) if self.config.threshold_mode == "default" else F.col("qt10")
        scored = rows.select(*EVENT, "csci", "qt10", "qt50", "qt90",
                             category.alias("category"), label.alias("threshold_label"),
                             check_value.cast("double").alias("check_value"),
                             F.lit("yes").alias("csci_check"))
        unscored = (self.targets.ids.join(self.target_events.select("masterid"), "masterid", "left_anti")
                    .select("masterid",
                            F.lit(None).cast("date").alias("sampledate"),
                            F.lit(None).cast("int").alias("fieldreplicate"),
                            F.lit(None).cast("string").alias("collectionmethodcode"),
                            *[F.lit(None).cast("double").alias(c) for c in ("csci", "qt10", "qt50", "qt90")],
                            *[F.lit(None).cast("string").alias(c) for c in ("category", "threshold_label")],
                            F.lit(None).cast("double").alias("check_value"),
                            F.lit("no").alias("csci_check")))
        return scored.unionByName(unscored)

    @cached_property
    def event_checks(self) -> DataFrame | None:
        """One check value per target event; None when it is the constant cut."""
        if self.config.threshold_mode == "default":
            return None
        return (self.check_scores.where(F.col("csci_check") == "yes")
                .groupBy(*EVENT).agg(F.min("check_value").alias("check_value"))
                .withColumnRenamed("masterid", "test_site"))

    def _with_passing(self, df: DataFrame) -> DataFrame:
        checks = self.event_checks
        if checks is None:
            return df.withColumn("_passing",
                                 F.coalesce(F.col("csci") > F.lit(self.config.reference_cut), F.lit(False)))
        return (join_null_safe(df, checks, TEST_EVENT, "left")
                .withColumn("_passing", ev.passing("csci", "check_value"))
                .drop("check_value"))

    # -- step 2: comparators ------------------------------------------------

    @cached_property
    def locations(self) -> DataFrame:
        return site_locations_from_taxa(self.base.taxa)

    @cached_property
    def profiles(self) -> DataFrame:
        return taxon_profiles(self.base.taxa, self.config.min_prob)

    @cached_property
    def comparators(self) -> DataFrame:
        loc = self.locations
        left = (loc.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                .join(self.targets.ids, "masterid", "left_semi"))
        right = loc.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                          & F.col("county").isNotNull())
        match = ["class"] if self.targets.has_class else []
        if match:
            left = left.join(self.targets.frame.select("masterid", F.col("channel_engineering_class").alias("class")), "masterid")
            right = right.join(self.base.classes.select("masterid", "class"), "masterid")
        pairs = (similar_pairs(taxon_rows(self.base.taxa, self.config.min_prob), left, right, self.config.max_bc, match)
                 .withColumnRenamed("site_a", "test_site")
                 .withColumnRenamed("site_b", "comp_site"))
        tloc = loc.select(F.col("masterid").alias("test_site"), F.col("latitude").alias("test_lat"),
                          F.col("longitude").alias("test_long"))
        cloc = loc.select(F.col("masterid").alias("comp_site"), F.col("latitude").alias("comp_lat"),
                          F.col("longitude").alias("comp_long"), F.col("county").alias("comp_county"))
        return self._keep(
            "comparators", pairs.join(tloc, "test_site", "inner").join(cloc, "comp_site", "inner")
            .select("test_site", "comp_site", "bc_dist",
                    quality_label(self.config.quality_cuts).alias("comparator_quality"),
                    "test_lat", "test_long", "comp_lat", "comp_long", "comp_county"))

    # -- step 3: paired evidence -------------------------------------------

    @cached_property
    def catalogue(self) -> DataFrame:
        return self.base.catalogue.select("analytename", "module", "direction")

    @cached_property
    def observations(self) -> DataFrame:
        """The observations of the targets and their comparators, the only ones that count for a verdict."""
        comparators = self.comparators.select(F.col("comp_site").alias("masterid"))
        return self.base.observations_of(self.targets.ids.unionByName(comparators).distinct())

    @cached_property
    def target_observations(self) -> DataFrame:
        """Target observations with module and direction, in the test naming."""
        obs = (self.observations.join(self.targets.ids, "masterid", "left_semi")
               .join(self.catalogue, "analytename", "inner"))
        return self._keep(
            "target_observations", obs.select(F.col("masterid").alias("test_site"), "sampledate", "fieldreplicate",
                                     "collectionmethodcode", "analytename", "module", "direction",
                                     F.col("result").alias("test_result"), "unit", "csci"))

    @cached_property
    def pool(self) -> DataFrame:
        """Every comparator event of every target, with its observation of each analyte."""
        comp_obs = self.observations.select(
            F.col("masterid").alias("comp_site"), F.col("sampledate").alias("comp_date"),
            F.col("fieldreplicate").alias("comp_fr"), F.col("collectionmethodcode").alias("comp_method"),
            F.col("csci").alias("comp_csci"), "analytename",
            F.col("result").alias("comp_result"), F.col("unit").alias("comp_unit"))
        return (self.comparators.select("test_site", "comp_site")
                .join(comp_obs, "comp_site", "inner")
                .withColumn("comp_csci_sampleid", event_sample_id("comp_site", "comp_date", "comp_fr", "comp_method")))

    _PAIR_COLUMNS = (*TEST_EVENT, "analytename", "module", "direction", "test_result", "unit", "csci",
                     "comp_site", "comp_csci_sampleid", "comp_csci", "comp_result")

    @cached_property
    def pair_better_scoring(self) -> DataFrame:
        return (self.target_observations.join(self.pool, ["test_site", "analytename"], "inner")
                .where(F.col("comp_csci") > F.col("csci"))
                .select(*self._PAIR_COLUMNS, "comp_unit"))

    @cached_property
    def pair_reference(self) -> DataFrame:
        ref = self.pool.where(F.col("comp_csci") >= F.lit(self.config.reference_cut))
        return (self.target_observations.join(ref, ["test_site", "analytename"], "inner")
                .select(*self._PAIR_COLUMNS, "comp_unit"))

    @cached_property
    def pair_evidence(self) -> DataFrame:
        cut = F.lit(self.config.reference_cut)
        comp = F.col("comp_csci")
        known = comp.isNotNull()
        better = F.when(known, F.when(F.coalesce(comp > F.col("csci"), F.lit(False)), F.lit("Better"))
                        .otherwise(F.lit("Worse")))
        ref_y = F.when(known, F.when(comp >= cut, F.lit(0)).otherwise(F.lit(1)))
        ref = F.when(known, F.when(comp >= cut, F.lit("Reference")).otherwise(F.lit("Non-Reference")))
        return (self.target_observations.join(self.pool, ["test_site", "analytename"], "left")
                .select(*self._PAIR_COLUMNS, better.alias("cond2_test"), ref_y.alias("cond2_ref_y"),
                        ref.alias("cond2_ref")))

    @cached_property
    def comparator_coverage(self) -> DataFrame:
        """Per target event: does any comparator event score higher?

        The target's highest comparator score decides, so no pairs are built.
        """
        better = F.coalesce(F.col("best") > F.col("csci"), F.lit(False))
        return (self.target_observations.join(self.pools.select(*POOL_KEY, "best"), [*POOL_KEY], "left")
                .groupBy(*TEST_EVENT).agg(F.bool_or(better).alias("has_better")))

    @cached_property
    def pools(self) -> DataFrame:
        """Per (target, analyte): the comparators' values in order, each with its event's score."""
        return self._keep("pools", value_pools(self.pool))

    # -- step 3a: spatial co-occurrence ------------------------------------

    @cached_property
    def better_values(self) -> DataFrame:
        """Target observations with a better-scoring comparator event, and such events' values in order."""
        return (self.target_observations.join(self.pools.select(*POOL_KEY, "pool", "best"), [*POOL_KEY])
                .where(F.col("best") > F.col("csci"))
                .withColumn("values", values_where(lambda score: score > F.col("csci"))).drop("pool", "best"))

    @cached_property
    def score_cooccurrence(self) -> DataFrame:
        """Quantiles of better-scoring comparators' values; passing events skip the quantiles."""
        rows = self._with_passing(self.better_values)
        scored = rows.withColumns({
            "n": F.size("values"), **{f"p{int(100 * p)}": quantile("values", p) for p in (0.25, 0.5, 0.75)}}) \
            .withColumn("sco_score", ev.quantile_label(self.config.min_quantile_n, "p75", "p50", "p25", "p50"))
        return self._keep(
            "cooccurrence", ev.mask_passing(scored, "sco_score", ("p25", "p50", "p75", "n"))
            .select(*TEST_EVENT, "analytename", "module", "direction", "csci", "test_result", "unit",
                    "p25", "p50", "p75", F.col("n").cast("long").alias("n"), "sco_score"))

    # -- step 3b: reference condition --------------------------------------

    @cached_property
    def reference_quantiles(self) -> DataFrame:
        """Per (target, analyte): quantiles of comparator values in reference condition."""
        return self.reference_values.select(
            *POOL_KEY, F.size("values").alias("n"),
            *[quantile("values", p).alias(f"p{int(100 * p)}") for p in (0.1, 0.25, 0.75, 0.9)])

    @cached_property
    def reference_values(self) -> DataFrame:
        """Per (target, analyte) with comparator events in reference condition: their values in order."""
        cut = F.lit(self.config.reference_cut)
        return (self.pools.where(F.col("best") >= cut)
                .select(*POOL_KEY, values_where(lambda score: score >= cut).alias("values")))

    @cached_property
    def score_reference(self) -> DataFrame:
        rows = self._with_passing(
            self.target_observations.join(self.reference_quantiles, ["test_site", "analytename"], "inner"))
        scored = rows.withColumn("rcc_score", ev.quantile_label(self.config.min_quantile_n,
                                                                "p90", "p75", "p10", "p25"))
        return self._keep(
            "reference", ev.mask_passing(scored, "rcc_score", ("p10", "p25", "p75", "p90", "n"))
            .select(*TEST_EVENT, "analytename", "module", "direction", "test_result", "unit",
                    "p10", "p25", "p75", "p90", F.col("n").cast("long").alias("n"), "rcc_score"))

    # -- step 3c: stressor response ----------------------------------------

    @cached_property
    def pool_stats(self) -> DataFrame:
        """Per (target, analyte): non-NULL comparator values and their range."""
        return self.pools.select(*POOL_KEY, "n", "x_min", "x_max")

    @cached_property
    def fit_response_models(self) -> DataFrame:
        cfg = self.config
        eligible = self.pool_stats.where(F.col("n") >= F.lit(cfg.min_model_n))
        points = (self.pools.where(F.col("n") >= F.lit(cfg.min_model_n)).select(*POOL_KEY, F.inline("pool"))
                  .where(F.col("score").isNotNull())
                  .groupBy(*POOL_KEY, F.col("value").alias("x"),
                           F.when(F.col("score") >= F.lit(cfg.reference_cut), F.lit(0)).otherwise(F.lit(1)).alias("y"))
                  .agg(F.count(F.lit(1)).cast("double").alias("w")))
        fitted = fit_models(points)
        return self._keep(
            "models", eligible.select("test_site", "analytename", F.col("n").cast("long").alias("n"))
            .join(fitted, ["test_site", "analytename"], "left")
            .select("test_site", "analytename", "n", "b0", "b1", "v00", "v01", "v11", "p_value",
                    logit_threshold(0.6).alias("threshold_60"),
                    logit_threshold(0.4).alias("threshold_40")))

    @cached_property
    def score_response(self) -> DataFrame:
        cfg = self.config
        models = self.fit_response_models.drop("n")
        counts = self.pool_stats.select("test_site", "analytename", F.col("n").cast("long").alias("n"))
        rows = (self.target_observations
                .join(counts, ["test_site", "analytename"], "left")
                .join(models, ["test_site", "analytename"], "left")
                .withColumn("n", F.coalesce(F.col("n"), F.lit(0).cast("long"))))
        rows = self._with_passing(rows)
        x = F.col("test_result")
        has_model = F.col("n") >= F.lit(cfg.min_model_n)
        prob = F.when(has_model & F.col("b0").isNotNull(), predicted_probability(x))
        rows = rows.withColumn("prob_of_poor", prob)
        se = F.col("prob_of_poor") * (F.lit(1.0) - F.col("prob_of_poor")) * eta_standard_error(x)
        p = F.col("prob_of_poor")
        score = (F.when(~has_model, F.lit(ev.NO_EVIDENCE))
                 .when(x.isNull(), F.lit(ev.NO_TEST_DATA))
                 .when(F.col("p_value") > F.lit(cfg.max_model_p), F.lit(ev.NO_EVIDENCE))
                 .when(p >= F.lit(cfg.prob_supporting), F.lit(ev.SUPPORTING))
                 .when(p >= F.lit(cfg.prob_indeterminate), F.lit(ev.INDETERMINATE))
                 .when(p < F.lit(cfg.prob_indeterminate), F.lit(ev.WEAKENING))
                 .otherwise(F.lit("ERROR")))
        rows = (rows.withColumn("se_of_prob", se)
                .withColumn("model_p_value", F.col("p_value"))
                .withColumn("sr_score", score))
        return self._keep(
            "response", ev.mask_passing(rows, "sr_score", ("prob_of_poor", "se_of_prob", "model_p_value", "n"))
            .select(*TEST_EVENT, "analytename", "module", "direction", "test_result", "unit", "csci",
                    "n", "prob_of_poor", "se_of_prob", "model_p_value", "threshold_60", "threshold_40",
                    "sr_score"))

    # -- step 4: roll-up, vote, summaries ----------------------------------

    @cached_property
    def scored_lines(self) -> DataFrame:
        cols = [*TEST_EVENT, "module", "analytename"]
        sco = self.score_cooccurrence.select(*cols, F.lit(LOE_SCO).alias("loe"), F.col("sco_score").alias("score"))
        rcc = self.score_reference.select(*cols, F.lit(LOE_RCC).alias("loe"), F.col("rcc_score").alias("score"))
        sr = self.score_response.select(*cols, F.lit(LOE_SR).alias("loe"), F.col("sr_score").alias("score"))
        return sco.unionByName(rcc).unionByName(sr)

    @cached_property
    def rollup_modules(self) -> DataFrame:
        return self._keep(
            "evidence", self.scored_lines.groupBy(*TEST_EVENT, "module", "loe")
                          .agg(*ev.rollup_aggregates())
                          .withColumn("score", ev.module_line_label()))

    @cached_property
    def weigh_evidence(self) -> DataFrame:
        return self._keep("verdicts", self.rollup_modules.groupBy(*TEST_EVENT, "module")
                          .agg(*ev.vote_aggregates())
                          .select(*TEST_EVENT, "module", ev.verdict(self.config.min_passing_lines).alias("verdict")))

    @cached_property
    def module_summary(self) -> DataFrame:
        cut = self.config.reference_cut
        wide = (self.weigh_evidence.groupBy(*TEST_EVENT)
                .agg(*[F.max(F.when(F.col("module") == F.lit(m), F.col("verdict"))).alias(m.lower())
                       for m in MODULES]))
        scores = self.base.scores.select(F.col("masterid").alias("test_site"), "sampledate", "fieldreplicate",
                                         "collectionmethodcode", "csci")
        rows = with_expectations(join_null_safe(wide, scores, TEST_EVENT, "left"), self.base.sites,
                                 self.base.expectations, "test_site", ("latitude", "longitude"),
                                 per_site_row=True)
        csci = F.col("csci")
        scape = F.when(csci >= F.col("qt10"), F.lit("Within or Above Expectation")).otherwise(F.lit("Below Expectation"))
        cat = F.when(csci >= F.lit(cut), F.lit("≥ 0.79" if cut == 0.79 else f"≥ {cut}")) \
            .otherwise(F.lit("< 0.79" if cut == 0.79 else f"< {cut}"))
        return self._keep(
            "module_summary", rows.select(*TEST_EVENT, "comid", "latitude", "longitude", "csci", "qt10", "qt50", "qt90",
                                      scape.alias("csci_category_scape"), cat.alias("csci_category"),
                                      *[m.lower() for m in MODULES]))

    @cached_property
    def monitoring_needs(self) -> DataFrame:
        cfg = self.config
        measured = self.observations.where(F.col("result").isNotNull())
        per_site = (measured.groupBy("masterid", "analytename")
                    .agg(F.count(F.lit(1)).alias("n_rows"),
                         F.count_distinct("sampledate").alias("n_dates")))
        comp = (self.comparators.select("test_site", "comp_site")
                .join(per_site.withColumnRenamed("masterid", "comp_site"), "comp_site", "inner")
                .groupBy("test_site", "analytename").agg(F.sum("n_rows").alias("n_comp_samples")))
        test = per_site.select(F.col("masterid").alias("test_site"), "analytename",
                               F.col("n_dates").alias("n_test_samples"))
        with_event = (self.targets.ids.join(self.base.scores.select("masterid"), "masterid", "left_semi")
                      .withColumnRenamed("masterid", "test_site"))
        grid = (complete_grid(with_event, self.base.catalogue)
                .join(self.catalogue.select("analytename", "module"), "analytename", "inner"))
        by_module = Window.partitionBy("test_site", "module")
        rows = (grid.join(comp, ["test_site", "analytename"], "left")
                .join(test, ["test_site", "analytename"], "left")
                .withColumn("n_comp_samples", F.coalesce(F.col("n_comp_samples"), F.lit(0)).cast("long"))
                .withColumn("n_test_samples", F.coalesce(F.col("n_test_samples"), F.lit(0)).cast("long"))
                .withColumn("n_test_samples_module", F.sum("n_test_samples").over(by_module).cast("long")))
        nc, nt, nm = F.col("n_comp_samples"), F.col("n_test_samples"), F.col("n_test_samples_module")
        comp_pri = (F.when(nc == 0, F.lit("Very High"))
                    .when(nc < F.lit(cfg.comparator_sample_cut), F.lit("Moderate"))
                    .otherwise(F.lit("Low")))
        comp_note = (F.when(nc == 0, F.lit(COMPARATOR_NOTES["Very High"]))
                     .when(nc < F.lit(cfg.comparator_sample_cut), F.lit(COMPARATOR_NOTES["Moderate"]))
                     .otherwise(F.lit(COMPARATOR_NOTES["Low"])))
        test_pri = (F.when((nt == 0) & (nm == 0), F.lit("Very High"))
                    .when(nt == 0, F.lit("High"))
                    .when(nt == 1, F.lit("Moderate"))
                    .otherwise(F.lit("Low")))
        test_note = (F.when((nt == 0) & (nm == 0), F.lit(TEST_NOTES["Very High"]))
                     .when(nt == 0, F.lit(TEST_NOTES["High"]))
                     .when(nt == 1, F.lit(TEST_NOTES["Moderate"]))
                     .otherwise(F.lit(TEST_NOTES["Low"])))
        return self._keep("monitoring_needs", rows.select(
            "test_site", "analytename", "module", "n_comp_samples", "n_test_samples", "n_test_samples_module",
            comp_pri.alias("comp_analyte_priority"), comp_note.alias("comp_analyte_priority_note"),
            test_pri.alias("test_priority"), test_note.alias("test_priority_note")))

    @cached_property
    def run_summary(self) -> DataFrame:
        """Per target: events, passing events, assessed events and module verdicts by kind.

        Built from the per-event checks and votes with mergeable counts, so a
        run can be audited without reading the per-site reports.
        """
        events = self.target_events.select("masterid", *EVENT[1:], "csci")
        passing = F.coalesce(F.col("csci") > F.lit(self.config.reference_cut), F.lit(False))
        if self.config.threshold_mode != "default":
            checks = self.event_checks.withColumnRenamed("test_site", "masterid")
            events = join_null_safe(events, checks, EVENT, "left")
            passing = ev.passing("csci", "check_value")
        per_event = (events.groupBy("masterid")
                     .agg(F.count(F.lit(1)).alias("n_events"), F.count_if(passing).alias("n_passing_events")))
        verdicts = self.weigh_evidence
        kinds = {"likely_cause": "Likely Cause", "unlikely_cause": "Unlikely Cause",
                 "indeterminate_cause": "Indeterminate Cause", "cannot_be_evaluated": "Cannot be Evaluated",
                 "passing_csci": "Passing CSCI", "error": "ERROR"}
        per_verdict = (verdicts.groupBy(F.col("test_site").alias("masterid"))
                       .agg(F.count_distinct(F.struct(*TEST_EVENT[1:])).alias("n_assessed_events"),
                            *[F.count_if(F.col("verdict") == F.lit(v)).alias(k) for k, v in kinds.items()]))
        counts = ["n_events", "n_passing_events", "n_assessed_events", *kinds]
        out = self.targets.ids.join(per_event, "masterid", "left").join(per_verdict, "masterid", "left")
        return out.select("masterid", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])

    @cached_property
    def target_summary(self) -> DataFrame:
        """Per target: events, comparators, verdicts and whether it was assessed."""
        ids = self.targets.ids
        n_events = self.target_events.groupBy("masterid").agg(F.count(F.lit(1)).alias("n_events"))
        n_comp = (self.comparators.groupBy(F.col("test_site").alias("masterid"))
                  .agg(F.count(F.lit(1)).alias("n_comparators")))
        n_verd = (self.weigh_evidence.groupBy(F.col("test_site").alias("masterid"))
                  .agg(F.count(F.lit(1)).alias("n_verdicts")))
        out = (ids.join(n_events, "masterid", "left").join(n_comp, "masterid", "left")
               .join(n_verd, "masterid", "left"))
        return out.select(
            "masterid",
            F.coalesce(F.col("n_events"), F.lit(0)).cast("long").alias("n_events"),
            F.coalesce(F.col("n_comparators"), F.lit(0)).cast("long").alias("n_comparators"),
            F.coalesce(F.col("n_verdicts"), F.lit(0)).cast("long").alias("n_verdicts"),
            (F.coalesce(F.col("n_events"), F.lit(0)) > 0).alias("assessed"))
