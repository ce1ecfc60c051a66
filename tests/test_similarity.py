"""The Bray-Curtis similarity join against hand-computed and brute-force distances."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from stressorlens.operators.similarity import candidate_pairs, similar_pairs, taxon_profiles
from stressorlens.plans import prepare as P
from stressorlens.sources.raw import RawTables

from .conftest import data_dir


def taxa_frame(spark, profiles: dict[str, dict[str, float]]):
    rows = [(site, otu, p) for site, prof in profiles.items() for otu, p in prof.items()]
    return spark.createDataFrame(rows, "masterid string, otu string, captureprob double")


def brute_force(profiles: dict[str, dict[str, float]], cut: float) -> dict[tuple[str, str], float]:
    out = {}
    for a, b in itertools.permutations(profiles, 2):
        pa, pb = profiles[a], profiles[b]
        otus = set(pa) | set(pb)
        num = sum(abs(pa.get(o, 0.0) - pb.get(o, 0.0)) for o in otus)
        den = sum(pa.get(o, 0.0) + pb.get(o, 0.0) for o in otus)
        if num / den <= cut:
            out[(a, b)] = num / den
    return out


def pairs_of(df) -> dict[tuple[str, str], float]:
    return {(r["site_a"], r["site_b"]): r["bc_dist"] for r in df.collect()}


def test_hand_computed_profiles(spark):
    taxa = taxa_frame(spark, {"A": {"x": 1.0, "y": 0.5}, "B": {"x": 0.75, "y": 0.5, "z": 0.25}, "C": {"z": 1.0}})
    prof = taxon_profiles(taxa, 0.5)
    sites = prof.select("masterid").distinct()
    got = pairs_of(similar_pairs(prof, sites, sites, 0.1))
    assert set(got) == {("A", "B"), ("B", "A")}
    assert got[("A", "B")] == pytest.approx(1 / 11, abs=1e-15)


def test_identical_profiles_are_at_distance_zero_and_self_pairs_are_excluded(spark):
    taxa = taxa_frame(spark, {"A": {"x": 0.6}, "B": {"x": 0.6}})
    prof = taxon_profiles(taxa, 0.5)
    sites = prof.select("masterid").distinct()
    assert pairs_of(similar_pairs(prof, sites, sites, 0.0)) == {("A", "B"): 0.0, ("B", "A"): 0.0}


@pytest.mark.parametrize("cut", [0.1, 0.35, 0.7])
def test_join_equals_brute_force_on_sample_profiles(spark, cut):
    raw = RawTables(spark, data_dir("sf0.001"))
    prof = taxon_profiles(P.prepare_taxa(raw), 0.5).cache()
    local: dict[str, dict[str, float]] = {}
    for r in prof.collect():
        local.setdefault(r["masterid"], {})[r["otu"]] = r["p"]
    sites = prof.select("masterid").distinct()
    got = pairs_of(similar_pairs(prof, sites, sites, cut))
    want = brute_force(local, cut)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-12)
    for (a, b), v in got.items():
        assert got[(b, a)] == pytest.approx(v, abs=1e-15)
        assert 0.0 <= v <= 1.0


def test_join_has_no_cartesian_product(spark):
    taxa = taxa_frame(spark, {"A": {"x": 1.0}, "B": {"x": 0.9}})
    prof = taxon_profiles(taxa, 0.5)
    sites = prof.select("masterid").distinct()
    plan = similar_pairs(prof, sites, sites, 0.1)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_profiles_keep_the_highest_probability_at_or_above_the_cut(spark):
    taxa = spark.createDataFrame([("A", "x", 0.5), ("A", "x", 0.7), ("A", "y", 0.49), ("B", "y", 0.2)],
                                 "masterid string, otu string, captureprob double")
    got = {(r["masterid"], r["otu"]): r["p"] for r in taxon_profiles(taxa, 0.5).collect()}
    assert got == {("A", "x"): 0.7}
    assert taxon_profiles(taxa, 0.5).where(F.col("masterid") == "B").count() == 0


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

# Random profiles over a small taxon set; probabilities are multiples of 1/16 so sums are exact.
profile_maps = st.dictionaries(
    keys=st.sampled_from([f"s{i}" for i in range(8)]),
    values=st.dictionaries(st.sampled_from("abcdefg"), st.integers(8, 16).map(lambda k: k / 16), min_size=1),
    min_size=2, max_size=8)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(profiles=profile_maps, cut=st.sampled_from([0.0, 0.05, 0.1, 0.25, 0.5]))
def test_join_equals_brute_force_on_random_profiles(spark, profiles, cut):
    prof = taxon_profiles(taxa_frame(spark, profiles), 0.5)
    sites = prof.select("masterid").distinct()
    got = pairs_of(similar_pairs(prof, sites, sites, cut))
    want = brute_force(profiles, cut)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_few_candidates_are_not_similar(spark):
    """Profiles of 20 common taxa and 2 to 4 rare ones: rare taxa meet, but most such pairs are far apart."""
    rng = random.Random(11)
    rows = [(f"S{i}", f"t{k}", rng.uniform(0.5, 1.0)) for i in range(60)
            for k in rng.sample(range(30), 20) + rng.sample(range(30, 45), rng.randint(2, 4))]
    prof = spark.createDataFrame(rows, "masterid string, otu string, p double")
    sites = prof.select("masterid").distinct()
    for cut in (0.1, 0.3):
        candidates = {tuple(r) for r in candidate_pairs(prof, sites, sites, cut).collect()}
        assert set(pairs_of(similar_pairs(prof, sites, sites, cut))) <= candidates
        assert candidates == {(b, a) for a, b in candidates}
        assert len(candidates) < 60 * 59 * 2 * cut


def test_sites_that_share_only_their_rare_taxa_are_no_candidates(spark):
    """Groups of 20 sites have the same four rare taxa, but each site its own choice of common ones."""
    rng = random.Random(5)
    rows = [(f"S{i}", taxon, 0.75) for i in range(60)
            for taxon in [f"rare{i // 20}{k}" for k in range(4)] + [f"common{k}" for k in rng.sample(range(24), 16)]]
    prof = spark.createDataFrame(rows, "masterid string, otu string, p double")
    sites = prof.select("masterid").distinct()
    assert candidate_pairs(prof, sites, sites, 0.1).count() < 60 * 19 / 4


def test_the_highest_probability_of_a_repeated_taxon_counts(spark):
    rows = [("A", "x", 0.6), ("A", "x", 0.9), ("A", "y", 0.5), ("B", "x", 0.9), ("B", "y", 0.5), ("B", "y", 0.5)]
    prof = spark.createDataFrame(rows, "masterid string, otu string, p double")
    sites = prof.select("masterid").distinct()
    assert pairs_of(similar_pairs(prof, sites, sites, 0.05)) == {("A", "B"): 0.0, ("B", "A"): 0.0}
