"""Bray-Curtis similarity join of expected-taxa profiles.

A site's profile maps each taxon (otu) to its capture probability ``p``.  For
profiles ``a`` and ``b`` with masses ``ma = sum(a)``, ``mb = sum(b)`` and overlap
``c = sum(min(a, b))`` over shared taxa, the Bray-Curtis distance is
``(ma + mb - 2c) / (ma + mb)``: pairs sharing no taxon are at distance 1.

Finding all pairs within a cut ``t < 1`` is therefore an equi-join on taxon.
Joining full profiles would be nearly quadratic on common taxa, so the join
uses prefix filtering (Bayardo, Ma and Srikant, WWW 2007), which is exact:

* ``d <= t`` needs ``c >= ma (1 - t) / (1 + t)`` (and the same for ``mb``);
* order taxa globally, rarest first; a site's *prefix* is the leading taxa
  whose remaining mass (from that taxon to the end) still reaches that bound;
* two sites within ``t`` always share a taxon that lies in both prefixes.

So candidates come from joining prefixes on taxon (rare taxa, short lists).  Taxa are
also dealt to a few bands.  The masses of two sites' bands differ by no more than their
profiles do, ``t (ma + mb)`` in all, so most pairs are dropped inside the join, before
any are shuffled: the number of taxa does not grow with that of sites, so even rare taxa
come to have long lists.  More go because the overlap within both prefixes, plus all
that the profile whose prefix ends first has behind it, stays below ``c``'s bound.  The
others are verified on their full profiles, one map a site.  Common taxa sit at the end of the order and
rarely enter a prefix, which removes the skew a taxon shared by a large share
of sites would otherwise put on one join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

# Relative slack so that floating-point rounding never drops a true pair.
_SLACK = 1e-9
# Overlaps are added up in whole units of this share, so a distance does not depend on the order of taxa.
_UNIT = 2.0 ** -48
# Mass of a profile by band of taxa.
_BANDS = tuple(f"band{i}" for i in range(12))


def taxon_rows(taxa: DataFrame, min_prob: float) -> DataFrame:
    """(masterid, otu, p): capture probabilities of at least ``min_prob``; a site's taxon may repeat."""
    return taxa.where(F.col("captureprob") >= F.lit(min_prob)).select("masterid", "otu", F.col("captureprob").alias("p"))


def taxon_profiles(taxa: DataFrame, min_prob: float) -> DataFrame:
    """(masterid, otu, p): highest capture probability per taxon, at least ``min_prob``."""
    return taxon_rows(taxa, min_prob).groupBy("masterid", "otu").agg(F.max("p").alias("p"))


def site_locations_from_taxa(taxa: DataFrame) -> DataFrame:
    """One (masterid, latitude, longitude, county) per site of the taxa table."""
    return (taxa.groupBy("masterid")
            .agg(F.min_by(F.struct("latitude", "longitude", "county"),
                          F.struct("latitude", "longitude", "county")).alias("_l"))
            .select("masterid", "_l.latitude", "_l.longitude", "_l.county"))


def site_profiles(profiles: DataFrame, left_sites: DataFrame, right_sites: DataFrame, max_d: float,
                  match: Sequence[str] = ()) -> DataFrame:
    """One stored row per site that is allowed on a side: all that the join reads of it.

    Taxa are ordered by (number of profiles, otu) ascending, i.e. rarest first.
    ``prefix`` has the leading taxa, where ``tail`` is the mass from a taxon on; ``last``
    is the place of the prefix's last taxon, and ``rest`` the mass behind it.  ``mass`` is that
    of the profile, also by band; ``taxa`` and ``total`` have it in whole units.  ``left`` and
    ``right`` hold the values of ``match`` with which the site is allowed there.

    Taxa are shuffled once, to their site, and every later step starts from these rows.
    """
    t = float(max_d)
    need = (1.0 - t) / (1.0 + t) * (1.0 - _SLACK)
    # Any order gives the same pairs, so repeated taxa may count twice here.
    order = stored(profiles.groupBy("otu").agg(F.count(F.lit(1)).alias("df")), "taxa-order")
    from_end = (Window.partitionBy("masterid")
                .orderBy(F.col("df").desc(), F.col("otu").desc())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    band = F.pmod(F.hash("otu"), F.lit(len(_BANDS)))
    units = F.round(F.col("p") / F.lit(_UNIT)).cast("long")
    by_site = (profiles.join(order, "otu").repartition("masterid")
               .groupBy("masterid", "otu").agg(F.max("p").alias("p"), F.max("df").alias("df"))
               .withColumn("tail", F.sum("p").over(from_end))
               .groupBy("masterid").agg(
                   F.sum("p").alias("mass"), F.sum(units).alias("total"),
                   F.map_from_entries(F.collect_list(F.struct("otu", units))).alias("taxa"),
                   F.collect_list(F.struct("df", "otu", "p", "tail")).alias("prefix"),
                   *(F.sum(F.when(band == i, F.col("p")).otherwise(0.0)).alias(name) for i, name in enumerate(_BANDS)))
               .withColumn("prefix", F.filter("prefix", lambda x: x["tail"] >= F.col("mass") * F.lit(need)))
               .withColumns({"last": F.array_max(F.transform("prefix", lambda x: F.struct(x["df"].alias("df"), x["otu"].alias("otu")))),
                             "rest": F.array_min(F.transform("prefix", lambda x: x["tail"] - x["p"]))}))
    key = F.struct(*match) if match else F.struct(F.lit(True).alias("any"))
    for name, sites in (("left", left_sites), ("right", right_sites)):
        by_site = by_site.join(sites.groupBy("masterid").agg(F.collect_set(key).alias(name)), "masterid", "left")
    return stored(by_site.where(F.col("left").isNotNull() | F.col("right").isNotNull()), "profiles")


def _candidates(sites: DataFrame, max_d: float, match: Sequence[str]) -> DataFrame:
    t = float(max_d)

    def side(role: str, name: str) -> DataFrame:
        columns = ("mass", "last", "rest", *_BANDS)
        rows = (sites.select("masterid", "prefix", *columns, F.explode(role).alias("key"))
                .select("masterid", *(F.col(f"key.{c}").alias(c) for c in match), *columns, F.inline("prefix")))
        return rows.select(F.col("masterid").alias(f"site_{name}"), "otu", *match,
                           *(F.col(c).alias(f"{c}_{name}") for c in ("p", "tail", *columns)))

    masses = F.col("mass_a") + F.col("mass_b")
    apart = reduce(add, [F.abs(F.col(f"{band}_a") - F.col(f"{band}_b")) for band in _BANDS])
    bound = apart <= masses * F.lit(t * (1 + _SLACK) + _SLACK)
    need = masses * F.lit((1.0 - t) / 2.0 * (1.0 - _SLACK))
    # A shared taxon that is not in both prefixes lies behind the one that ends first.
    behind = F.when(F.col("last_a") < F.col("last_b"), F.col("rest_a")).when(
        F.col("last_b") < F.col("last_a"), F.col("rest_b")).otherwise(F.least("rest_a", "rest_b"))
    return (side("left", "a").join(side("right", "b"), ["otu", *match])
            .where((F.col("site_a") != F.col("site_b")) & bound)
            .select("site_a", "site_b", F.least("p_a", "p_b").alias("shared"), (need - behind).alias("missing"),
                    (F.least("tail_a", "tail_b") - need).alias("reach"))
            .groupBy("site_a", "site_b").agg(F.sum("shared").alias("shared"), F.max("missing").alias("missing"), F.max("reach").alias("reach"))
            # All overlap lies from the rarest shared taxon on, so the smaller mass there bounds it too.
            .where((F.col("shared") >= F.col("missing") - F.lit(_SLACK)) & (F.col("reach") >= F.lit(-_SLACK)))
            .select("site_a", "site_b"))


def candidate_pairs(profiles: DataFrame, left_sites: DataFrame, right_sites: DataFrame, max_d: float,
                    match: Sequence[str] = ()) -> DataFrame:
    """(site_a, site_b): all pairs within ``max_d`` and some that are not, told from the profiles' prefixes."""
    return _candidates(site_profiles(profiles, left_sites, right_sites, max_d, match), max_d, match)


def similar_pairs(profiles: DataFrame, left_sites: DataFrame, right_sites: DataFrame,
                  max_d: float, match: Sequence[str] = ()) -> DataFrame:
    """All (site_a, site_b, bc_dist), a != b, with ``bc_dist <= max_d``.

    ``left_sites`` and ``right_sites`` hold a ``masterid`` column selecting
    the sites allowed on each side; ``profiles`` is (masterid, otu, p), where the
    highest ``p`` of a repeated taxon counts.  With ``match``, columns of both site
    tables, only sites that agree in them meet.
    """
    t = float(max_d)
    if not 0.0 <= t < 1.0:
        raise ValueError("the distance cut must lie in [0, 1)")
    sites = site_profiles(profiles, left_sites, right_sites, t, match)
    # Stored, they have a known size, so few candidates go to the profiles and not the other way round.
    both = candidates = stored(_candidates(sites, t, match), "candidates")
    for name in ("a", "b"):
        side = sites.select(F.col("masterid").alias(f"site_{name}"), F.col("taxa").alias(f"taxa_{name}"), F.col("total").alias(f"total_{name}"))
        both = both.join(side.join(candidates.select(f"site_{name}"), f"site_{name}", "left_semi"), f"site_{name}")
    # A taxon that one site lacks counts 0 there.
    shared = F.map_values(F.map_zip_with("taxa_a", "taxa_b", lambda _, a, b: F.when(a < b, a).when(b <= a, b)))
    overlap = F.aggregate(shared, F.lit(0).cast("long"), lambda total, x: total + F.coalesce(x, F.lit(0)))
    total = F.col("total_a") + F.col("total_b")
    return (both.select("site_a", "site_b", F.try_divide(total - 2 * overlap, total).alias("bc_dist"))
            .where(F.col("bc_dist") <= F.lit(t)))


def quality_label(cuts) -> F.Column:
    """Comparator quality band of ``bc_dist``."""
    expr = None
    for cut, label in cuts:
        cond = F.col("bc_dist") <= F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("Poor"))
