"""URL filter: explicit host and path rules, then a tree of path templates per host.

Rules decide the urls that they fit, and these decisions serve as labels for the
rest.  Paths of a host form a tree of segments.  Where nearly every page has a
segment of its own (ids), these become a wildcard; all others stay, and branches
whose share of blocked pages does not differ beyond chance are merged.  A template is rejected if its share of blocked pages,
smoothed towards one half, reaches a threshold; a template with few or no
labels of its own therefore stays allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the path, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (like ``example.com/en/``) that fits; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def path_templates(pages: DataFrame, levels: int = 3, least_pages: int = 10, own_share: float = 0.9,
                   z: float = 1.96, named: Column | int = 0) -> DataFrame:
    """Adds ``template`` to rows with the columns host, path and blocked (true, false or null for unlabelled).

    The segments of a branch are ids, and become ``*`` with their file ending, if it
    has ``least_pages`` pages and its distinct segments are at least ``own_share`` of
    them.  All others stay, however rare, as do the first ``named`` segments of a page,
    on which its label rests.  Labelled siblings are ordered by their share of blocked
    pages, and neighbours within ``z`` standard errors are merged: ``ads#3`` is ``ads``
    and two more.  Below ``levels`` segments only branches that have both labelled and
    unlabelled pages are followed, to any depth; the others end in ``**``.
    """
    rows = pages.withColumns({"segments": F.split(F.substring("path", 2, 1 << 30), "/"), "branch": F.lit(""),
                              "template": F.lit(""), "named": F.lit(named)})
    ended = []
    for level in count():
        rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
        if level >= levels:
            labelled = F.count("blocked")
            mixed = stored(rows.where(F.col("segment").isNotNull()).groupBy("host", "template")
                           .agg(((labelled > 0) & (labelled < F.count(F.lit(1)))).alias("mixed")).where("mixed"), "mixed-branches")
            if mixed.isEmpty():
                break
            rows = stored(rows.join(mixed, ["host", "template"], "left"), "deep-paths")
            goes_on = F.col("segment").isNotNull() & F.col("mixed").isNotNull()
            ended.append(rows.where(~goes_on).drop("mixed"))
            rows = rows.where(goes_on).drop("mixed")
        names = stored(segment_names(rows, level, least_pages, own_share, z), "path-branches")
        wildcard = F.concat(F.lit("*"), F.regexp_extract("segment", r"\.[A-Za-z0-9]{1,5}$", 0))
        parts = {"branch": F.when(F.col("name").isNull(), F.concat(F.lit("#"), wildcard)).otherwise(F.col("segment")),
                 "template": F.coalesce("name", wildcard)}
        rows = (rows.join(names, ["host", "branch", "segment"], "left")
                .withColumns({c: F.when(F.col("segment").isNull(), F.col(c)).otherwise(F.concat(c, F.lit("/"), part))
                              for c, part in parts.items()}).drop("name"))
    for part in ended:
        rows = rows.unionByName(part)
    longer = F.col("segment").isNotNull()
    return (rows.withColumn("template", F.when(longer, F.concat("template", F.lit("/**"))).otherwise(F.col("template")))
            .drop("segments", "segment", "branch", "named"))


def segment_names(rows: DataFrame, level: int, least_pages: int, own_share: float, z: float) -> DataFrame:
    """(host, branch, segment, name) of the segments at ``level`` that are no ids.

    ``branch`` is the template before any merging, so that equal ids in merged branches still count as ids.
    """
    counts = stored(rows.where(F.col("segment").isNotNull()).groupBy("host", "branch", "template", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.count("blocked").alias("labelled"),
        F.count(F.when(F.col("blocked"), 1)).alias("bad"), F.max("named").alias("named")), "path-segments")
    stays = (F.col("named") > level) | (F.col("segment") == "")
    ids = (counts.where(~stays).groupBy("host", "branch").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("values"))
           .where((F.col("total") >= least_pages) & (F.col("values") >= F.col("total") * own_share))
           .select("host", "branch", F.lit(True).alias("ids")))
    kept = counts.join(ids, ["host", "branch"], "left").where(stays | F.col("ids").isNull())

    # Siblings whose labels rest on a later segment are kept apart, or that segment would count for all of them.
    alike = (F.col("labelled") > 0) & (F.col("named") <= level + 1) & (F.col("segment") != "")
    siblings = (kept.groupBy("host", "template", "segment")
                .agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"), F.max("named").alias("named"))
                .where(alike).withColumn("share", F.col("bad") / F.nullif("labelled", F.lit(0))))
    names = (siblings.join(merged_names(siblings, z), ["host", "template", "share"])
             .select("host", "template", "segment", "name"))
    # A segment that is a * itself becomes *#1, to differ from the wildcard.
    name = F.regexp_replace(F.coalesce("name", "segment"), r"^(\*[^#]*)$", "$1#1")
    return kept.join(names, ["host", "template", "segment"], "left").select("host", "branch", "segment", name.alias("name"))


def merged_names(siblings: DataFrame, z: float) -> DataFrame:
    """(host, template, share, name): one name for the labelled ``siblings`` of a template whose shares hardly differ."""
    # Siblings of equal share are one row here, so a window holds the distinct shares of a branch only.
    shares = siblings.groupBy("host", "template", "share").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("siblings"),
        F.min("segment").alias("first"))
    by_share = Window.partitionBy("host", "template").orderBy("share")
    before = {c: F.lag(c).over(by_share) for c in ("bad", "labelled", "share")}
    pooled = (F.col("bad") + before["bad"] + 1) / (F.col("labelled") + before["labelled"] + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / before["labelled"]))
    group = Window.partitionBy("host", "template", "group")
    first, size = F.min("first").over(group), F.sum("siblings").over(group)
    # No path contains a #, so a merged name is never that of a segment.
    name = F.when(size > 1, F.concat(first, F.lit("#"), size)).otherwise(first)
    return (shares.withColumn("differs", F.coalesce(F.col("share") - before["share"] > z * error, F.lit(True)).cast("int"))
            .withColumn("group", F.sum("differs").over(by_share.rowsBetween(Window.unboundedPreceding, 0)))
            .select("host", "template", "share", name.alias("name")))


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], threshold: float = 0.75,
               smoothing: float = 1.0, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: (page_id, host, path, rule, verdict, template, purity).

    ``verdict`` is the fitting rule's, else ``block`` for pages of a rejected
    template and ``allow`` for all others.  ``purity`` is the template's smoothed
    share of blocked pages.  A null url, or one without ``://``, has an empty host
    and path.  Rows that repeat an id are judged each.
    """
    urls = pages.select(F.col(id_column).alias("page_id"), url_host(F.col(url_column)).alias("host"),
                        url_path(F.col(url_column)).alias("path"))
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*allow, *block]))
    # A rule like example.com/en/ names the section en, while the end of example.com/en/1 may be one of many ids.
    sections = F.when(F.col("rule").isNotNull(), F.size(F.split("rule", "/")) - 2).otherwise(0)
    urls = path_templates(urls.withColumn("blocked", F.col("rule").isin(*block)), named=sections)
    labels = urls.groupBy("host", "template").agg(F.count("blocked").alias("labelled"),
                                                  F.count(F.when(F.col("blocked"), 1)).alias("bad"))
    purity = labels.select("host", "template",
                           ((F.col("bad") + smoothing) / (F.col("labelled") + 2 * smoothing)).alias("purity"))
    verdict = F.when(F.col("blocked") | (F.col("blocked").isNull() & (F.col("purity") >= threshold)), "block")
    return (urls.join(purity, ["host", "template"])
            .select("page_id", "host", "path", "rule", verdict.otherwise("allow").alias("verdict"), "template", "purity"))
