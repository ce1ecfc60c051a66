"""Plain-SQL statements of what the assessment jobs return, for DuckDB.

They restate the job definitions in SQL over the raw tables (registered as
views under their table names), so that tests can compare the Spark plans
with an independent formulation.  They are written for clarity, not speed:
the comparator statement, for instance, compares every pair of sites.
The statements use the default settings (capture probability 0.5, distance
0.1, score cut 0.79, threshold mode 'default').
"""

from __future__ import annotations

from .assess import COMPARATOR_NOTES, TEST_NOTES
from .prepare_sql import LAB_CTE, OBSERVATIONS_CTE, SCORES_CTE, TAXA_CTE

TARGETS_CTE = """
targets AS (
  SELECT DISTINCT masterid, nullif(channel_engineering_class, '') AS cls
  FROM target_sites
  WHERE nullif(channel_engineering_class, '') IS NOT NULL
),
target_ids AS (SELECT DISTINCT masterid FROM targets)"""

LISTED_TARGETS = f"""
WITH {TARGETS_CTE}
SELECT masterid, cls AS channel_engineering_class FROM targets
"""

TARGET_EVENT_SCORES = f"""
WITH {SCORES_CTE}, {TARGETS_CTE}
SELECT masterid, sampledate, fieldreplicate, collectionmethodcode, csci, stationcode
FROM scores WHERE masterid IN (SELECT masterid FROM target_ids)
"""

# Brute force: the distance of every pair of profiled sites over the union of their taxa.
COMPARATORS_CTE = """
profile AS (
  SELECT masterid, otu, max(captureprob) AS p FROM taxa WHERE captureprob >= 0.5 GROUP BY masterid, otu
),
loc AS (SELECT DISTINCT masterid, latitude, longitude, county FROM taxa_loc),
psite AS (SELECT DISTINCT masterid FROM profile),
pairs_all AS (
  SELECT a.masterid AS site_a, b.masterid AS site_b FROM psite a, psite b WHERE a.masterid <> b.masterid
),
pair_otus AS (
  SELECT pr.site_a, pr.site_b, o.otu FROM pairs_all pr
  JOIN (SELECT masterid, otu FROM profile) o ON o.masterid = pr.site_a
  UNION
  SELECT pr.site_a, pr.site_b, o.otu FROM pairs_all pr
  JOIN (SELECT masterid, otu FROM profile) o ON o.masterid = pr.site_b
),
dist AS (
  SELECT po.site_a, po.site_b,
         sum(abs(coalesce(pa.p, 0) - coalesce(pb.p, 0))) / sum(coalesce(pa.p, 0) + coalesce(pb.p, 0)) AS bc_dist
  FROM pair_otus po
  LEFT JOIN profile pa ON pa.masterid = po.site_a AND pa.otu = po.otu
  LEFT JOIN profile pb ON pb.masterid = po.site_b AND pb.otu = po.otu
  GROUP BY po.site_a, po.site_b
),
comparators AS (
  SELECT d.site_a AS test_site, d.site_b AS comp_site, d.bc_dist,
         CASE WHEN d.bc_dist <= 0.05 THEN 'Great' WHEN d.bc_dist <= 0.1 THEN 'Good'
              WHEN d.bc_dist <= 0.2 THEN 'Mediocre' ELSE 'Poor' END AS comparator_quality,
         la.latitude AS test_lat, la.longitude AS test_long,
         lb.latitude AS comp_lat, lb.longitude AS comp_long, lb.county AS comp_county
  FROM dist d
  JOIN loc la ON la.masterid = d.site_a
  JOIN loc lb ON lb.masterid = d.site_b
  WHERE d.bc_dist <= 0.1
    AND la.latitude IS NOT NULL AND la.longitude IS NOT NULL
    AND lb.latitude IS NOT NULL AND lb.longitude IS NOT NULL AND lb.county IS NOT NULL
    AND d.site_a IN (SELECT masterid FROM targets)
    AND EXISTS (SELECT 1 FROM targets t JOIN channel_classes c ON c.channel_engineering_class = t.cls
                WHERE t.masterid = d.site_a AND c.masterid = d.site_b)
)"""

SIMILAR_SITES = f"""
WITH {SCORES_CTE}, {TAXA_CTE}, {TARGETS_CTE}, {COMPARATORS_CTE}
SELECT * FROM comparators
"""

COMPARATOR_SITES = f"""
WITH {SCORES_CTE}, {TAXA_CTE},
eligible AS (
  SELECT DISTINCT l.masterid, l.latitude, l.longitude, l.county
  FROM taxa_loc l
  WHERE l.masterid IN (SELECT masterid FROM taxa WHERE captureprob >= 0.5)
    AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL AND l.county IS NOT NULL
)
SELECT * FROM eligible WHERE (SELECT count(*) FROM eligible) >= 2
"""

REGION_SITES = f"""
WITH {SCORES_CTE}, {TAXA_CTE}, {TARGETS_CTE}
SELECT DISTINCT masterid FROM sites
WHERE huc IN (SELECT huc FROM sites WHERE masterid IN (SELECT masterid FROM target_ids) AND huc IS NOT NULL)
"""

_EXPECTATIONS = """
site_reach AS (
  SELECT DISTINCT masterid, comid,
         CASE WHEN regexp_full_match(trim(comid), '[0-9]{1,18}') THEN CAST(trim(comid) AS BIGINT) END AS comid_n
  FROM sites
),
reach AS (
  SELECT comid, CASE WHEN qt10 > 0 THEN qt10 END AS qt10, CASE WHEN qt50 > 0 THEN qt50 END AS qt50,
         CASE WHEN qt90 > 0 THEN qt90 END AS qt90
  FROM reach_expectations
)"""

SCORE_CHECKS = f"""
WITH {SCORES_CTE}, {TAXA_CTE}, {TARGETS_CTE}, {_EXPECTATIONS},
scored AS (
  SELECT s.masterid, s.sampledate, s.fieldreplicate, s.collectionmethodcode, s.csci, r.qt10, r.qt50, r.qt90
  FROM scores s
  LEFT JOIN site_reach sr ON sr.masterid = s.masterid
  LEFT JOIN reach r ON r.comid = sr.comid_n
  WHERE s.masterid IN (SELECT masterid FROM target_ids)
)
SELECT masterid, sampledate, fieldreplicate, collectionmethodcode, csci, qt10, qt50, qt90,
       CASE WHEN csci >= qt90 THEN 'Above Expectation' WHEN csci >= qt10 THEN 'Within Expectation'
            ELSE 'Below Expectation' END AS category,
       CASE WHEN csci >= 0.79 THEN '≥ 0.79' ELSE '< 0.79' END AS threshold_label,
       CAST(0.79 AS DOUBLE) AS check_value, 'yes' AS csci_check
FROM scored
UNION ALL
SELECT masterid, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'no'
FROM target_ids WHERE masterid NOT IN (SELECT masterid FROM scores)
"""

# Target observations and the comparator pool (every comparator event with its observation).
PAIRS_CTE = """
test_obs AS (
  SELECT o.masterid AS test_site, o.sampledate, o.fieldreplicate, o.collectionmethodcode, o.analytename,
         c.module, c.direction, o.result AS test_result, o.unit, o.csci
  FROM observations o JOIN analyte_catalogue c ON c.analytename = o.analytename
  WHERE o.masterid IN (SELECT masterid FROM target_ids)
),
pool AS (
  SELECT cp.test_site, cp.comp_site, o.analytename, o.csci AS comp_csci, o.result AS comp_result,
         o.unit AS comp_unit,
         concat_ws('_', coalesce(cp.comp_site, 'NA'), coalesce(strftime(o.sampledate, '%Y-%m-%d'), 'NA'),
                   coalesce(CAST(o.fieldreplicate AS VARCHAR), 'NA'), coalesce(o.collectionmethodcode, 'NA'))
           AS comp_csci_sampleid
  FROM comparators cp JOIN observations o ON o.masterid = cp.comp_site
),
better_pairs AS (
  SELECT t.*, p.comp_site, p.comp_csci_sampleid, p.comp_csci, p.comp_result, p.comp_unit
  FROM test_obs t JOIN pool p ON p.test_site = t.test_site AND p.analytename = t.analytename
  WHERE p.comp_csci > t.csci
),
reference_pairs AS (
  SELECT t.*, p.comp_site, p.comp_csci_sampleid, p.comp_csci, p.comp_result, p.comp_unit
  FROM test_obs t JOIN pool p ON p.test_site = t.test_site AND p.analytename = t.analytename
  WHERE p.comp_csci >= 0.79
),
sco AS (
  SELECT *,
    CASE WHEN csci > 0.79 THEN 'Passing CSCI'
         WHEN n <= 4 THEN 'No Evidence' WHEN test_result IS NULL THEN 'No Test Data'
         WHEN direction = 'Negative' AND test_result > p75 THEN 'Supporting'
         WHEN direction = 'Negative' AND test_result < p50 THEN 'Weakening'
         WHEN direction = 'Positive' AND test_result < p25 THEN 'Supporting'
         WHEN direction = 'Positive' AND test_result > p50 THEN 'Weakening'
         ELSE 'Indeterminate' END AS sco_score
  FROM (
    SELECT test_site, sampledate, fieldreplicate, collectionmethodcode, analytename, module, direction, csci,
           test_result, unit, q[1] AS p25, q[2] AS p50, q[3] AS p75, n
    FROM (
      SELECT test_site, sampledate, fieldreplicate, collectionmethodcode, analytename, module, direction, csci,
             test_result, unit, quantile_cont(comp_result, [0.25, 0.5, 0.75]) AS q, count(comp_result) AS n
      FROM better_pairs
      GROUP BY ALL
    )
  )
),
reference_quantiles AS (
  SELECT test_site, analytename, count(comp_result) AS n,
         quantile_cont(comp_result, [0.1, 0.25, 0.75, 0.9]) AS q
  FROM pool WHERE comp_csci >= 0.79 GROUP BY test_site, analytename
),
rcc AS (
  SELECT *,
    CASE WHEN csci > 0.79 THEN 'Passing CSCI'
         WHEN n <= 4 THEN 'No Evidence' WHEN test_result IS NULL THEN 'No Test Data'
         WHEN direction = 'Negative' AND test_result > p90 THEN 'Supporting'
         WHEN direction = 'Negative' AND test_result < p75 THEN 'Weakening'
         WHEN direction = 'Positive' AND test_result < p10 THEN 'Supporting'
         WHEN direction = 'Positive' AND test_result > p25 THEN 'Weakening'
         ELSE 'Indeterminate' END AS rcc_score
  FROM (
    SELECT t.test_site, t.sampledate, t.fieldreplicate, t.collectionmethodcode, t.analytename, t.module,
           t.direction, t.test_result, t.unit, t.csci, r.q[1] AS p10, r.q[2] AS p25, r.q[3] AS p75,
           r.q[4] AS p90, r.n
    FROM test_obs t JOIN reference_quantiles r ON r.test_site = t.test_site AND r.analytename = t.analytename
  )
)"""

_ASSESS_WITH = f"WITH {SCORES_CTE}, {LAB_CTE}, {OBSERVATIONS_CTE}, {TAXA_CTE}, {TARGETS_CTE}, {COMPARATORS_CTE}, {PAIRS_CTE}"
_PAIR_COLUMNS = ("test_site, sampledate, fieldreplicate, collectionmethodcode, analytename, module, direction, "
                 "test_result, unit, csci, comp_site, comp_csci_sampleid, comp_csci, comp_result, comp_unit")

BETTER_SCORING_PAIRS = f"""
{_ASSESS_WITH}
SELECT {_PAIR_COLUMNS} FROM better_pairs
"""

REFERENCE_PAIRS = f"""
{_ASSESS_WITH}
SELECT {_PAIR_COLUMNS} FROM reference_pairs
"""

COOCCURRENCE_SCORES = f"""
{_ASSESS_WITH}
SELECT test_site, sampledate, fieldreplicate, collectionmethodcode, analytename, module, direction, csci,
       test_result, unit,
       CASE WHEN csci > 0.79 THEN NULL ELSE p25 END AS p25, CASE WHEN csci > 0.79 THEN NULL ELSE p50 END AS p50,
       CASE WHEN csci > 0.79 THEN NULL ELSE p75 END AS p75, CASE WHEN csci > 0.79 THEN NULL ELSE n END AS n,
       sco_score
FROM sco
"""

REFERENCE_SCORES = f"""
{_ASSESS_WITH}
SELECT test_site, sampledate, fieldreplicate, collectionmethodcode, analytename, module, direction,
       test_result, unit,
       CASE WHEN csci > 0.79 THEN NULL ELSE p10 END AS p10, CASE WHEN csci > 0.79 THEN NULL ELSE p25 END AS p25,
       CASE WHEN csci > 0.79 THEN NULL ELSE p75 END AS p75, CASE WHEN csci > 0.79 THEN NULL ELSE p90 END AS p90,
       CASE WHEN csci > 0.79 THEN NULL ELSE n END AS n, rcc_score
FROM rcc
"""

COMPARATOR_COVERAGE = f"""
{_ASSESS_WITH}
SELECT t.test_site, t.sampledate, t.fieldreplicate, t.collectionmethodcode,
       coalesce(bool_or(p.comp_csci > t.csci), false) AS has_better
FROM test_obs t LEFT JOIN pool p ON p.test_site = t.test_site AND p.analytename = t.analytename
GROUP BY t.test_site, t.sampledate, t.fieldreplicate, t.collectionmethodcode
"""

EVIDENCE_INDEX = f"""
{_ASSESS_WITH},
scored_lines AS (
  SELECT test_site, sampledate, fieldreplicate, collectionmethodcode, module, 'Spatial Co-Occurrence' AS loe FROM sco
  UNION ALL
  SELECT test_site, sampledate, fieldreplicate, collectionmethodcode, module, 'Reference Condition' FROM rcc
  UNION ALL
  SELECT test_site, sampledate, fieldreplicate, collectionmethodcode, module, 'Stressor Response' FROM test_obs
)
SELECT DISTINCT test_site,
       concat_ws('_', coalesce(test_site, 'NA'), coalesce(strftime(sampledate, '%Y-%m-%d'), 'NA'),
                 coalesce(collectionmethodcode, 'NA'), coalesce(CAST(fieldreplicate AS VARCHAR), 'NA')) AS sampleid,
       module, loe
FROM scored_lines
"""

MONITORING_NEEDS = f"""
{_ASSESS_WITH},
per_site AS (
  SELECT masterid, analytename, count(*) AS n_rows, count(DISTINCT sampledate) AS n_dates
  FROM observations WHERE result IS NOT NULL GROUP BY masterid, analytename
),
comp AS (
  SELECT cp.test_site, ps.analytename, sum(ps.n_rows) AS n
  FROM comparators cp JOIN per_site ps ON ps.masterid = cp.comp_site GROUP BY cp.test_site, ps.analytename
),
counts AS (
  SELECT g.test_site, g.analytename, g.module, coalesce(c.n, 0) AS n_comp_samples,
         coalesce(ps.n_dates, 0) AS n_test_samples
  FROM (SELECT t.masterid AS test_site, a.analytename, a.module
        FROM target_ids t CROSS JOIN analyte_catalogue a
        WHERE t.masterid IN (SELECT masterid FROM scores)) g
  LEFT JOIN comp c ON c.test_site = g.test_site AND c.analytename = g.analytename
  LEFT JOIN per_site ps ON ps.masterid = g.test_site AND ps.analytename = g.analytename
),
totals AS (
  SELECT *, sum(n_test_samples) OVER (PARTITION BY test_site, module) AS n_test_samples_module FROM counts
)
SELECT test_site, analytename, module, n_comp_samples, n_test_samples, n_test_samples_module,
       CASE WHEN n_comp_samples = 0 THEN 'Very High' WHEN n_comp_samples < 50 THEN 'Moderate' ELSE 'Low' END
         AS comp_analyte_priority,
       CASE WHEN n_comp_samples = 0 THEN '{COMPARATOR_NOTES["Very High"]}'
            WHEN n_comp_samples < 50 THEN '{COMPARATOR_NOTES["Moderate"]}'
            ELSE '{COMPARATOR_NOTES["Low"]}' END AS comp_analyte_priority_note,
       CASE WHEN n_test_samples = 0 AND n_test_samples_module = 0 THEN 'Very High'
            WHEN n_test_samples = 0 THEN 'High' WHEN n_test_samples = 1 THEN 'Moderate' ELSE 'Low' END
         AS test_priority,
       CASE WHEN n_test_samples = 0 AND n_test_samples_module = 0 THEN '{TEST_NOTES["Very High"]}'
            WHEN n_test_samples = 0 THEN '{TEST_NOTES["High"]}'
            WHEN n_test_samples = 1 THEN '{TEST_NOTES["Moderate"]}'
            ELSE '{TEST_NOTES["Low"]}' END AS test_priority_note
FROM totals
"""

PAIRED_EVIDENCE = f"""
{_ASSESS_WITH}
SELECT t.test_site, t.sampledate, t.fieldreplicate, t.collectionmethodcode, t.analytename, t.module, t.direction,
       t.test_result, t.unit, t.csci, p.comp_site, p.comp_csci_sampleid, p.comp_csci, p.comp_result,
       CASE WHEN p.comp_csci IS NULL THEN NULL WHEN coalesce(p.comp_csci > t.csci, false) THEN 'Better'
            ELSE 'Worse' END AS cond2_test,
       CASE WHEN p.comp_csci IS NULL THEN NULL WHEN p.comp_csci >= 0.79 THEN 0 ELSE 1 END AS cond2_ref_y,
       CASE WHEN p.comp_csci IS NULL THEN NULL WHEN p.comp_csci >= 0.79 THEN 'Reference'
            ELSE 'Non-Reference' END AS cond2_ref
FROM test_obs t LEFT JOIN pool p ON p.test_site = t.test_site AND p.analytename = t.analytename
"""

COMPARATOR_OBSERVATIONS = f"""
{_ASSESS_WITH}
SELECT cp.test_site, cp.comp_site, cp.bc_dist, cp.comparator_quality, o.sampledate, o.fieldreplicate,
       o.collectionmethodcode, o.csci, o.analytename, o.result
FROM comparators cp LEFT JOIN observations o ON o.masterid = cp.comp_site
"""

# Comparator distribution per (event, analyte) for the two quantile lines, beside the line's label.
BOX_STATISTICS = f"""
{_ASSESS_WITH},
pools AS (
  SELECT test_site, sampledate, fieldreplicate, collectionmethodcode, analytename, comp_result,
         'Spatial Co-Occurrence' AS loe FROM better_pairs
  UNION ALL
  SELECT test_site, sampledate, fieldreplicate, collectionmethodcode, analytename, comp_result,
         'Reference Condition' AS loe FROM reference_pairs
),
quartiles AS (
  SELECT test_site, sampledate, fieldreplicate, collectionmethodcode, analytename, loe,
         count(comp_result) AS n, quantile_cont(comp_result, [0.25, 0.5, 0.75]) AS q
  FROM pools GROUP BY ALL
),
fenced AS (
  SELECT p.*, q.n, q.q[1] AS q1, q.q[2] AS median, q.q[3] AS q3,
         q.q[1] - 1.5 * (q.q[3] - q.q[1]) AS lo, q.q[3] + 1.5 * (q.q[3] - q.q[1]) AS hi
  FROM pools p JOIN quartiles q
    ON q.test_site = p.test_site AND q.sampledate IS NOT DISTINCT FROM p.sampledate
   AND q.fieldreplicate IS NOT DISTINCT FROM p.fieldreplicate
   AND q.collectionmethodcode IS NOT DISTINCT FROM p.collectionmethodcode
   AND q.analytename = p.analytename AND q.loe = p.loe
),
boxes AS (
  SELECT test_site, sampledate, fieldreplicate, collectionmethodcode, analytename, loe, n, q1, median, q3,
         min(CASE WHEN comp_result >= lo THEN comp_result END) AS lower_whisker,
         max(CASE WHEN comp_result <= hi THEN comp_result END) AS upper_whisker,
         count(CASE WHEN comp_result < lo OR comp_result > hi THEN 1 END) AS n_outliers
  FROM fenced GROUP BY test_site, sampledate, fieldreplicate, collectionmethodcode, analytename, loe, n, q1,
                       median, q3
),
labels AS (
  SELECT test_site, sampledate, fieldreplicate, collectionmethodcode, analytename, test_result,
         sco_score AS label, 'Spatial Co-Occurrence' AS loe FROM sco
  UNION ALL
  SELECT test_site, sampledate, fieldreplicate, collectionmethodcode, analytename, test_result,
         rcc_score AS label, 'Reference Condition' AS loe FROM rcc
)
SELECT b.test_site, b.sampledate, b.fieldreplicate, b.collectionmethodcode, b.analytename, b.loe, b.n,
       b.q1, b.median, b.q3, b.lower_whisker, b.upper_whisker, b.n_outliers, l.test_result, l.label
FROM boxes b LEFT JOIN labels l
  ON l.test_site = b.test_site AND l.sampledate IS NOT DISTINCT FROM b.sampledate
 AND l.fieldreplicate IS NOT DISTINCT FROM b.fieldreplicate
 AND l.collectionmethodcode IS NOT DISTINCT FROM b.collectionmethodcode
 AND l.analytename = b.analytename AND l.loe = b.loe
"""
