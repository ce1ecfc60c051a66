"""Plain-SQL statements of what the preparation jobs return, for DuckDB.

They restate the job definitions in SQL over the raw tables (registered as
views under their table names), so that tests can compare the Spark plans
with an independent formulation.  They are written for clarity, not speed.
"""

from __future__ import annotations

from ..config import (
    ALGAE_SPELLINGS,
    ANALYTE_UNITS,
    FALLBACK_FIELD_SPELLINGS,
    FIELD_SPELLINGS,
    HABITAT_METRICS,
    ION_SPELLINGS,
    PSEUDO_SITES,
)


def _utc_date(c: str) -> str:
    return f"CAST(timezone('UTC', {c}) AS DATE)"


def _number(c: str) -> str:
    """Text to double: outer spaces ignored, anything but a plain decimal number is NULL."""
    pattern = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
    return f"CASE WHEN regexp_full_match(trim({c}), '{pattern}') THEN CAST(trim({c}) AS DOUBLE) END"


def _values(rows) -> str:
    return ", ".join("(" + ", ".join("'" + str(v).replace("'", "''") + "'" for v in r) + ")" for r in rows)


_PSEUDO = ", ".join(f"'{p}'" for p in PSEUDO_SITES)
_SAMPLE_TYPE_OK = """(lower(c.sampletypecode) NOT LIKE '%dup%' AND lower(c.sampletypecode) NOT LIKE '%qa%'
       AND lower(c.sampletypecode) NOT LIKE '%blank%'
       AND (lower(c.sampletypecode) LIKE '%grab%' OR lower(c.sampletypecode) LIKE '%integrated%'
            OR lower(c.sampletypecode) LIKE '%not recorded%' OR lower(c.sampletypecode) LIKE '%split%'
            OR lower(c.sampletypecode) LIKE '%fieldsp%'))"""

_LAB_SPELLINGS = _values(
    [(raw, name, "algae") for raw, name in ALGAE_SPELLINGS.items()]
    + [(raw, name, "ion") for raw, name in ION_SPELLINGS.items()]
    + [(raw, name, "field") for raw, name in FIELD_SPELLINGS.items()])
_FALLBACK_SPELLINGS = _values(FALLBACK_FIELD_SPELLINGS.items())
_UNITS = _values(ANALYTE_UNITS.items())
_HABITAT = ", ".join(f"'{m}'" for m in HABITAT_METRICS)

# One score per event: a lone row is kept; otherwise re-scored codes and NULL scores
# are dropped and the highest score wins (ties: the highest station code).
SCORES_CTE = f"""
score_rows AS (
  SELECT st.masterid, {_utc_date('b.sampledate')} AS sampledate, b.fieldreplicate,
         b.collectionmethodcode, b.csci, b.stationcode
  FROM bio_scores b JOIN stations st ON b.stationcode = st.stationid
  WHERE st.masterid IS NOT NULL
),
score_counted AS (
  SELECT *, count(*) OVER (PARTITION BY masterid, sampledate, fieldreplicate, collectionmethodcode) AS n_rows
  FROM score_rows
),
score_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY masterid, sampledate, fieldreplicate, collectionmethodcode
                               ORDER BY csci DESC NULLS LAST, stationcode DESC) AS rn
  FROM score_counted
  WHERE n_rows = 1 OR (strpos(stationcode, 'SMCR8') = 0 AND csci IS NOT NULL)
),
scores AS (
  SELECT masterid, sampledate, fieldreplicate, collectionmethodcode, csci, stationcode
  FROM score_ranked WHERE rn = 1
),
visits AS (SELECT DISTINCT masterid, sampledate FROM scores)"""

EVENT_SCORES = f"""
WITH {SCORES_CTE}
SELECT masterid, sampledate, fieldreplicate, collectionmethodcode, csci, stationcode FROM scores
"""

# Lab chemistry rows after every row rule, in reporting units, before de-duplication.
LAB_CTE = f"""
lab_spellings(raw_name, analytename, feed) AS (VALUES {_LAB_SPELLINGS}),
lab_raw AS (
  SELECT st.masterid, {_utc_date('c.sampledate')} AS sampledate, c.fieldreplicate, c.labreplicate,
         sp.analytename, sp.feed, lower(c.unit) AS unit_lc,
         CASE WHEN c.resqualcode = 'ND' THEN 0.0 ELSE {_number('c.result')} END AS r0,
         c.resqualcode
  FROM chemistry c
  JOIN lab_spellings sp ON c.analytename = sp.raw_name
  JOIN stations st ON c.stationcode = st.stationid
  WHERE st.masterid IS NOT NULL AND st.masterid NOT IN ({_PSEUDO})
    AND c.sampletypecode IS NOT NULL AND {_SAMPLE_TYPE_OK}
    AND CASE WHEN sp.feed = 'algae'
             THEN coalesce(strpos(c.matrixname, 'benthic') > 0 OR strpos(c.matrixname, 'samplewater') > 0, false)
             ELSE coalesce(strpos(c.matrixname, 'samplewater') > 0, false) END
),
lab_valued AS (
  SELECT *, CASE WHEN r1 < 0 THEN 0.0 ELSE r1 END AS r2
  FROM (SELECT *, CASE WHEN feed = 'field' AND resqualcode IS NULL THEN NULL ELSE r0 END AS r1 FROM lab_raw)
),
lab_rows AS (
  SELECT masterid, sampledate, fieldreplicate, labreplicate, analytename, feed,
         CASE WHEN feed = 'algae' AND analytename = 'Chlorophyll a' THEN r2 * mult / div * 100.0
              ELSE r2 * mult / div END AS result,
         CASE WHEN feed = 'ion' THEN 'mg/l'
              WHEN feed = 'algae' AND analytename = 'Chlorophyll a' THEN 'ug/cm2'
              WHEN feed = 'algae' THEN 'g/m2' END AS unit
  FROM (
    SELECT *,
      CASE WHEN feed = 'algae' THEN CASE unit_lc WHEN 'mg/m2' THEN 1.0 WHEN 'ug/cm2' THEN 1.0
                                                 WHEN 'mg/cm2' THEN 10.0 WHEN 'g/m2' THEN 1.0 END
           WHEN feed = 'ion' THEN CASE WHEN unit_lc = 'mg/l' THEN 1.0 END
           WHEN unit_lc = 'ms/cm' THEN 1000.0 ELSE 1.0 END AS mult,
      CASE WHEN feed = 'algae' THEN CASE unit_lc WHEN 'mg/m2' THEN 1000.0 WHEN 'ug/cm2' THEN 100.0
                                                 WHEN 'mg/cm2' THEN 1.0 WHEN 'g/m2' THEN 1.0 END
           ELSE 1.0 END AS div
    FROM lab_valued WHERE r2 IS NOT NULL
  ) WHERE mult IS NOT NULL
),
lab_distinct AS (
  SELECT DISTINCT masterid, sampledate, fieldreplicate, labreplicate, analytename, result, unit, feed FROM lab_rows
),
lab_means AS (
  SELECT masterid, sampledate, analytename, avg(result) AS result, unit, feed
  FROM lab_distinct GROUP BY masterid, sampledate, analytename, unit, feed
),
fallback_spellings(raw_name, analytename) AS (VALUES {_FALLBACK_SPELLINGS}),
fallback_rows AS (
  SELECT * FROM (
    SELECT st.masterid, {_utc_date('f.sampledate')} AS sampledate, f.replicate AS fieldreplicate,
           1 AS labreplicate, sp.analytename,
           CASE WHEN {_number('f.result')} < 0 THEN 0.0 ELSE {_number('f.result')} END AS result
    FROM field_readings f
    JOIN fallback_spellings sp ON f.analytename = sp.raw_name
    JOIN stations st ON f.stationcode = st.stationid
    WHERE st.masterid IS NOT NULL AND st.masterid NOT IN ({_PSEUDO})
      AND coalesce(strpos(f.matrixname, 'samplewater') > 0, false)
  ) r
  WHERE result IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM lab_rows l WHERE l.feed = 'field'
                    AND l.masterid = r.masterid AND l.sampledate = r.sampledate)
),
fallback_distinct AS (
  SELECT DISTINCT masterid, sampledate, fieldreplicate, labreplicate, analytename, result FROM fallback_rows
),
fallback_means AS (
  SELECT masterid, sampledate, analytename, avg(result) AS result
  FROM fallback_distinct GROUP BY masterid, sampledate, analytename
),
nutrient_rows AS (
  SELECT masterid, {_utc_date('sampledate')} AS sampledate, 'Nitrogen,Total' AS analytename, total_n_mgl AS result
  FROM nutrients WHERE total_n_mgl_method IN ('reported', 'calculated')
  UNION ALL
  SELECT masterid, {_utc_date('sampledate')} AS sampledate, 'Phosphorus as P' AS analytename, total_p_mgl AS result
  FROM nutrients WHERE total_p_mgl_method = 'calculated'
),
nutrient_means AS (
  SELECT masterid, sampledate, analytename,
         CASE WHEN count(result) = count(*) THEN avg(result) END AS result
  FROM nutrient_rows GROUP BY masterid, sampledate, analytename
),
habitat_distinct AS (
  SELECT DISTINCT st.masterid, {_utc_date('h.sampledate')} AS sampledate, h.variable AS analytename,
         {_number('h.result')} AS result
  FROM habitat_metrics h JOIN stations st ON h.stationcode = st.stationid
  WHERE st.masterid IS NOT NULL AND st.masterid NOT IN ({_PSEUDO}) AND h.variable IN ({_HABITAT})
),
habitat_means AS (
  SELECT masterid, sampledate, analytename,
         CASE WHEN count(result) = count(*) THEN avg(result) END AS result
  FROM habitat_distinct GROUP BY masterid, sampledate, analytename
)"""


def _scored(cte: str, columns: str, where: str = "TRUE") -> str:
    return f"""
WITH {SCORES_CTE}, {LAB_CTE}
SELECT {columns} FROM {cte} m
WHERE {where} AND EXISTS (SELECT 1 FROM visits v WHERE v.masterid = m.masterid AND v.sampledate = m.sampledate)
"""


ALGAE_MEANS = _scored("lab_means", "masterid, sampledate, analytename, result, unit", "feed = 'algae'")
ION_MEANS = _scored("lab_means", "masterid, sampledate, analytename, result, unit", "feed = 'ion'")
NUTRIENT_MEANS = _scored("nutrient_means", "masterid, sampledate, analytename, result, 'mg/l' AS unit")
HABITAT_MEANS = _scored("habitat_means", "masterid, sampledate, analytename, result")
FIELD_CHEMISTRY_MEANS = f"""
WITH {SCORES_CTE}, {LAB_CTE},
field_means AS (
  SELECT masterid, sampledate, analytename, result, 'primary' AS source FROM lab_means WHERE feed = 'field'
  UNION ALL
  SELECT masterid, sampledate, analytename, result, 'fallback' AS source FROM fallback_means
)
SELECT masterid, sampledate, analytename, result, source FROM field_means m
WHERE EXISTS (SELECT 1 FROM visits v WHERE v.masterid = m.masterid AND v.sampledate = m.sampledate)
"""

# Every scored event times every catalogue analyte, with the plausible visit mean or NULL.
OBSERVATIONS_CTE = f"""
analyte_units(analytename, unit) AS (VALUES {_UNITS}),
measurements AS (
  SELECT * FROM (
    SELECT masterid, sampledate, analytename, result FROM lab_means
    UNION ALL SELECT masterid, sampledate, analytename, result FROM fallback_means
    UNION ALL SELECT masterid, sampledate, analytename, result FROM nutrient_means
    UNION ALL SELECT masterid, sampledate, analytename, result FROM habitat_means
  )
  WHERE NOT coalesce((analytename = 'Temperature' AND result > 40)
                     OR (analytename = 'Dissolved Oxygen' AND result > 20)
                     OR (analytename = 'Phosphorus as P' AND result > 3)
                     OR (analytename = 'SpecificConductivity' AND (result > 20000 OR result < 10)), false)
),
observations AS (
  SELECT s.masterid, s.sampledate, s.fieldreplicate, s.collectionmethodcode, s.csci, a.analytename,
         u.unit, m.result
  FROM scores s
  CROSS JOIN (SELECT DISTINCT analytename FROM analyte_catalogue) a
  LEFT JOIN measurements m ON m.masterid = s.masterid AND m.sampledate = s.sampledate
                          AND m.analytename = a.analytename
  LEFT JOIN analyte_units u ON u.analytename = a.analytename
)"""

EVENT_OBSERVATIONS = f"""
WITH {SCORES_CTE}, {LAB_CTE}, {OBSERVATIONS_CTE}
SELECT masterid, sampledate, fieldreplicate, collectionmethodcode, csci, analytename, unit, result
FROM observations
"""

REPEATED_MEASUREMENTS = f"""
WITH {SCORES_CTE}, {LAB_CTE},
stage_rows AS (
  SELECT masterid, sampledate, analytename FROM lab_distinct
  UNION ALL SELECT masterid, sampledate, analytename FROM fallback_distinct
  UNION ALL SELECT masterid, sampledate, analytename FROM nutrient_rows
  UNION ALL SELECT masterid, sampledate, analytename FROM habitat_distinct
),
repeated AS (
  SELECT masterid, sampledate, analytename, count(*) AS n FROM stage_rows
  GROUP BY masterid, sampledate, analytename HAVING count(*) > 1
)
SELECT s.masterid, s.sampledate, s.fieldreplicate, s.collectionmethodcode, r.analytename, r.n
FROM scores s JOIN repeated r ON r.masterid = s.masterid AND r.sampledate = s.sampledate
"""

# Expected taxa of scored sites, with the location of the site's main station first.
TAXA_CTE = f"""
site_loc_pick AS (
  SELECT masterid, arg_min({{'lat': latitude, 'lon': longitude, 'county': county}},
                           (stationid <> masterid, stationid)) AS loc
  FROM stations WHERE masterid IS NOT NULL GROUP BY masterid
),
site_loc AS (
  SELECT masterid, loc.lat AS latitude, loc.lon AS longitude, loc.county AS county FROM site_loc_pick
),
taxa AS (
  SELECT DISTINCT st.masterid, t.otu, coalesce(t.captureprob, 0.0) AS captureprob
  FROM taxa_expectations t JOIN stations st ON t.stationcode = st.stationid
  WHERE st.masterid IS NOT NULL
    AND st.masterid NOT IN ({_PSEUDO})
    AND t.otu IS NOT NULL AND t.otu <> 'Unambiguous_NotAtRefCal'
    AND st.masterid IN (SELECT masterid FROM scores)
),
taxa_loc AS (
  SELECT t.*, l.latitude, l.longitude, l.county FROM taxa t LEFT JOIN site_loc l USING (masterid)
),
sites AS (
  SELECT l.masterid, l.latitude, l.longitude, l.county, st.huc, st.comid, st.stationname
  FROM (SELECT DISTINCT masterid, latitude, longitude, county FROM taxa_loc) l
  LEFT JOIN stations st ON st.masterid = l.masterid
       AND st.latitude IS NOT DISTINCT FROM l.latitude AND st.longitude IS NOT DISTINCT FROM l.longitude
       AND st.county IS NOT DISTINCT FROM l.county
)"""

SITE_TAXA = f"""
WITH {SCORES_CTE}, {TAXA_CTE}
SELECT masterid, otu, captureprob, latitude, longitude, county FROM taxa_loc
"""

SITE_TABLE = f"""
WITH {SCORES_CTE}, {TAXA_CTE}
SELECT masterid, latitude, longitude, county, huc, comid, stationname FROM sites
"""

FRACTION_CLASSES = """
SELECT analytename, fractionname,
  CASE WHEN coalesce(strpos(analytename, 'Dissolved') > 0, false) OR coalesce(strpos(fractionname, 'Dissolved') > 0, false) THEN 'dissolved'
       WHEN coalesce(strpos(analytename, 'Particulate') > 0, false) OR coalesce(strpos(fractionname, 'Particulate') > 0, false) THEN 'particulate'
       WHEN coalesce(strpos(analytename, 'Total') > 0, false) OR coalesce(strpos(fractionname, 'Total') > 0, false) THEN 'total'
       WHEN coalesce(strpos(analytename, 'Not Recorded') > 0, false) OR coalesce(strpos(fractionname, 'Not Recorded') > 0, false) THEN 'not recorded'
       WHEN coalesce(strpos(fractionname, 'None') > 0, false) THEN 'not recorded'
       ELSE 'error' END AS fraction_class,
  count(*) AS rows
FROM chemistry GROUP BY analytename, fractionname
"""

SITE_LOOKUPS = """
SELECT s.stationid, s.masterid, s.latitude, s.longitude, s.county, s.huc, s.comid, c.channel_engineering_class
FROM stations s
LEFT JOIN (SELECT * FROM channel_classes WHERE masterid IS NOT NULL) c ON c.masterid = s.masterid
WHERE s.masterid IS NOT NULL
"""

# Row counts of the five stored base tables.
BASE_TABLE_ROWS = f"""
WITH {SCORES_CTE}, {LAB_CTE}, {OBSERVATIONS_CTE}, {TAXA_CTE}
SELECT 'scores' AS table_name, count(*) AS rows FROM scores
UNION ALL SELECT 'observations', count(*) FROM observations
UNION ALL SELECT 'taxa', count(*) FROM taxa_loc
UNION ALL SELECT 'sites', count(*) FROM sites
UNION ALL SELECT 'classes', count(*) FROM channel_classes WHERE masterid IS NOT NULL
"""
