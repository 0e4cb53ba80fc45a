"""SQL statements of the photometry jobs, used to test them on DuckDB."""

from skymatch.plans.catalogs_sql import CURRENT_OBJECTS_CTE
from skymatch.plans.objects_sql import CLEAN_DETECTIONS_CTE
from skymatch.plans.uploads_sql import UPLOAD_PROBES_CTE, scale_sql, separation_sql

SUDDEN_BRIGHTNESS_CHANGES_SQL = f"""WITH {CLEAN_DETECTIONS_CTE},
good AS (SELECT * FROM clean WHERE catflags = 0 AND mag IS NOT NULL AND magerr > 0),
compared AS (
  SELECT d.candid, d.oid, d.fid, d.hmjd, d.mag, any_value(d.magerr) AS magerr, count(*) AS n_before,
    sum(e.mag / e.magerr ** 2) / sum(1 / e.magerr ** 2) AS mean_before, sum(1 / e.magerr ** 2) AS weights
  FROM good d JOIN good e ON e.oid = d.oid AND e.fid = d.fid AND d.hmjd - e.hmjd > 0 AND d.hmjd - e.hmjd <= 30
  GROUP BY d.candid, d.oid, d.fid, d.hmjd, d.mag)
SELECT candid, oid, fid, hmjd, mag, n_before, mean_before, mag - mean_before AS change,
  abs(mag - mean_before) / sqrt(magerr ** 2 + 1 / weights) AS significance
FROM compared WHERE abs(mag - mean_before) / sqrt(magerr ** 2 + 1 / weights) > 5"""

OBJECT_COLOUR_CURVES_SQL = f"""WITH {CLEAN_DETECTIONS_CTE},
good AS (SELECT * FROM clean WHERE catflags = 0 AND mag IS NOT NULL)
SELECT a.candid AS candid_1, b.candid AS candid_2, a.oid, a.hmjd, b.hmjd - a.hmjd AS gap, a.mag - b.mag AS colour,
  sqrt(a.magerr ** 2 + b.magerr ** 2) AS colour_err
FROM good a JOIN good b ON b.oid = a.oid AND a.fid = 1 AND b.fid = 2 AND abs(b.hmjd - a.hmjd) <= 0.5
QUALIFY row_number() OVER (PARTITION BY a.candid ORDER BY abs(b.hmjd - a.hmjd), b.hmjd, b.candid) = 1"""

_SEPARATION = f"{separation_sql('p.ra', 'p.dec', 'o.ra', 'o.dec')} / {scale_sql('p.dec')}"

UPLOAD_PHOTOMETRY_SQL = f"""WITH {UPLOAD_PROBES_CTE}, {CURRENT_OBJECTS_CTE}, {CLEAN_DETECTIONS_CTE},
found AS (
  SELECT p.upload_id, p.line_no, o.oid, {_SEPARATION} AS distance
  FROM probes p JOIN objprobes o ON o.dec BETWEEN p.dec - 0.0023 AND p.dec + 0.0023
  WHERE {_SEPARATION} <= 8)
SELECT f.upload_id, f.line_no, f.oid, f.distance, d.candid, d.fid, d.hmjd, d.mag, d.magerr, d.catflags
FROM found f JOIN clean d ON d.oid = f.oid"""
