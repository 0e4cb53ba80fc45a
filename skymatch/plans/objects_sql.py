"""SQL statements of the object and detection jobs, used to test them on DuckDB."""

CURRENT_CTE = """
current AS (
  SELECT * FROM sky_objects QUALIFY row_number() OVER (PARTITION BY oid ORDER BY updated_at DESC) = 1)"""

CLEAN_DETECTIONS_CTE = """
clean AS (SELECT DISTINCT * FROM detections)"""

OBJECT_LATEST_VERSION_SQL = f"""WITH {CURRENT_CTE}
SELECT c.*, (SELECT count(DISTINCT updated_at) FROM sky_objects s WHERE s.oid = c.oid) AS versions
FROM current c"""

OBJECT_UPSERT_STREAM_SQL = f"WITH {CURRENT_CTE} SELECT * FROM current"

OBJECT_STORE_BUILD_SQL = """
SELECT *, loc.coordinates[1] + 180.0 AS ra, loc.coordinates[2] AS dec FROM sky_objects"""

OBJECT_POSITIONS_TO_DOCUMENTS_SQL = f"""WITH {CURRENT_CTE}
SELECT CAST(oid AS VARCHAR) AS _id, loc FROM current WHERE loc IS NOT NULL"""

OBJECT_ATTRIBUTE_LOOKUP_SQL = f"""WITH {CURRENT_CTE}
SELECT oid, field, epochs, source_id, updated_at FROM current WHERE fid = 1 AND epochs >= 100"""

FIELD_OBJECT_COUNTS_SQL = f"""WITH {CURRENT_CTE},
grid AS (SELECT f.field, x.fid FROM survey_fields f JOIN (SELECT unnest([1, 2, 3]) AS fid) x ON true),
known AS (
  SELECT g.field, g.fid, count(c.oid) AS objects FROM grid g
  LEFT JOIN current c ON c.field = g.field AND c.fid = g.fid GROUP BY g.field, g.fid),
unknown AS (
  SELECT CAST(NULL AS INTEGER) AS field, fid, count(*) AS objects FROM current
  WHERE field IS NULL OR field NOT IN (SELECT field FROM survey_fields) GROUP BY fid)
SELECT * FROM known UNION ALL SELECT * FROM unknown"""

DETECTION_DEDUP_SQL = f"WITH {CLEAN_DETECTIONS_CTE} SELECT * FROM clean"

LATE_DETECTIONS_SQL = f"""WITH {CLEAN_DETECTIONS_CTE}
SELECT candid, oid, hmjd, received_at,
  (epoch_us(received_at) / 1e6 - (hmjd - 40587.0) * 86400.0) / 86400.0 AS delay_days
FROM clean WHERE (epoch_us(received_at) / 1e6 - (hmjd - 40587.0) * 86400.0) / 86400.0 > 1"""

ORPHAN_DETECTIONS_SQL = f"""WITH {CLEAN_DETECTIONS_CTE}
SELECT oid, count(*) AS n_detections, min(received_at) AS first_received, max(received_at) AS last_received
FROM clean WHERE oid NOT IN (SELECT oid FROM sky_objects WHERE oid IS NOT NULL) GROUP BY oid"""

OBJECT_DETECTION_STATS_SQL = f"""WITH {CLEAN_DETECTIONS_CTE}
SELECT oid, fid,
  count(*) FILTER (WHERE catflags = 0 AND mag IS NOT NULL) AS n_good, count(*) AS n_all,
  avg(mag) FILTER (WHERE catflags = 0 AND mag IS NOT NULL) AS mean_mag,
  stddev_samp(mag) FILTER (WHERE catflags = 0 AND mag IS NOT NULL) AS std_mag,
  min(mag) FILTER (WHERE catflags = 0 AND mag IS NOT NULL) AS min_mag,
  max(mag) FILTER (WHERE catflags = 0 AND mag IS NOT NULL) AS max_mag,
  min(hmjd) FILTER (WHERE catflags = 0 AND mag IS NOT NULL) AS first_hmjd,
  max(hmjd) FILTER (WHERE catflags = 0 AND mag IS NOT NULL) AS last_hmjd
FROM clean GROUP BY oid, fid HAVING count(*) FILTER (WHERE catflags = 0 AND mag IS NOT NULL) > 0"""

VARIABILITY_CANDIDATES_SQL = f"""WITH {CLEAN_DETECTIONS_CTE},
good AS (SELECT * FROM clean WHERE catflags = 0 AND mag IS NOT NULL AND magerr IS NOT NULL AND magerr > 0),
wm AS (
  SELECT oid, fid, count(*) AS n, sum(mag / (magerr * magerr)) / sum(1 / (magerr * magerr)) AS weighted_mean
  FROM good GROUP BY oid, fid HAVING count(*) >= 10),
chi AS (
  SELECT w.oid, w.fid, w.n, w.weighted_mean,
    sum(pow((g.mag - w.weighted_mean) / g.magerr, 2)) / (w.n - 1) AS chi2_red
  FROM wm w JOIN good g ON g.oid = w.oid AND g.fid = w.fid GROUP BY w.oid, w.fid, w.n, w.weighted_mean)
SELECT * FROM chi WHERE chi2_red > 3"""

OBJECT_LIGHTCURVES_SQL = f"""WITH {CLEAN_DETECTIONS_CTE}
SELECT oid, fid, count(*) AS n_points, min(hmjd) AS first_hmjd, max(hmjd) AS last_hmjd,
  list(struct_pack(hmjd := hmjd, mag := mag, magerr := magerr, catflags := catflags) ORDER BY hmjd, candid) AS points
FROM clean GROUP BY oid, fid"""

EPOCHS_RECONCILIATION_SQL = f"""WITH {CURRENT_CTE}, {CLEAN_DETECTIONS_CTE},
held AS (SELECT oid, count(DISTINCT candid) AS held FROM clean GROUP BY oid)
SELECT c.oid, c.epochs, coalesce(h.held, 0) AS held, coalesce(h.held, 0) - c.epochs AS difference
FROM current c LEFT JOIN held h ON h.oid = c.oid WHERE c.epochs <> coalesce(h.held, 0)"""

DETECTIONS_BY_FIELD_NIGHT_SQL = f"""WITH {CURRENT_CTE}, {CLEAN_DETECTIONS_CTE}
SELECT c.field, CAST(floor(d.hmjd) AS INTEGER) AS night, count(DISTINCT d.candid) AS detections,
  count(DISTINCT d.oid) AS objects
FROM clean d LEFT JOIN current c ON c.oid = d.oid GROUP BY 1, 2"""

DETECTION_RANGE_QUERY_SQL = f"""WITH {CLEAN_DETECTIONS_CTE}
SELECT * FROM clean WHERE hmjd >= 59000 AND hmjd < 59030 AND catflags = 0 AND mag >= 14 AND mag <= 17"""

DETECTION_STREAM_NIGHTLY_COUNTS_SQL = f"""WITH {CLEAN_DETECTIONS_CTE}
SELECT CAST(floor(hmjd) AS INTEGER) AS night, fid, count(DISTINCT candid) AS detections,
  count(DISTINCT oid) AS objects, count(DISTINCT candid) FILTER (WHERE catflags <> 0) AS bad
FROM clean GROUP BY 1, 2"""

DETECTION_ARRIVAL_RATE_SQL = """
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS rows, count(DISTINCT candid) AS distinct_candid,
  count(*) FILTER (WHERE (epoch_us(received_at) / 1e6 - (hmjd - 40587.0) * 86400.0) / 86400.0 > 1) AS late_rows
FROM detections GROUP BY 1"""

OBJECT_DETECTION_RANGE_EXPORT_SQL = f"""WITH {CURRENT_CTE}, {CLEAN_DETECTIONS_CTE}
SELECT d.oid, d.candid, d.fid, d.hmjd, d.mag, d.magerr, d.clrcoeff, d.catflags, d.received_at,
  c.source_id, c.epochs, c.field, c.loc
FROM clean d JOIN current c ON c.oid = d.oid
WHERE d.oid >= 520000000000000 AND d.oid < 520000000100000"""

ATTRIBUTE_STORE_BUILD_SQL = "SELECT * FROM detections"

DETECTION_OBJECT_STREAM_JOIN_SQL = f"""WITH {CURRENT_CTE}, {CLEAN_DETECTIONS_CTE}
SELECT d.*, o.source_id, o.epochs, o.field, o.loc, o.updated_at FROM clean d JOIN current o ON o.oid = d.oid"""
