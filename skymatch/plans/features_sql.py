"""SQL statements of the classifier features, used to test them on DuckDB."""

from skymatch.plans.catalogs_sql import CURRENT_OBJECTS_CTE, ZONE_CATALOG_CTE, band_pairs
from skymatch.plans.objects_sql import CLEAN_DETECTIONS_CTE

COUNTERPARTS_CTE = f"""{ZONE_CATALOG_CTE}, {CURRENT_OBJECTS_CTE},
{band_pairs("pairs", "objprobes", "oid", "catalog", "source_id", 2.0)},
counterparts AS (
  SELECT n.probe_key AS oid, n.cat_key AS ir_id, n.distance AS ir_distance, z.w1mpro, z.w2mpro, z.w3mpro
  FROM (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY probe_key ORDER BY distance, cat_key) = 1) n
  JOIN (SELECT DISTINCT * FROM zone_sources) z ON z.source_id = n.cat_key)"""

DETECTION_STREAM_ENRICHMENT_SQL = f"""WITH {COUNTERPARTS_CTE}, {CLEAN_DETECTIONS_CTE}
SELECT d.*, c.ir_id, c.ir_distance, c.w1mpro, c.w2mpro FROM clean d LEFT JOIN counterparts c ON c.oid = d.oid"""

_PER_FILTER = ", ".join(
    f"count(mag) FILTER (WHERE fid = {f}) AS n_{f}, avg(mag) FILTER (WHERE fid = {f}) AS mean_{f},"
    f" stddev_samp(mag) FILTER (WHERE fid = {f}) AS std_{f}"
    for f in (1, 2, 3)
)

OBJECT_FEATURE_TABLE_SQL = f"""WITH {COUNTERPARTS_CTE}, {CLEAN_DETECTIONS_CTE},
photometry AS (SELECT oid, {_PER_FILTER} FROM clean WHERE catflags = 0 AND mag IS NOT NULL GROUP BY oid)
SELECT o.oid, coalesce(n_1, 0) AS n_1, mean_1, std_1, coalesce(n_2, 0) AS n_2, mean_2, std_2,
  coalesce(n_3, 0) AS n_3, mean_3, std_3, ir_id, ir_distance, w1mpro, w1mpro - w2mpro AS w1_w2, w2mpro - w3mpro AS w2_w3
FROM current o LEFT JOIN photometry p ON p.oid = o.oid LEFT JOIN counterparts c ON c.oid = o.oid"""
