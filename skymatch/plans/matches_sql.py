"""SQL statement of the match table refresh, used to test it on DuckDB: both catalogs matched whole."""

from skymatch.plans.catalogs_sql import CURRENT_OBJECTS_CTE, band_pairs
from skymatch.plans.documents_sql import DOCUMENTS_UPSERT_MERGE_SQL
from skymatch.plans.tiles_sql import CURATE_TILE_CATALOG_SQL

MATCH_TABLE_REFRESH_SQL = f"""WITH {CURRENT_OBJECTS_CTE},
old_catalog AS ({CURATE_TILE_CATALOG_SQL}),
new_catalog AS ({DOCUMENTS_UPSERT_MERGE_SQL}),
{band_pairs("old_pairs", "objprobes", "oid", "old_catalog", "source_id", 2.0)},
{band_pairs("new_pairs", "objprobes", "oid", "new_catalog", "source_id", 2.0)}
SELECT coalesce(o.probe_key, n.probe_key) AS oid, coalesce(o.cat_key, n.cat_key) AS source_id,
  CASE WHEN o.probe_key IS NULL THEN 'new' WHEN n.probe_key IS NULL THEN 'dropped'
    WHEN o.ra <> n.ra OR o.dec <> n.dec THEN 'moved' ELSE 'same' END AS status,
  o.distance AS old_distance, n.distance AS new_distance
FROM old_pairs o FULL JOIN new_pairs n ON n.probe_key = o.probe_key AND n.cat_key = o.cat_key"""
