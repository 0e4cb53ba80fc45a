"""SQL statements of the survey jobs, used to test them on DuckDB.

Pairs come from a Dec band or from all rows and the exact distance, never from a grid.
"""

from skymatch.plans.tiles_sql import TILE_ROWS_CTE
from skymatch.plans.uploads_sql import UPLOAD_PROBES_CTE, scale_sql, separation_sql

_SEPARATION = """3600 * degrees(2 * asin(sqrt(sin(radians(z.dec - t.dec) / 2) ** 2
      + cos(radians(t.dec)) * cos(radians(z.dec)) * sin(radians(z.ra - t.ra) / 2) ** 2)))"""

POSITION_ERROR_CROSSMATCH_SQL = f"""WITH {TILE_ROWS_CTE},
z AS (SELECT DISTINCT source_id AS zone_id, ra, dec, sigra, sigdec FROM zone_sources),
near AS (
  SELECT t.source_id AS tile_id, z.zone_id, {_SEPARATION} AS separation,
    sqrt(CAST(t.sigra AS DOUBLE) ** 2 + z.sigra ** 2) AS sx, sqrt(CAST(t.sigdec AS DOUBLE) ** 2 + z.sigdec ** 2) AS sy,
    atan2(sin(radians(z.ra - t.ra)) * cos(radians(z.dec)),
      sin(radians(z.dec - t.dec)) + 2 * sin(radians(t.dec)) * cos(radians(z.dec)) * sin(radians(z.ra - t.ra) / 2) ** 2) AS phi
  FROM tile_catalog t JOIN z ON z.dec BETWEEN t.dec - 0.017 AND t.dec + 0.017),
measured AS (
  SELECT *, sqrt((separation * sin(phi) / sx) ** 2 + (separation * cos(phi) / sy) ** 2) AS deviation,
    greatest(count(*) FILTER (separation <= 60) OVER (PARTITION BY tile_id), 1) / (3600 * pi()) AS density
  FROM near)
SELECT tile_id, zone_id, separation, deviation, exp(-(deviation ** 2) / 2) / (2 * pi() * sx * sy * density) AS likelihood_ratio
FROM measured WHERE sx > 0 AND sy > 0 AND deviation <= 3"""

NEAREST_SOURCE_ANY_DISTANCE_SQL = f"""WITH {UPLOAD_PROBES_CTE},
pairs AS (
  SELECT p.upload_id, p.line_no, z.source_id, z.ra, z.dec,
    {separation_sql("p.ra", "p.dec", "z.ra", "z.dec")} / {scale_sql("p.dec")} AS distance
  FROM probes p CROSS JOIN zone_sources z)
SELECT upload_id, line_no, unnest(min({{'distance': distance, 'source_id': source_id, 'ra': ra, 'dec': dec}}))
FROM pairs GROUP BY upload_id, line_no"""

BALANCED_SKY_TILES_SQL = """WITH RECURSIVE
z AS (SELECT DISTINCT source_id, CASE WHEN ra >= 360 THEN ra - 360 ELSE ra END AS ra, dec FROM zone_sources),
tiles AS (
  SELECT source_id, ra, dec, 0 AS level, 0.0::DOUBLE AS ra_min, 360.0::DOUBLE AS ra_max, -90.0::DOUBLE AS dec_min, 90.0::DOUBLE AS dec_max,
    count(*) OVER () AS sources
  FROM z
  UNION ALL
  SELECT *, count(*) OVER (PARTITION BY ra_min, dec_min) FROM (
    SELECT source_id, ra, dec, level + 1,
      CASE WHEN ra >= (ra_min + ra_max) / 2 THEN (ra_min + ra_max) / 2 ELSE ra_min END AS ra_min,
      CASE WHEN ra >= (ra_min + ra_max) / 2 THEN ra_max ELSE (ra_min + ra_max) / 2 END AS ra_max,
      CASE WHEN dec >= (dec_min + dec_max) / 2 THEN (dec_min + dec_max) / 2 ELSE dec_min END AS dec_min,
      CASE WHEN dec >= (dec_min + dec_max) / 2 THEN dec_max ELSE (dec_min + dec_max) / 2 END AS dec_max
    FROM tiles WHERE sources > 200 AND level < 20))
SELECT DISTINCT level, ra_min, ra_max, dec_min, dec_max, sources FROM tiles WHERE sources <= 200 OR level = 20"""

CATALOG_IDS_SQL = f"""WITH {TILE_ROWS_CTE}
SELECT 'ir_tile_lines' AS catalog, source_id AS id FROM tile_rows
UNION SELECT 'catalog_docs', coalesce(json_extract_string(doc, '$._id'), json_extract_string(doc, '$.source_id')) FROM catalog_docs WHERE json_valid(doc)
UNION SELECT 'zone_sources', source_id::VARCHAR FROM zone_sources
UNION SELECT 'sky_objects', oid::VARCHAR FROM sky_objects
UNION SELECT 'detections', oid::VARCHAR FROM detections"""
