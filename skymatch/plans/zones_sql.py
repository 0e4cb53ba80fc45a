"""SQL statements of the zoned-catalog jobs, used to test them on DuckDB."""

ZONE_RANGE_EXTRACT_SQL = """
SELECT zone, CAST(source_id AS VARCHAR) AS source_id, ra, dec FROM zone_sources
WHERE zone > 4 AND zone <= 8"""

ZONE_CATALOG_TO_DOCUMENTS_SQL = """
SELECT zone, CAST(source_id AS VARCHAR) AS _id,
  CASE WHEN ra IS NOT NULL AND dec IS NOT NULL
    THEN struct_pack(type := 'Point', coordinates := [ra - 180.0, dec]) END AS loc
FROM zone_sources WHERE zone > 0 AND zone <= 36"""

ZONE_CATALOG_TO_SKY_TABLE_SQL = """
SELECT CAST(source_id AS VARCHAR) AS source_id, ra, dec, w1mpro, w2mpro, cc_flags, ph_qual
FROM zone_sources
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY sigra + sigdec, ra) = 1"""

ZONE_PARTITION_COUNTS_SQL = """
SELECT zone, count(*) AS rows, count(DISTINCT source_id) AS sources,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM zone_sources d WHERE d.zone = z.zone)) AS repeated_rows,
  count(*) FILTER (WHERE w1mpro IS NULL) AS null_w1, count(*) FILTER (WHERE w2mpro IS NULL) AS null_w2,
  min(dec) AS dec_min, max(dec) AS dec_max
FROM zone_sources z GROUP BY zone"""

SKY_DENSITY_MAP_SQL = """
WITH s AS (SELECT DISTINCT source_id, ra, dec, w1mpro FROM zone_sources WHERE ra IS NOT NULL AND dec IS NOT NULL)
SELECT CAST(least(floor(dec), 89) AS INTEGER) AS dec_bin,
  CAST(CASE WHEN ra >= 360 THEN 0 ELSE floor(ra) END AS INTEGER) AS ra_bin,
  count(DISTINCT source_id) AS sources, avg(w1mpro) AS mean_w1mpro
FROM s GROUP BY 1, 2"""
