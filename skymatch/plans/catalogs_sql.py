"""SQL statements of the target and catalog-to-catalog jobs, used to test them on DuckDB.

Spatial statements use a Dec-band join and the exact distance, never the sky grid.
"""

from skymatch.plans.tiles_sql import TILE_ROWS_CTE
from skymatch.plans.uploads_sql import UPLOAD_CROSSMATCH_SQL, UPLOAD_PROBES_CTE, scale_sql, separation_sql
from skymatch.plans.zones_sql import ZONE_CATALOG_TO_SKY_TABLE_SQL

ZONE_CATALOG_CTE = """
catalog AS (
  SELECT DISTINCT source_id, ra, dec FROM zone_sources
  WHERE ra IS NOT NULL AND dec IS NOT NULL AND NOT isnan(ra) AND NOT isnan(dec))"""

CURRENT_OBJECTS_CTE = """
current AS (
  SELECT * FROM sky_objects QUALIFY row_number() OVER (PARTITION BY oid ORDER BY updated_at DESC) = 1),
objprobes AS (
  SELECT oid, loc.coordinates[1] + 180.0 AS ra, loc.coordinates[2] AS dec FROM current
  WHERE loc IS NOT NULL)"""


def band_pairs(
    name: str, probes: str, probe_key: str, cat: str, cat_key: str, radius: float, scaled: bool = True
) -> str:
    """Pairs within ``radius`` arcsec as a CTE, by a Dec band and the exact distance."""
    scale = scale_sql("p.dec") if scaled else "1.0"
    reach = radius * 1.01 / 3600.0 + 1e-6
    sep = separation_sql("p.ra", "p.dec", "c.ra", "c.dec")
    return f"""
{name} AS (
  SELECT p.{probe_key} AS probe_key, p.ra AS probe_ra, p.dec AS probe_dec, c.{cat_key} AS cat_key,
    c.ra, c.dec, {sep} / {scale} AS distance
  FROM {probes} p JOIN {cat} c ON c.dec BETWEEN p.dec - {reach} AND p.dec + {reach}
  WHERE {sep} / {scale} <= {radius})"""


TARGET_RADIUS_SWEEP_SQL = f"""WITH {ZONE_CATALOG_CTE},
{band_pairs("pairs", "sweep_targets", "target_id", "catalog", "source_id", 16.0)},
radii AS (SELECT unnest([1.0, 2.0, 4.0, 8.0, 16.0]) AS radius),
ranked AS (
  SELECT r.radius, q.*, row_number() OVER (PARTITION BY q.probe_key, r.radius ORDER BY q.distance, q.cat_key) AS rk
  FROM pairs q JOIN radii r ON q.distance <= r.radius)
SELECT probe_key AS target_id, radius, CAST(rk AS INTEGER) AS match_rank, cat_key AS source_id, ra, dec, distance
FROM ranked WHERE rk <= 3"""

CONE_SEARCH_SQL = f"""WITH {ZONE_CATALOG_CTE},
{band_pairs("pairs", "sweep_targets", "target_id", "catalog", "source_id", 10.0)}
SELECT probe_key AS target_id,
  CAST(row_number() OVER (PARTITION BY probe_key ORDER BY distance, cat_key) AS INTEGER) AS match_rank,
  cat_key AS source_id, ra, dec, distance
FROM pairs"""

CONE_SEARCH_WHERE_SQL = f"""WITH catalog AS (
  SELECT DISTINCT source_id, ra, dec FROM zone_sources
  WHERE ra IS NOT NULL AND dec IS NOT NULL AND w1mpro < 15 AND cc_flags = '0000'),
{band_pairs("pairs", "sweep_targets", "target_id", "catalog", "source_id", 16.0)}
SELECT * FROM (
  SELECT probe_key AS target_id,
    CAST(row_number() OVER (PARTITION BY probe_key ORDER BY distance, cat_key) AS INTEGER) AS match_rank,
    cat_key AS source_id, ra, dec, distance
  FROM pairs) WHERE match_rank <= 10"""

OBJECT_CONE_SEARCH_SQL = f"""WITH {CURRENT_OBJECTS_CTE},
{band_pairs("pairs", "sweep_targets", "target_id", "objprobes", "oid", 60.0)}
SELECT probe_key AS target_id,
  CAST(row_number() OVER (PARTITION BY probe_key ORDER BY distance, cat_key) AS INTEGER) AS match_rank,
  cat_key AS oid, ra, dec, distance
FROM pairs"""

OBJECTS_TO_CATALOG_CROSSMATCH_SQL = f"""WITH {ZONE_CATALOG_CTE}, {CURRENT_OBJECTS_CTE},
{band_pairs("pairs", "objprobes", "oid", "catalog", "source_id", 2.0)}
SELECT probe_key AS oid, cat_key AS source_id, probe_ra, probe_dec, ra, dec, distance FROM pairs"""

TILE_PROBES_CTE = f"""{TILE_ROWS_CTE},
tileprobes AS (SELECT source_id, ra, dec FROM tile_catalog WHERE ra IS NOT NULL AND dec IS NOT NULL)"""

TILE_TO_ZONE_CROSSMATCH_SQL = f"""WITH {TILE_PROBES_CTE}, {ZONE_CATALOG_CTE},
{band_pairs("pairs", "tileprobes", "source_id", "catalog", "source_id", 1.0)}
SELECT probe_key AS tile_id, cat_key AS zone_id, distance FROM pairs"""

ZONE_OVERLAP_SUMMARY_SQL = f"""WITH {TILE_PROBES_CTE}, {ZONE_CATALOG_CTE},
{band_pairs("pairs", "tileprobes", "source_id", "catalog", "source_id", 1.0)},
sources AS (SELECT DISTINCT zone, source_id FROM zone_sources)
SELECT zone, count(*) AS sources,
  count(*) FILTER (WHERE source_id IN (SELECT cat_key FROM pairs)) AS matched,
  count(*) FILTER (WHERE source_id NOT IN (SELECT cat_key FROM pairs)) AS unmatched
FROM sources GROUP BY zone"""

MUTUAL_BEST_MATCH_SQL = f"""WITH {TILE_PROBES_CTE}, {ZONE_CATALOG_CTE},
{band_pairs("pairs", "tileprobes", "source_id", "catalog", "source_id", 2.0)},
bt AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY probe_key ORDER BY distance, cat_key) = 1),
bz AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY cat_key ORDER BY distance, probe_key) = 1)
SELECT bt.probe_key AS tile_id, bt.cat_key AS zone_id, bt.distance
FROM bt JOIN bz ON bt.probe_key = bz.probe_key AND bt.cat_key = bz.cat_key"""

OBJECTS_NEAREST_COUNTERPART_SQL = f"""WITH {TILE_PROBES_CTE}, {CURRENT_OBJECTS_CTE},
{band_pairs("pairs", "objprobes", "oid", "tileprobes", "source_id", 2.0)}
SELECT probe_key AS oid, arg_min(cat_key, (distance, cat_key)) AS source_id, min(distance) AS distance,
  count(*) AS n_within
FROM pairs GROUP BY probe_key"""

CATALOG_CLOSE_PAIRS_SQL = f"""WITH {ZONE_CATALOG_CTE},
{band_pairs("pairs", "catalog", "source_id", "catalog", "source_id", 1.0, scaled=False)}
SELECT DISTINCT probe_key AS id_a, cat_key AS id_b, distance AS separation FROM pairs WHERE probe_key < cat_key"""


STORED_CATALOG_CONE_SEARCH_SQL = f"""WITH {TILE_ROWS_CTE},
{band_pairs("pairs", "sweep_targets", "target_id", "tile_catalog", "source_id", 10.0)}
SELECT probe_key AS target_id,
  CAST(row_number() OVER (PARTITION BY probe_key ORDER BY distance, cat_key) AS INTEGER) AS match_rank,
  distance, t.*
FROM pairs JOIN tile_catalog t ON t.source_id = cat_key"""

STORED_CATALOG_CROSSMATCH_SQL = f"""
SELECT m.upload_id, m.line_no, m.probe_ra, m.probe_dec, m.distance, s.*
FROM ({UPLOAD_CROSSMATCH_SQL}) m JOIN ({ZONE_CATALOG_TO_SKY_TABLE_SQL}) s ON s.source_id = CAST(m.source_id AS VARCHAR)"""


INFRARED_MASTER_CATALOG_SQL = f"""WITH {TILE_ROWS_CTE},
mutual AS ({MUTUAL_BEST_MATCH_SQL}),
zoned AS (SELECT DISTINCT * FROM zone_sources)
SELECT t.source_id AS tile_id, z.source_id AS zone_id,
  CASE WHEN t.source_id IS NULL THEN z.ra ELSE t.ra END AS ra,
  CASE WHEN t.source_id IS NULL THEN z.dec ELSE t.dec END AS dec,
  m.distance, t.w1mag, t.w2mag, z.w1mpro, z.w2mpro
FROM tile_catalog t LEFT JOIN mutual m ON m.tile_id = t.source_id FULL JOIN zoned z ON z.source_id = m.zone_id"""

# Tile sources carried along their proper motion to MJD 59762; token 120 is MeanObsMJD.
MOVED_TILE_CTE = f"""{TILE_ROWS_CTE},
epochs AS (
  SELECT t[2] AS source_id, TRY_CAST(t[120] AS DOUBLE) AS observed FROM src
  QUALIFY row_number() OVER (PARTITION BY t[2] ORDER BY file_name, line_no) = 1),
steps AS (
  SELECT c.source_id, c.ra, c.dec, radians(c.ra) AS a, radians(c.dec) AS d,
    radians(c.PMRA::DOUBLE / 3600) * (59762 - e.observed) / 365.25 AS east,
    radians(c.PMDec::DOUBLE / 3600) * (59762 - e.observed) / 365.25 AS north
  FROM tile_catalog c JOIN epochs e USING (source_id) WHERE c.ra IS NOT NULL AND c.dec IS NOT NULL),
vectors AS (
  SELECT *, cos(d) * cos(a) - east * sin(a) - north * sin(d) * cos(a) AS x,
    cos(d) * sin(a) + east * cos(a) - north * sin(d) * sin(a) AS y, sin(d) + north * cos(d) AS z
  FROM steps),
moved AS (
  SELECT source_id,
    CASE WHEN x IS NULL THEN ra WHEN atan2(y, x) < 0 THEN degrees(atan2(y, x)) + 360 ELSE degrees(atan2(y, x)) END AS ra,
    CASE WHEN x IS NULL THEN dec ELSE degrees(asin(z / sqrt(x * x + y * y + z * z))) END AS dec
  FROM vectors)"""

PROPER_MOTION_CROSSMATCH_SQL = f"""WITH {MOVED_TILE_CTE}, {CURRENT_OBJECTS_CTE},
{band_pairs("pairs", "objprobes", "oid", "moved", "source_id", 2.0)}
SELECT probe_key AS oid, cat_key AS source_id, ra, dec, distance FROM pairs"""

NAMED_CATALOG_CROSSMATCH_SQL = f"""WITH {UPLOAD_PROBES_CTE}, {TILE_PROBES_CTE}, {ZONE_CATALOG_CTE}, {CURRENT_OBJECTS_CTE},
named AS (
  SELECT 'catwise2020' AS name, source_id, ra, dec FROM tileprobes
  UNION ALL SELECT 'zone_sources', CAST(source_id AS VARCHAR), ra, dec FROM catalog
  UNION ALL SELECT 'sky_objects', CAST(oid AS VARCHAR), ra, dec FROM objprobes),
keyed AS (SELECT ra, dec, struct_pack(name := name, source_id := source_id) AS source FROM named),
lines_at AS (SELECT ra, dec, struct_pack(upload_id := upload_id, line_no := line_no) AS line FROM probes),
{band_pairs("pairs", "lines_at", "line", "keyed", "source", 8.0)}
SELECT cat_key.name AS catalog, probe_key.upload_id AS upload_id, probe_key.line_no AS line_no,
  cat_key.source_id AS source_id, ra, dec, distance
FROM pairs"""

_CHANCE_RADII = "(SELECT unnest([1.0, 2.0, 4.0, 8.0, 16.0])::DOUBLE AS radius)"

CHANCE_MATCH_RATE_SQL = f"""WITH {UPLOAD_PROBES_CTE}, {ZONE_CATALOG_CTE},
places AS (
  SELECT ra, dec, struct_pack(upload_id := upload_id, line_no := line_no, displaced := false) AS place FROM probes
  UNION ALL
  SELECT ra, CASE WHEN dec >= 0 THEN dec - 60.0 / 3600 ELSE dec + 60.0 / 3600 END,
    struct_pack(upload_id := upload_id, line_no := line_no, displaced := true) FROM probes),
{band_pairs("pairs", "places", "place", "catalog", "source_id", 16.0)},
nearest AS (SELECT probe_key AS place, min(distance) AS distance FROM pairs GROUP BY ALL),
counted AS (
  SELECT radius, (SELECT count(*) FROM probes) AS probes,
    count(*) FILTER (WHERE NOT place.displaced AND distance <= radius) AS matched_probes,
    count(*) FILTER (WHERE place.displaced AND distance <= radius) AS chance_probes
  FROM {_CHANCE_RADII} LEFT JOIN nearest ON true GROUP BY radius)
SELECT *, CASE WHEN matched_probes > 0 THEN chance_probes / matched_probes END AS chance_share FROM counted"""
