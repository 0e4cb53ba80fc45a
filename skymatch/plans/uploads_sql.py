"""Grid-free SQL statements of the upload jobs, used to test them.

Each statement runs on DuckDB over the input tables registered as views under their names.
The spatial statements use a plain Dec-band join and the exact distance, never the sky
grid, so a covering mistake in the grid cannot cancel out.
"""

# Good probe lines of probe_uploads, with the rules of read_position_uploads.
UPLOAD_PROBES_CTE = r"""
lines AS (
  SELECT upload_id, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text
  FROM probe_uploads),
fields AS (
  SELECT upload_id, line_no, text, string_split(text, ',') AS parts FROM lines),
typed AS (
  SELECT upload_id, line_no, text, len(parts) AS nparts,
    regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS ra_txt,
    regexp_replace(coalesce(parts[2], ''), '^\s+|\s+$', '', 'g') AS dec_txt
  FROM fields),
classified AS (
  SELECT *, TRY_CAST(ra_txt AS DOUBLE) AS ra, TRY_CAST(dec_txt AS DOUBLE) AS dec,
    CASE
      WHEN text = '' THEN 'blank'
      WHEN contains(text, 'ra') OR contains(text, 'dec') THEN 'header'
      WHEN nparts < 2 THEN 'fields'
      WHEN NOT regexp_full_match(ra_txt, '(?i)[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf(?:inity)?)')
        OR NOT regexp_full_match(dec_txt, '(?i)[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf(?:inity)?)')
        THEN 'not_number'
      WHEN NOT isfinite(TRY_CAST(ra_txt AS DOUBLE)) OR NOT isfinite(TRY_CAST(dec_txt AS DOUBLE)) THEN 'not_finite'
      WHEN TRY_CAST(ra_txt AS DOUBLE) < 0 OR TRY_CAST(ra_txt AS DOUBLE) > 360 THEN 'ra_range'
      WHEN TRY_CAST(dec_txt AS DOUBLE) < -90 OR TRY_CAST(dec_txt AS DOUBLE) > 90 THEN 'dec_range'
      ELSE 'ok' END AS status
  FROM typed),
probes AS (
  SELECT upload_id, line_no, ra, dec FROM classified WHERE status = 'ok')
"""

# Distinct catalog rows with a position.
ZONE_CATALOG_CTE = """
catalog AS (
  SELECT DISTINCT source_id, ra, dec FROM zone_sources
  WHERE ra IS NOT NULL AND dec IS NOT NULL AND NOT isnan(ra) AND NOT isnan(dec))
"""


def separation_sql(ra1: str, dec1: str, ra2: str, dec2: str) -> str:
    """Haversine separation in arcsec, as SQL text."""
    return (
        f"degrees(2 * asin(sqrt(least(1.0, pow(sin(radians({dec2} - {dec1}) / 2), 2)"
        f" + cos(radians({dec1})) * cos(radians({dec2})) * pow(sin(radians({ra2} - {ra1}) / 2), 2))))) * 3600.0"
    )


def scale_sql(dec: str) -> str:
    """The service's radius scale f at Dec ``dec``, as SQL text."""
    return f"(0.99339085 / pow(1.0 - 0.00669438 * pow(sin(radians({dec})), 2), 1.5))"


def pairs_cte(radius: float, scaled: bool = True, probe_ra: str = "p.ra") -> str:
    """Probe-catalog pairs within ``radius`` by a Dec-band join and the exact distance."""
    scale = scale_sql("p.dec") if scaled else "1.0"
    reach = radius * 1.01 / 3600.0 + 1e-6
    return f"""
pairs AS (
  SELECT p.upload_id, p.line_no, p.ra AS probe_ra, p.dec AS probe_dec, c.source_id, c.ra, c.dec,
    {separation_sql(probe_ra, "p.dec", "c.ra", "c.dec")} / {scale} AS distance
  FROM probes p JOIN catalog c ON c.dec BETWEEN p.dec - {reach} AND p.dec + {reach}
  WHERE {separation_sql(probe_ra, "p.dec", "c.ra", "c.dec")} / {scale} <= {radius})
"""


READ_POSITION_UPLOADS_SQL = f"WITH {UPLOAD_PROBES_CTE} SELECT * FROM probes"

UPLOAD_LINE_REJECTS_SQL = f"""WITH {UPLOAD_PROBES_CTE}
SELECT upload_id, line_no, text AS line, status AS reason FROM classified
WHERE status NOT IN ('ok', 'blank', 'header')"""

UPLOAD_CROSSMATCH_SQL = f"WITH {UPLOAD_PROBES_CTE}, {ZONE_CATALOG_CTE}, {pairs_cte(8.0)} SELECT * FROM pairs"

CROSSMATCH_TRUE_ANGLE_SQL = (
    f"WITH {UPLOAD_PROBES_CTE}, {ZONE_CATALOG_CTE}, {pairs_cte(8.0, scaled=False)} SELECT * FROM pairs"
)

CROSSMATCH_LEGACY_FRAME_SQL = f"""WITH {UPLOAD_PROBES_CTE}, {ZONE_CATALOG_CTE},
{pairs_cte(8.0, probe_ra="((p.ra + 180) % 360)")}
SELECT *, (probe_ra + 180) % 360 AS search_ra FROM pairs"""

BATCH_CROSSMATCH_TO_FILE_SQL = f"""WITH {UPLOAD_PROBES_CTE}, {ZONE_CATALOG_CTE}, {pairs_cte(8.0)}
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY upload_id, line_no ORDER BY distance, source_id) AS INT)
    AS match_rank FROM pairs)
WHERE match_rank <= 10"""

UNMATCHED_PROBES_SQL = f"""WITH {UPLOAD_PROBES_CTE}, {ZONE_CATALOG_CTE}, {pairs_cte(8.0)}
SELECT p.upload_id, p.line_no, p.ra, p.dec FROM probes p
WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.upload_id = p.upload_id AND q.line_no = p.line_no)"""

UPLOAD_MATCH_SUMMARY_SQL = f"""WITH {UPLOAD_PROBES_CTE}, {ZONE_CATALOG_CTE}, {pairs_cte(8.0)}
SELECT u.upload_id,
  (SELECT count(*) FROM probes p WHERE p.upload_id = u.upload_id) AS probes,
  (SELECT count(DISTINCT line_no) FROM pairs q WHERE q.upload_id = u.upload_id) AS matched_probes,
  (SELECT count(*) FROM pairs q WHERE q.upload_id = u.upload_id) AS num_objs
FROM (SELECT DISTINCT upload_id FROM probe_uploads) u"""

UPLOAD_PROBE_REPEATS_SQL = f"""WITH {UPLOAD_PROBES_CTE}
SELECT upload_id, ra, dec, count(*) AS occurrences, min(line_no) AS first_line
FROM probes GROUP BY upload_id, ra, dec HAVING count(*) > 1"""

SWEEP_MATCH_COUNTS_SQL = f"""WITH {UPLOAD_PROBES_CTE}, {ZONE_CATALOG_CTE}, {pairs_cte(16.0)},
radii AS (SELECT unnest([1.0, 2.0, 4.0, 8.0, 16.0]) AS radius)
SELECT radius,
  (SELECT count(*) FROM pairs WHERE distance <= radius) AS pairs,
  (SELECT count(DISTINCT (upload_id, line_no)) FROM pairs WHERE distance <= radius) AS matched_probes,
  (SELECT count(DISTINCT (upload_id, line_no)) FROM pairs WHERE distance <= radius) AS nearest_only
FROM radii"""

CROSSMATCH_QUALITY_FILTERED_SQL = f"""WITH {UPLOAD_PROBES_CTE},
catalog AS (
  SELECT DISTINCT source_id, ra, dec FROM zone_sources
  WHERE ra IS NOT NULL AND dec IS NOT NULL
    AND cc_flags = '0000' AND ext_flg = 0 AND starts_with(ph_qual, 'A')),
{pairs_cte(8.0)}
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY upload_id, line_no ORDER BY distance, source_id) AS INT)
    AS match_rank FROM pairs)
WHERE match_rank <= 3"""

UPLOAD_CROSSMATCH_LIMITED_SQL = f"""WITH {UPLOAD_PROBES_CTE}, {ZONE_CATALOG_CTE}, {pairs_cte(8.0)},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY upload_id, line_no ORDER BY distance, source_id) AS INT)
    AS match_rank FROM pairs),
ks AS (SELECT unnest([3, 0, -2]) AS k)
SELECT CAST(k AS INT) AS k, upload_id, line_no, match_rank, source_id, distance
FROM ranked, ks WHERE k = 0 OR match_rank <= abs(k)"""
