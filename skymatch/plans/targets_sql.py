"""SQL statements of the target-list and inventory jobs, used to test them on DuckDB."""

_NUM = r"([0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_SEP = r"(?::|\s+)"

# Sexagesimal target rows with their parts, degrees and first failing check.
SEXAGESIMAL_CTE = rf"""
texts AS (
  SELECT list_id, row_no, ra_text, dec_text,
    regexp_replace(ra_text, '^\s+|\s+$', '', 'g') AS rt,
    regexp_replace(dec_text, '^\s+|\s+$', '', 'g') AS dt
  FROM sexa_targets),
parts AS (
  SELECT *,
    regexp_full_match(rt, '{_NUM}{_SEP}{_NUM}{_SEP}{_NUM}') AS ra_ok,
    regexp_full_match(dt, '([+-]?){_NUM}{_SEP}{_NUM}{_SEP}{_NUM}') AS dec_ok,
    TRY_CAST(regexp_extract(rt, '^{_NUM}{_SEP}{_NUM}{_SEP}{_NUM}$', 1) AS DOUBLE) AS h,
    TRY_CAST(regexp_extract(rt, '^{_NUM}{_SEP}{_NUM}{_SEP}{_NUM}$', 2) AS DOUBLE) AS rm,
    TRY_CAST(regexp_extract(rt, '^{_NUM}{_SEP}{_NUM}{_SEP}{_NUM}$', 3) AS DOUBLE) AS rs,
    CASE WHEN regexp_extract(dt, '^([+-]?){_NUM}{_SEP}{_NUM}{_SEP}{_NUM}$', 1) = '-' THEN -1.0 ELSE 1.0 END AS sgn,
    TRY_CAST(regexp_extract(dt, '^([+-]?){_NUM}{_SEP}{_NUM}{_SEP}{_NUM}$', 2) AS DOUBLE) AS d,
    TRY_CAST(regexp_extract(dt, '^([+-]?){_NUM}{_SEP}{_NUM}{_SEP}{_NUM}$', 3) AS DOUBLE) AS dm,
    TRY_CAST(regexp_extract(dt, '^([+-]?){_NUM}{_SEP}{_NUM}{_SEP}{_NUM}$', 4) AS DOUBLE) AS ds
  FROM texts),
converted AS (
  SELECT *, 15.0 * (h + rm / 60.0 + rs / 3600.0) AS ra, sgn * (d + dm / 60.0 + ds / 3600.0) AS dec,
    CASE
      WHEN ra_text IS NULL OR dec_text IS NULL THEN 'null'
      WHEN NOT coalesce(ra_ok, false) OR NOT coalesce(dec_ok, false) THEN 'parts'
      WHEN h < 0 OR h >= 24 OR rm < 0 OR rm >= 60 OR rs < 0 OR rs >= 60 OR dm < 0 OR dm >= 60 OR ds < 0 OR ds >= 60
        OR abs(sgn * (d + dm / 60.0 + ds / 3600.0)) > 90 THEN 'range'
      ELSE 'ok' END AS status
  FROM parts)
"""

SEXAGESIMAL_LISTS_TO_DEGREES_SQL = f"WITH {SEXAGESIMAL_CTE} SELECT list_id, row_no, ra, dec FROM converted WHERE status = 'ok'"

SEXAGESIMAL_REJECTS_SQL = f"""WITH {SEXAGESIMAL_CTE}
SELECT list_id, row_no, ra_text, dec_text, status AS reason FROM converted WHERE status <> 'ok'"""

CATALOG_INVENTORY_SQL = """
SELECT 'zone_sources' AS catalog, count(*) AS count FROM zone_sources
UNION ALL SELECT 'sky_objects', count(*) FROM sky_objects
UNION ALL SELECT 'detections', count(*) FROM detections
UNION ALL SELECT 'catalog_docs', count(*) FROM catalog_docs"""
