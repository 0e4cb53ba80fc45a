"""SQL statements of the document jobs, used to test them on DuckDB."""

from skymatch.plans.tiles_sql import TILE_ROWS_CTE


def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def _f(name: str) -> str:
    return f"json_extract_string(j, '$.{name}')"


DOC_ROWS_CTE = f"""
parsed AS (
  SELECT file_name, line_no, j, coalesce(json_type(j) = 'OBJECT', false) AS valid
  FROM (SELECT *, CASE WHEN json_valid(doc) THEN CAST(doc AS JSON) END AS j FROM catalog_docs)),
docs AS (
  SELECT file_name, line_no,
    coalesce({_f('_id')}, {_f('source_id')}) AS source_id,
    {_f('source_name')} AS source_name,
    round(TRY_CAST(json_extract_string(j, '$.loc.coordinates[0]') AS DOUBLE) + 180.0, 7) AS ra,
    TRY_CAST(json_extract_string(j, '$.loc.coordinates[1]') AS DOUBLE) AS dec,
    {_int(_f('w1flg'))} AS w1flg, {_int(_f('w2flg'))} AS w2flg,
    TRY_CAST({_f('sigra')} AS DECIMAL(13,4)) AS sigra, TRY_CAST({_f('sigdec')} AS DECIMAL(13,4)) AS sigdec,
    TRY_CAST({_f('sigPMRA')} AS DECIMAL(13,4)) AS sigPMRA, TRY_CAST({_f('sigPMDEC')} AS DECIMAL(13,4)) AS sigPMDEC,
    TRY_CAST({_f('w1mag')} AS DECIMAL(10,3)) AS w1mag, TRY_CAST({_f('w1sigm')} AS DECIMAL(10,3)) AS w1sigm,
    TRY_CAST({_f('w2mag')} AS DECIMAL(10,3)) AS w2mag, TRY_CAST({_f('w2sigm')} AS DECIMAL(10,3)) AS w2sigm,
    TRY_CAST({_f('PMRA')} AS DECIMAL(15,5)) AS PMRA, TRY_CAST({_f('PMDec')} AS DECIMAL(15,5)) AS PMDec,
    TRY_CAST({_f('w1k')} AS DECIMAL(17,5)) AS w1k, TRY_CAST({_f('w2k')} AS DECIMAL(17,5)) AS w2k,
    TRY_CAST({_f('w1mlq')} AS DECIMAL(8,2)) AS w1mlq, TRY_CAST({_f('w2mlq')} AS DECIMAL(8,2)) AS w2mlq
  FROM parsed WHERE valid)
"""

DOCUMENTS_BULK_REPLACE_SQL = f"WITH {DOC_ROWS_CTE} SELECT * EXCLUDE (file_name, line_no) FROM docs"

DOCUMENTS_WHOLE_LOAD_SQL = """
WITH valid AS (
  SELECT CAST(doc AS JSON) AS j FROM catalog_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
SELECT replace(substr(fullkey, 3), '"', '') AS field,
  CASE t.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type,
  count(*) AS documents
FROM valid, json_tree(valid.j) t
WHERE t.key IS NOT NULL AND NOT contains(fullkey, '[')
GROUP BY ALL"""

DOCUMENT_VALIDATION_SQL = """
WITH parsed AS (
  SELECT file_name, line_no, j, coalesce(json_type(j) = 'OBJECT', false) AS valid
  FROM (SELECT *, CASE WHEN json_valid(doc) THEN CAST(doc AS JSON) END AS j FROM catalog_docs)),
checked AS (
  SELECT file_name, line_no,
    CASE
      WHEN NOT valid THEN 'corrupt'
      WHEN json_extract_string(j, '$._id') IS NULL AND json_extract_string(j, '$.source_id') IS NULL THEN 'no_key'
      WHEN json_extract_string(j, '$._id') IS NULL THEN 'legacy_key'
      WHEN json_extract(j, '$.loc') IS NULL
        OR coalesce(json_type(j, '$.loc.coordinates') <> 'ARRAY', true)
        OR json_array_length(j, '$.loc.coordinates') <> 2
        OR 'VARCHAR' IN (json_type(j, '$.loc.coordinates[0]'), json_type(j, '$.loc.coordinates[1]'))
        OR TRY_CAST(json_extract_string(j, '$.loc.coordinates[0]') AS DOUBLE) IS NULL
        OR TRY_CAST(json_extract_string(j, '$.loc.coordinates[1]') AS DOUBLE) IS NULL THEN 'no_loc'
      WHEN TRY_CAST(json_extract_string(j, '$.loc.coordinates[0]') AS DOUBLE) NOT BETWEEN -180 AND 180
        OR TRY_CAST(json_extract_string(j, '$.loc.coordinates[1]') AS DOUBLE) NOT BETWEEN -90 AND 90 THEN 'bad_loc'
    END AS reason
  FROM parsed)
SELECT * FROM checked WHERE reason IS NOT NULL"""

DOCUMENT_KEY_CONFLICTS_SQL = f"""WITH {DOC_ROWS_CTE},
keyed AS (SELECT * FROM docs WHERE source_id IS NOT NULL)
SELECT source_id, count(*) AS occurrences, count(DISTINCT file_name) AS files,
  count(DISTINCT (source_name, ra, dec, w1flg, w2flg, sigra, sigdec, sigPMRA, sigPMDEC, w1mag, w1sigm, w2mag,
    w2sigm, PMRA, PMDec, w1k, w2k, w1mlq, w2mlq)) > 1 AS conflicting,
  arg_min(file_name, (file_name, line_no)) AS first_file, arg_min(line_no, (file_name, line_no)) AS first_line
FROM keyed GROUP BY source_id HAVING count(*) > 1"""

NEW_DOCUMENT_ROWS_CTE = f"""{DOC_ROWS_CTE}, {TILE_ROWS_CTE},
firsts AS (
  SELECT * FROM docs WHERE source_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY file_name, line_no) = 1),
inserted AS (SELECT * FROM firsts WHERE source_id NOT IN (SELECT source_id FROM tile_catalog))"""

DOCUMENTS_INCREMENTAL_LOAD_SQL = f"""WITH {NEW_DOCUMENT_ROWS_CTE}
SELECT f.file_name, f.rows_read, coalesce(i.n, 0) AS rows_inserted
FROM (SELECT file_name, count(*) AS rows_read FROM catalog_docs GROUP BY file_name) f
LEFT JOIN (SELECT file_name, count(*) AS n FROM inserted GROUP BY file_name) i ON i.file_name = f.file_name"""

DOCUMENT_STREAM_APPEND_SQL = f"WITH {NEW_DOCUMENT_ROWS_CTE} SELECT * FROM inserted"

DOCUMENTS_UPSERT_MERGE_SQL = f"""WITH {DOC_ROWS_CTE}, {TILE_ROWS_CTE},
lasts AS (
  SELECT * EXCLUDE (file_name, line_no) FROM docs WHERE source_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT *, 'document' AS origin FROM lasts
UNION ALL
SELECT *, 'tile' AS origin FROM tile_catalog WHERE source_id NOT IN (SELECT source_id FROM lasts)"""

EXACT_POSITION_LOOKUP_SQL = f"""WITH {DOC_ROWS_CTE}, {TILE_ROWS_CTE}
SELECT d.file_name, d.line_no, d.source_id AS doc_id, t.source_id, t.ra, t.dec
FROM docs d JOIN tile_catalog t ON t.ra = d.ra AND t.dec = d.dec"""

_CHANGEABLE = (
    "source_name", "ra", "dec", "w1flg", "w2flg", "sigra", "sigdec", "sigPMRA", "sigPMDEC", "w1mag", "w1sigm",
    "w2mag", "w2sigm", "PMRA", "PMDec", "w1k", "w2k", "w1mlq", "w2mlq",
)
_DIFFERING = ", ".join(f"CASE WHEN t.{c} IS DISTINCT FROM d.{c} THEN '{c}' END" for c in _CHANGEABLE)

CATALOG_CHANGE_REPORT_SQL = f"""WITH {TILE_ROWS_CTE}, {DOC_ROWS_CTE},
delivered AS (
  SELECT * FROM docs WHERE source_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY file_name DESC, line_no DESC) = 1),
compared AS (
  SELECT coalesce(t.source_id, d.source_id) AS source_id, t.source_id IS NULL AS is_new, d.source_id IS NULL AS is_missing,
    list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) AS differing
  FROM tile_catalog t FULL JOIN delivered d ON d.source_id = t.source_id)
SELECT source_id,
  CASE WHEN is_new THEN 'new' WHEN is_missing THEN 'missing' WHEN len(differing) > 0 THEN 'changed' ELSE 'same' END AS status,
  CASE WHEN is_new OR is_missing THEN []::VARCHAR[] ELSE differing END AS changed_columns
FROM compared"""
