"""SQL statements of the tile jobs, used to test them on DuckDB over the input tables.

Token positions are written out as literal list indexes (1-based), following the tile
format's column order.
"""

# Data lines of ir_tile_lines with their whitespace tokens; source lines have 187 tokens.
TILE_TOKENS_CTE = r"""
tok AS (
  SELECT file_name, line_no, line, regexp_extract_all(line, '\S+') AS t
  FROM ir_tile_lines WHERE left(line, 1) NOT IN ('\', '|')),
src AS (SELECT * FROM tok WHERE len(t) = 187)
"""


def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


# The 16 kept measurements: name, token index (1-based) and type.
MEASUREMENT_SQL = ",\n    ".join(
    [
        f"{_int('t[37]')} AS w1flg",
        f"{_int('t[41]')} AS w2flg",
        "TRY_CAST(t[5] AS DECIMAL(13,4)) AS sigra",
        "TRY_CAST(t[6] AS DECIMAL(13,4)) AS sigdec",
        "TRY_CAST(t[128] AS DECIMAL(13,4)) AS sigPMRA",
        "TRY_CAST(t[129] AS DECIMAL(13,4)) AS sigPMDEC",
        "TRY_CAST(t[35] AS DECIMAL(10,3)) AS w1mag",
        "TRY_CAST(t[36] AS DECIMAL(10,3)) AS w1sigm",
        "TRY_CAST(t[39] AS DECIMAL(10,3)) AS w2mag",
        "TRY_CAST(t[40] AS DECIMAL(10,3)) AS w2sigm",
        "TRY_CAST(t[126] AS DECIMAL(15,5)) AS PMRA",
        "TRY_CAST(t[127] AS DECIMAL(15,5)) AS PMDec",
        "TRY_CAST(t[96] AS DECIMAL(17,5)) AS w1k",
        "TRY_CAST(t[107] AS DECIMAL(17,5)) AS w2k",
        "TRY_CAST(t[98] AS DECIMAL(8,2)) AS w1mlq",
        "TRY_CAST(t[109] AS DECIMAL(8,2)) AS w2mlq",
    ]
)

TILE_ROWS_CTE = f"""
{TILE_TOKENS_CTE},
tile_rows AS (
  SELECT file_name, line_no, t[2] AS source_id, t[1] AS source_name,
    CAST(TRY_CAST(t[3] AS DECIMAL(19,7)) AS DOUBLE) AS ra,
    CAST(TRY_CAST(t[4] AS DECIMAL(19,7)) AS DOUBLE) AS dec,
    {MEASUREMENT_SQL}
  FROM src),
tile_catalog AS (
  SELECT * EXCLUDE (file_name, line_no) FROM tile_rows
  QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY file_name, line_no) = 1)
"""

CURATE_TILE_CATALOG_SQL = f"WITH {TILE_ROWS_CTE} SELECT * FROM tile_catalog"

LANDING_TILE_INGEST_SQL = f"WITH {TILE_ROWS_CTE} SELECT * EXCLUDE (file_name, line_no), file_name, line_no FROM tile_rows"

TILE_FILES_TO_DOCUMENTS_SQL = f"""WITH {TILE_TOKENS_CTE}
SELECT t[2] AS _id, t[1] AS source_name,
  struct_pack(type := 'Point', coordinates := [
    CAST(TRY_CAST(t[3] AS DECIMAL(19,7)) AS DOUBLE) - 180.0,
    CAST(TRY_CAST(t[4] AS DECIMAL(19,7)) AS DOUBLE)]) AS loc,
  {MEASUREMENT_SQL}
FROM src"""

TILE_LINE_VALIDATION_SQL = rf"""WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM ir_tile_lines),
tok AS (
  SELECT file_name, line_no, regexp_extract_all(line, '\S+') AS t
  FROM lines WHERE left(line, 1) NOT IN ('\', '|')),
checked AS (
  SELECT file_name, line_no, CAST(len(t) AS INTEGER) AS tokens,
    CASE
      WHEN len(t) <> 187 THEN 'token_count'
      WHEN (t[3] <> 'null' AND NOT regexp_full_match(t[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
        OR (t[4] <> 'null' AND NOT regexp_full_match(t[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
        OR TRY_CAST(t[3] AS DOUBLE) < 0 OR TRY_CAST(t[3] AS DOUBLE) >= 360
        OR TRY_CAST(t[4] AS DOUBLE) < -90 OR TRY_CAST(t[4] AS DOUBLE) > 90 THEN 'bad_position'
      WHEN (TRY_CAST(t[35] AS DOUBLE) IS NOT NULL AND TRY_CAST(t[35] AS DECIMAL(10,3)) IS NULL)
        OR (TRY_CAST(t[36] AS DOUBLE) IS NOT NULL AND TRY_CAST(t[36] AS DECIMAL(10,3)) IS NULL)
        OR (TRY_CAST(t[39] AS DOUBLE) IS NOT NULL AND TRY_CAST(t[39] AS DECIMAL(10,3)) IS NULL)
        OR (TRY_CAST(t[40] AS DOUBLE) IS NOT NULL AND TRY_CAST(t[40] AS DECIMAL(10,3)) IS NULL)
        OR (TRY_CAST(t[5] AS DOUBLE) IS NOT NULL AND TRY_CAST(t[5] AS DECIMAL(13,4)) IS NULL)
        OR (TRY_CAST(t[6] AS DOUBLE) IS NOT NULL AND TRY_CAST(t[6] AS DECIMAL(13,4)) IS NULL) THEN 'overflow'
    END AS reason
  FROM tok)
SELECT * FROM checked WHERE reason IS NOT NULL"""

TILE_NULL_PROFILE_SQL = f"""WITH {TILE_TOKENS_CTE},
cols AS (
  SELECT * FROM (VALUES
    ('source_name', 1, 'string'), ('source_id', 2, 'string'), ('ra', 3, 'decimal(19,7)'),
    ('dec', 4, 'decimal(19,7)'), ('sigra', 5, 'decimal(13,4)'), ('sigdec', 6, 'decimal(13,4)'),
    ('w1mag', 35, 'decimal(10,3)'), ('w1sigm', 36, 'decimal(10,3)'), ('w1flg', 37, 'int'),
    ('w2mag', 39, 'decimal(10,3)'), ('w2sigm', 40, 'decimal(10,3)'), ('w2flg', 41, 'int'),
    ('PMRA', 126, 'decimal(15,5)'), ('PMDec', 127, 'decimal(15,5)'), ('sigPMRA', 128, 'decimal(13,4)'),
    ('sigPMDec', 129, 'decimal(13,4)'), ('w1k', 96, 'decimal(17,5)'), ('w2k', 107, 'decimal(17,5)'),
    ('w1mLQ', 98, 'decimal(8,2)'), ('w2mLQ', 109, 'decimal(8,2)')) AS v(column_name, pos, type)),
vals AS (SELECT c.column_name, c.type, s.t[c.pos] AS v FROM src s, cols c)
SELECT column_name, count(*) AS rows,
  count(*) FILTER (WHERE v = 'null') AS null_tokens,
  count(*) FILTER (WHERE v <> 'null' AND type <> 'string' AND (
    (type = 'int' AND NOT regexp_full_match(v, '[+-]?[0-9]+'))
    OR (type = 'decimal(19,7)' AND TRY_CAST(v AS DECIMAL(19,7)) IS NULL)
    OR (type = 'decimal(13,4)' AND TRY_CAST(v AS DECIMAL(13,4)) IS NULL)
    OR (type = 'decimal(10,3)' AND TRY_CAST(v AS DECIMAL(10,3)) IS NULL)
    OR (type = 'decimal(15,5)' AND TRY_CAST(v AS DECIMAL(15,5)) IS NULL)
    OR (type = 'decimal(17,5)' AND TRY_CAST(v AS DECIMAL(17,5)) IS NULL)
    OR (type = 'decimal(8,2)' AND TRY_CAST(v AS DECIMAL(8,2)) IS NULL))) AS cast_failures
FROM vals GROUP BY column_name"""
