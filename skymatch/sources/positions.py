"""Position lists: comma-separated degrees (probe uploads) and sexagesimal target lists.

Parsing is a chain of native string expressions - trim, substring tests, ``split`` and a
regular-expression check before ``try_cast`` - so a file of any size is parsed in parallel
inside whole-stage code generation. Every line is classified once; probes and rejects are
two filters of the same classification.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal floating-point literal, or nan / inf / infinity in any case, with optional sign.
FLOAT_LITERAL = r"(?i)^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf(?:inity)?)$"

# Reasons a non-blank, non-header probe line is rejected, in the order they are tested.
PROBE_REJECT_REASONS = ("fields", "not_number", "not_finite", "ra_range", "dec_range")

STATUS_OK = "ok"
STATUS_BLANK = "blank"
STATUS_HEADER = "header"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, carriage returns and tabs included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def classify_position_lines(
    lines: DataFrame, line_col: str = "line", header: str = "substring", line_no_col: str = "line_no"
) -> DataFrame:
    """Add ``text`` (the trimmed line), ``ra``, ``dec`` and ``status`` to each line.

    ``status`` is ``ok``, ``blank``, ``header`` or a reject reason. With
    ``header="substring"`` any line containing ``ra`` or ``dec`` (case-sensitive) is a
    header, as the service's parser treats it, so a data line naming "Hydra" is skipped.
    ``header="first_line"`` skips only line 1 of each file (``line_no_col``), for files
    with text columns; ``header="none"`` skips no line as a header.
    """
    text = strip_ws(F.col(line_col))
    parts = F.split(text, ",")
    ra_txt = strip_ws(F.get(parts, 0))
    dec_txt = strip_ws(F.get(parts, 1))
    ra = ra_txt.try_cast("double")
    dec = dec_txt.try_cast("double")
    if header == "substring":
        is_header = text.contains("ra") | text.contains("dec")
    elif header == "first_line":
        is_header = F.col(line_no_col) == 1
    elif header == "none":
        is_header = F.lit(False)
    else:
        raise ValueError("header must be 'substring', 'first_line' or 'none'")
    status = (
        F.when(text == "", F.lit(STATUS_BLANK))
        .when(is_header, F.lit(STATUS_HEADER))
        .when(F.size(parts) < 2, F.lit("fields"))
        .when(~ra_txt.rlike(FLOAT_LITERAL) | ~dec_txt.rlike(FLOAT_LITERAL), F.lit("not_number"))
        .when(~_finite(ra) | ~_finite(dec), F.lit("not_finite"))
        .when((ra < 0.0) | (ra > 360.0), F.lit("ra_range"))
        .when((dec < -90.0) | (dec > 90.0), F.lit("dec_range"))
        .otherwise(F.lit(STATUS_OK))
    )
    rest = [c for c in lines.columns if c not in ("text", "ra", "dec", "status")]
    return lines.select(*rest, text.alias("text"), ra.alias("ra"), dec.alias("dec"), status.alias("status"))


def parse_positions(
    lines: DataFrame,
    keys: Sequence[str] = ("upload_id", "line_no"),
    line_col: str = "line",
    header: str = "substring",
    frame: str = "ra",
) -> DataFrame:
    """Typed probes ``(*keys, ra, dec)`` from the good lines; order and repeats are kept.

    ``frame="lon"`` reads the first field as the stored longitude (true RA minus 180).
    """
    c = classify_position_lines(lines, line_col, header, keys[-1]).where(F.col("status") == STATUS_OK)
    ra = F.col("ra")
    if frame == "lon":
        ra = F.pmod(ra + 180.0, F.lit(360.0))
    elif frame != "ra":
        raise ValueError("frame must be 'ra' or 'lon'")
    return c.select(*keys, ra.alias("ra"), F.col("dec"))


def position_rejects(
    lines: DataFrame,
    keys: Sequence[str] = ("upload_id", "line_no"),
    line_col: str = "line",
    header: str = "substring",
) -> DataFrame:
    """Lines that are neither probes nor skipped: ``(*keys, line, reason)``."""
    c = classify_position_lines(lines, line_col, header, keys[-1])
    return c.where(~F.col("status").isin(STATUS_OK, STATUS_BLANK, STATUS_HEADER)).select(
        *keys, F.col("text").alias("line"), F.col("status").alias("reason")
    )


def read_positions(
    spark,
    path: str,
    frame: str = "ra",
    header: str = "substring",
    on_error: str = "raise",
) -> DataFrame:
    """Read comma-separated position files into ``(file, line_no, ra, dec)`` probes.

    Line numbers are 1-based within each file (see ``number_text_lines``).
    ``on_error="raise"`` fails when any line is rejected; ``"drop"`` skips those lines.
    """
    lines = number_text_lines(spark.read.text(path))
    if on_error == "raise":
        bad = position_rejects(lines, ("file", "line_no"), "value", header).limit(1).collect()
        if bad:
            row = bad[0]
            raise ValueError(f"bad position line {row['file']}:{row['line_no']}: {row['reason']}")
    elif on_error != "drop":
        raise ValueError("on_error must be 'raise' or 'drop'")
    return parse_positions(lines, ("file", "line_no"), "value", header, frame)


def number_text_lines(text: DataFrame) -> DataFrame:
    """Add ``file`` and a 1-based ``line_no`` to the rows of ``spark.read.text``.

    Within one input split Spark reads lines in order and gives them consecutive ids, so a
    line's number is the count of lines in earlier splits of its file plus its offset in its
    own split. Only one row per split is aggregated and windowed; lines are never sorted or
    gathered per file.
    """
    from pyspark.sql import Window

    tagged = text.select(
        F.col("value"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    blocks = tagged.groupBy("file", "_block").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return tagged.join(offsets, ["file", "_block"]).select(
        "value",
        "file",
        (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("int").alias("line_no"),
    )


def write_positions_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``ra,dec`` with a header and no index column, the form the reader accepts."""
    df.select("ra", "dec").write.mode(mode).option("header", True).csv(path)


# --- sexagesimal -----------------------------------------------------------------------

_NUM = r"[0-9]+(?:\.[0-9]*)?|\.[0-9]+"
SEXA_RA = rf"^({_NUM})(?::|\s+)({_NUM})(?::|\s+)({_NUM})$"
SEXA_DEC = rf"^([+-]?)({_NUM})(?::|\s+)({_NUM})(?::|\s+)({_NUM})$"

SEXA_REJECT_REASONS = ("null", "parts", "range")


def classify_sexagesimal(
    df: DataFrame, ra_col: str = "ra_text", dec_col: str = "dec_text"
) -> DataFrame:
    """Add ``ra``, ``dec`` (degrees) and ``status`` (``ok`` or a reject reason).

    RA is hours, minutes, seconds; Dec an optional sign, degrees, minutes, seconds, with
    colons or runs of blanks between parts. The sign comes from the text, so ``-00 30 00``
    gives -0.5. RA is not shifted.
    """
    rt = strip_ws(F.col(ra_col))
    dt = strip_ws(F.col(dec_col))

    def part(t: Column, pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i).try_cast("double")

    h, rm, rs = (part(rt, SEXA_RA, i) for i in (1, 2, 3))
    sign = F.when(F.regexp_extract(dt, SEXA_DEC, 1) == "-", F.lit(-1.0)).otherwise(F.lit(1.0))
    d, dm, ds = (part(dt, SEXA_DEC, i) for i in (2, 3, 4))
    ra = F.lit(15.0) * (h + rm / 60.0 + rs / 3600.0)
    dec = sign * (d + dm / 60.0 + ds / 3600.0)

    def in_sixty(x: Column) -> Column:
        return (x >= 0.0) & (x < 60.0)

    status = (
        F.when(F.col(ra_col).isNull() | F.col(dec_col).isNull(), F.lit("null"))
        .when(~rt.rlike(SEXA_RA) | ~dt.rlike(SEXA_DEC), F.lit("parts"))
        .when(
            ~((h >= 0.0) & (h < 24.0))
            | ~in_sixty(rm)
            | ~in_sixty(rs)
            | ~in_sixty(dm)
            | ~in_sixty(ds)
            | (F.abs(dec) > 90.0),
            F.lit("range"),
        )
        .otherwise(F.lit(STATUS_OK))
    )
    return df.withColumn("ra", ra).withColumn("dec", dec).withColumn("status", status)


def sexagesimal_to_degrees(
    df: DataFrame, ra_col: str = "ra_text", dec_col: str = "dec_text", keys: Sequence[str] = ()
) -> DataFrame:
    """Good rows as ``(*keys, ra, dec)`` in degrees."""
    c = classify_sexagesimal(df, ra_col, dec_col)
    return c.where(F.col("status") == STATUS_OK).select(*keys, "ra", "dec")


def sexagesimal_rejects(
    df: DataFrame, ra_col: str = "ra_text", dec_col: str = "dec_text", keys: Sequence[str] = ()
) -> DataFrame:
    """Rows that cannot be converted, with the first failing reason."""
    c = classify_sexagesimal(df, ra_col, dec_col)
    return c.where(F.col("status") != STATUS_OK).select(
        *keys, ra_col, dec_col, F.col("status").alias("reason")
    )
