"""Raw infrared tile tables (IPAC text) and their curation into typed catalogs.

A tile file holds header lines starting with a backslash (comments) or a pipe (column
names, types, units, null markers) and then one source per line as whitespace-separated
tokens in a fixed positional order. Headers are ignored; columns are named by position.

Tokenising is a native ``regexp_extract_all`` on runs of non-blank characters, so leading
blanks and tabs never create empty tokens that would shift the columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names of the survey's tile format, in file order (187 positions).
TILE_COLUMNS = tuple(
    """
    source_name source_id ra dec sigra sigdec sigradec wx wy
    w1sky w1sigsk w1conf w2sky w2sigsk w2conf w1fitr w2fitr
    w1snr w2snr w1flux w1sigflux w2flux w2sigflux
    w1mpro w1sigmpro w1rchi2 w2mpro w2sigmpro w2rchi2 rchi2 nb na w1Sat w2Sat
    w1mag w1sigm w1flg w1Cov w2mag w2sigm w2flg w2Cov
    w1mag_1 w1sigm_1 w1flg_1 w2mag_1 w2sigm_1 w2flg_1
    w1mag_2 w1sigm_2 w1flg_2 w2mag_2 w2sigm_2 w2flg_2
    w1mag_3 w1sigm_3 w1flg_3 w2mag_3 w2sigm_3 w2flg_3
    w1mag_4 w1sigm_4 w1flg_4 w2mag_4 w2sigm_4 w2flg_4
    w1mag_5 w1sigm_5 w1flg_5 w2mag_5 w2sigm_5 w2flg_5
    w1mag_6 w1sigm_6 w1flg_6 w2mag_6 w2sigm_6 w2flg_6
    w1mag_7 w1sigm_7 w1flg_7 w2mag_7 w2sigm_7 w2flg_7
    w1mag_8 w1sigm_8 w1flg_8 w2mag_8 w2sigm_8 w2flg_8
    w1NM w1M w1magP w1sigP1 w1sigP2 w1k w1Ndf w1mLQ w1mJDmin w1mJDmax w1mJDmean
    w2NM w2M w2magP w2sigP1 w2sigP2 w2k w2Ndf w2mLQ w2mJDmin w2mJDmax w2mJDmean
    rho12 q12 nIters nSteps mdetID p1 p2 MeanObsMJD
    ra_pm dec_pm sigra_pm sigdec_pm sigradec_pm PMRA PMDec sigPMRA sigPMDec
    w1snr_pm w2snr_pm w1flux_pm w1sigflux_pm w2flux_pm w2sigflux_pm
    w1mpro_pm w1sigmpro_pm w1rchi2_pm w2mpro_pm w2sigmpro_pm w2rchi2_pm rchi2_pm pmcode nIters_pm nSteps_pm
    dist dw1mag rch2w1 dw2mag rch2w2 elon_avg elonSig elat_avg elatSig
    Delon DelonSig Delat DelatSig DelonSNR DelatSNR chi2pmra chi2pmdec
    ka k1 k2 km par_pm par_pmSig par_stat par_sigma dist_x
    cc_flags w1cc_map w1cc_map_str w2cc_map w2cc_map_str n_aw
    ab_flags w1ab_map w1ab_map_str w2ab_map w2ab_map_str glon glat elon elat unwise_objid
    """.split()
)
TILE_WIDTH = len(TILE_COLUMNS)

# Kept measurements: (raw column, curated name, Spark type). Curated names fix the case
# drift of the raw header (sigPMDec, w1mLQ, w2mLQ).
KEPT_MEASUREMENTS = (
    ("w1flg", "w1flg", "int"),
    ("w2flg", "w2flg", "int"),
    ("sigra", "sigra", "decimal(13,4)"),
    ("sigdec", "sigdec", "decimal(13,4)"),
    ("sigPMRA", "sigPMRA", "decimal(13,4)"),
    ("sigPMDec", "sigPMDEC", "decimal(13,4)"),
    ("w1mag", "w1mag", "decimal(10,3)"),
    ("w1sigm", "w1sigm", "decimal(10,3)"),
    ("w2mag", "w2mag", "decimal(10,3)"),
    ("w2sigm", "w2sigm", "decimal(10,3)"),
    ("PMRA", "PMRA", "decimal(15,5)"),
    ("PMDec", "PMDec", "decimal(15,5)"),
    ("w1k", "w1k", "decimal(17,5)"),
    ("w2k", "w2k", "decimal(17,5)"),
    ("w1mLQ", "w1mlq", "decimal(8,2)"),
    ("w2mLQ", "w2mlq", "decimal(8,2)"),
)
POSITION_TYPE = "decimal(19,7)"

# The 20 kept raw columns in raw-header spelling, with the type each is cast to.
KEPT_RAW = (
    ("source_name", "string"),
    ("source_id", "string"),
    ("ra", POSITION_TYPE),
    ("dec", POSITION_TYPE),
    ("sigra", "decimal(13,4)"),
    ("sigdec", "decimal(13,4)"),
    ("w1mag", "decimal(10,3)"),
    ("w1sigm", "decimal(10,3)"),
    ("w1flg", "int"),
    ("w2mag", "decimal(10,3)"),
    ("w2sigm", "decimal(10,3)"),
    ("w2flg", "int"),
    ("PMRA", "decimal(15,5)"),
    ("PMDec", "decimal(15,5)"),
    ("sigPMRA", "decimal(13,4)"),
    ("sigPMDec", "decimal(13,4)"),
    ("w1k", "decimal(17,5)"),
    ("w2k", "decimal(17,5)"),
    ("w1mLQ", "decimal(8,2)"),
    ("w2mLQ", "decimal(8,2)"),
)

CATALOG_COLUMNS = ("source_id", "source_name", "ra", "dec") + tuple(n for _, n, _ in KEPT_MEASUREMENTS)
DOCUMENT_FIELDS = ("_id", "source_name", "loc") + tuple(n for _, n, _ in KEPT_MEASUREMENTS)

# A plain decimal number token (no nan, inf or type suffix).
NUMBER_TOKEN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
NULL_TOKEN = "null"

_INDEX = {name: i for i, name in enumerate(TILE_COLUMNS)}


def spark_type(name: str) -> T.DataType:
    """Spark type for the short type names used in this module."""
    if name == "int":
        return T.IntegerType()
    if name == "string":
        return T.StringType()
    if name == "double":
        return T.DoubleType()
    precision, scale = (int(x) for x in name[len("decimal(") : -1].split(","))
    return T.DecimalType(precision, scale)


def is_header(line: Column) -> Column:
    """Header lines start with a backslash or a pipe in their first character."""
    first = F.substring(line, 1, 1)
    return (first == "\\") | (first == "|")


def tokens(line: Column) -> Column:
    """Whitespace-separated tokens; leading and trailing blanks and tabs are ignored."""
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def tokenize_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Data lines only, with their ``tokens`` array and ``n_tokens``."""
    return (
        lines.where(~is_header(F.col(line_col)))
        .withColumn("tokens", tokens(F.col(line_col)))
        .withColumn("n_tokens", F.size("tokens"))
    )


def token(name: str) -> Column:
    return F.get(F.col("tokens"), _INDEX[name])


def cast_token(tok: Column, spark_type: str) -> Column:
    """Lenient cast: ``null``, non-numbers, fractions for ints and overflows give NULL.

    ``try_cast`` to a decimal rounds half-up (``1.2345`` as decimal(10,3) is 1.235).
    """
    if spark_type == "string":
        return tok
    return tok.try_cast(spark_type)


def source_rows(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Source lines (exactly 187 tokens) as ``*keep`` plus the ``tokens`` array."""
    return tokenize_lines(lines, line_col).where(F.col("n_tokens") == TILE_WIDTH).select(
        *keep, "tokens"
    )


def bad_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Data lines whose token count is not 187, with the count."""
    return tokenize_lines(lines, line_col).where(F.col("n_tokens") != TILE_WIDTH).select(
        *keep, "n_tokens"
    )


def read_ipac_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = TILE_COLUMNS,
    on_error: str = "raise",
) -> DataFrame:
    """Read raw tile files (plain or gzipped text) into string columns named by position.

    ``on_error="raise"`` fails on a data line without exactly ``len(columns)`` tokens;
    ``"drop"`` leaves such lines out.
    """
    lines = spark.read.text(path)
    toks = tokenize_lines(lines, "value")
    if on_error == "raise":
        bad = toks.where(F.col("n_tokens") != len(columns)).select("n_tokens").limit(1).collect()
        if bad:
            raise ValueError(f"tile line with {bad[0][0]} tokens, expected {len(columns)}")
    elif on_error != "drop":
        raise ValueError("on_error must be 'raise' or 'drop'")
    good = toks.where(F.col("n_tokens") == len(columns))
    return good.select(*[F.get(F.col("tokens"), i).alias(c) for i, c in enumerate(columns)])


def _typed_measurements() -> list[Column]:
    return [cast_token(token(raw), t).alias(name) for raw, name, t in KEPT_MEASUREMENTS]


def curated_from_tokens(keep: Sequence[str] = ()) -> list[Column]:
    """Typed catalog columns from a ``tokens`` array: id, name, 7-decimal position, 16 values."""
    return [
        *[F.col(k) for k in keep],
        token("source_id").alias("source_id"),
        token("source_name").alias("source_name"),
        cast_token(token("ra"), POSITION_TYPE).cast("double").alias("ra"),
        cast_token(token("dec"), POSITION_TYPE).cast("double").alias("dec"),
        *_typed_measurements(),
    ]


def curate_catwise(raw: DataFrame) -> DataFrame:
    """Typed catalog shape from named raw string columns (``read_ipac_table`` output)."""
    cols = [
        F.col("source_id"),
        F.col("source_name"),
        cast_token(F.col("ra"), POSITION_TYPE).cast("double").alias("ra"),
        cast_token(F.col("dec"), POSITION_TYPE).cast("double").alias("dec"),
        *[cast_token(F.col(raw_name), t).alias(name) for raw_name, name, t in KEPT_MEASUREMENTS],
    ]
    return raw.select(*cols)


def documents_from_tokens(keep: Sequence[str] = ()) -> list[Column]:
    """Document-shape fields from a ``tokens`` array, as the tile conversion writes them.

    ``loc.coordinates`` is ``[ra as decimal(19,7) minus 180, dec as decimal(19,7)]`` in
    doubles; the position keeps its token's precision, rounded to 7 decimals.
    """
    ra = cast_token(token("ra"), POSITION_TYPE)
    dec = cast_token(token("dec"), POSITION_TYPE)
    loc = F.struct(
        F.lit("Point").alias("type"),
        F.array(ra.cast("double") - 180.0, dec.cast("double")).alias("coordinates"),
    )
    return [
        *[F.col(k) for k in keep],
        token("source_id").alias("_id"),
        token("source_name").alias("source_name"),
        loc.alias("loc"),
        *_typed_measurements(),
    ]


def first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that comes first in ``order``.

    ``min_by`` aggregates partially on every task, so a key repeated very often moves one
    row per task through the shuffle.
    """
    rest = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.min_by(F.struct(*rest), F.struct(*[F.col(c) for c in order])).alias("_first"))
        .select(key, "_first.*")
    )
