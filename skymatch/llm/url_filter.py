"""URL filter: domain rules first, then the ratio of two character language models.

URLs that a rule allows or blocks teach two smoothed variable-order Markov models. A URL that
no rule fits is allowed if, per character, it is likelier under the model of allowed URLs than
a calibrated threshold asks for. Everything is DataFrame operations: the models are one table
of log-likelihood differences per character trigram, whose size the alphabet bounds.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch.sources.tables import read_table

#: (host, path, verdict): a rule fits its host and subdomains, where the path starts with its own.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Letters, one sign for digits and common marks; "*" stands for all else, "^" and "$" for the ends.
ALPHABET = "^$*0" + string.ascii_lowercase + "/.-_?=&#%:~+"
SIZE = len(ALPHABET)
_UPPER, _LOWER = string.ascii_uppercase, string.ascii_lowercase


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for a null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as struct ``rule, verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def symbols(url: Column) -> Column:
    """The URL as numbers of ``ALPHABET`` between two start signs and an end sign."""
    plain = F.translate(F.coalesce(url, F.lit("")), _UPPER + "123456789", _LOWER + "0" * 9)
    known = ALPHABET[3:].replace("-", "") + "-"
    text = F.concat(F.lit("^^"), F.regexp_replace(plain, f"[^{known}]", "*"), F.lit("$"))
    return F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)


def trigrams(codes: Column) -> Column:
    """Each symbol with the two before it, as one number below ``SIZE ** 3``."""
    triples = F.zip_with(
        F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 2), F.slice(codes, F.lit(2), F.size(codes) - 2), lambda a, b: a * SIZE + b),
        F.slice(codes, F.lit(3), F.size(codes) - 2),
        lambda ab, c: ab * SIZE + c,
    )
    return triples


def likelihood_differences(urls: DataFrame) -> DataFrame:
    """One row: array ``difference`` of log P(c | a, b) under allowed minus under blocked URLs.

    ``urls`` has ``grams`` and boolean ``allowed``. Each model mixes the trigram, bigram and
    single-symbol frequencies, trusting a longer context the more, the fewer different symbols
    follow it for its count (Witten-Bell).
    """
    counts = urls.select("allowed", F.explode("grams").alias("g")).groupBy("g").agg(
        F.count_if("allowed").alias("allow"), F.count_if(~F.col("allowed")).alias("block")
    )
    spark = urls.sparkSession
    g = F.col("id")
    table = spark.range(SIZE**3).select(
        g.alias("g"), (g % SIZE).alias("c"), (g % SIZE**2).alias("bc"),
        F.floor(g / SIZE % SIZE).alias("b"), F.floor(g / SIZE).alias("ab"),
    )
    table = table.join(counts, "g", "left").fillna(0, ["allow", "block"])
    singles = table.groupBy("c").agg(*[F.sum(m).alias(f"{m}_c") for m in ("allow", "block")])
    totals = table.agg(*[F.sum(m).alias(f"{m}_n") for m in ("allow", "block")])
    pairs = table.groupBy("bc", "b").agg(*[F.sum(m).alias(f"{m}_bc") for m in ("allow", "block")])
    after_one = pairs.groupBy("b").agg(
        *[f(m).alias(n) for m in ("allow", "block") for f, n in ((lambda m: F.sum(f"{m}_bc"), f"{m}_b"), (lambda m: F.count_if(F.col(f"{m}_bc") > 0), f"{m}_b_kinds"))]
    )
    after_two = table.groupBy("ab").agg(
        *[f(m).alias(n) for m in ("allow", "block") for f, n in ((lambda m: F.sum(m), f"{m}_ab"), (lambda m: F.count_if(F.col(m) > 0), f"{m}_ab_kinds"))]
    )
    table = table.join(singles, "c").join(pairs.drop("b"), "bc").join(after_one, "b").join(after_two, "ab")

    def log_probability(m: str) -> Column:
        n = F.lit(totals.select(f"{m}_n").scalar())
        p = (F.col(f"{m}_c") + 1) / (n + SIZE)
        for count, context in ((f"{m}_bc", f"{m}_b"), (m, f"{m}_ab")):
            kinds = F.greatest(F.col(f"{context}_kinds"), F.lit(1))
            p = (F.col(count) + kinds * p) / (F.col(context) + kinds)
        return F.log(p)

    scored = table.select("g", (log_probability("allow") - log_probability("block")).alias("d"))
    return scored.agg(F.transform(F.array_sort(F.collect_list(F.struct("g", "d"))), lambda x: x["d"]).alias("difference"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    ``score`` is the mean log-likelihood difference per character. Its threshold lies between
    the mean scores of allowed and blocked URLs, nearer to the class that spreads less. If the
    rules label URLs of one kind only, the rest is allowed: nothing tells the kinds apart. A
    null URL counts as an empty one. Only ``page_id`` and ``url`` are read.
    """
    host, path = host_and_path(F.col("url"))
    read = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    read = read.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("grams", trigrams(symbols(F.col("url"))))
    labelled = read.where(F.col("found").isNotNull()).withColumn("allowed", F.col("found.verdict") == "allow")
    difference = likelihood_differences(labelled).scalar()
    score = F.aggregate("grams", F.lit(0.0), lambda s, g: s + F.get(F.col("_difference"), g.cast("int"))) / F.size("grams")
    by_class = labelled.withColumn("_difference", difference).groupBy("allowed").agg(
        F.avg(score).alias("mean"), (F.stddev_pop(score) + 1e-6).alias("spread")
    )
    # Mean and spread of each class meet where both are as many spreads away.
    threshold = by_class.agg(
        F.when(F.count("*") == 2, F.sum(F.col("mean") / F.col("spread")) / F.sum(1 / F.col("spread"))).alias("t")
    ).scalar()
    judged = read.withColumn("_difference", difference).withColumn("score", score)
    likely = F.when(F.col("score") >= F.coalesce(threshold, F.lit(float("-inf"))), "allow").otherwise("block")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", likely).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the rules or of the language models on the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
