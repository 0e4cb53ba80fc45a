"""Line dedup by log templates: recurring lines leave all documents but the first.

A line is parsed by a tree of fixed depth, as log parsers do: first by its number of tokens,
then by its leading tokens. Numbers count as equal. In a line of some length one quarter may hold
fields that vary: it has four templates, each without one quarter, the leading tokens included.
So a line recurs only if three quarters of it stand in another document, each word in its place.
Tokens are what blanks separate.

A passage may also recur inside of longer lines. So the sentences of a line are parsed as lines
of their own, and leave it one by one. A passage that starts or ends inside of a sentence is found
by runs of words that start where the hash of two words says so, whatever stands around them; from
there it is followed word by word, as far as the first document that holds it reads the same.

A document copied as a whole is no template. So a line leaves a document only if the first one
that holds it is another text: the two are compared by a sample of their word pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch.llm.staging import Scratch, staged
from skymatch.sources.tables import read_table

#: Lines with fewer tokens are left alone; from the second number on, fields may vary.
MIN_TOKENS = 3
MIN_TOKENS_VARYING = 8
#: Sentences with more tokens are templates of their own, to find passages inside of lines.
MIN_TOKENS_SENTENCE = 7
SENTENCE_END = r"(?<=[.!?] )"
#: The blank at the same places; it is found faster, and is no part of the sentence.
SENTENCE_BLANK = r" (?<=[.!?] )"
#: More than the sentences of any line.
PLACES = 1 << 32
#: Places from here on are numbers of words, where a recurring run of ``RUN_WORDS`` words starts.
#: One in ``RUN_EVERY`` word pairs starts a run.
RUNS = 1 << 61
RUN_WORDS = 16
RUN_EVERY = 6
#: Stands for cut words until lines and sentences are cut; no character of any text.
CUT = "\ufdd0"
#: A line is a template from so many occurrences on.
MIN_OCCURRENCES = 2
#: Word pairs kept of each document, and the share of them that copies have in common at least.
#: Texts that are three quarters the same passage share 0.6, copies with one word in twenty changed 0.8.
SAMPLE_PAIRS = 128
COPY_SHARE = 0.67


def with_equal_numbers(text: Column) -> Column:
    """``text`` with 0 for each number, and an empty text for null."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, "[0-9]+", "0")).otherwise(text)


def template_parts(text: Column) -> Column:
    """``place, key`` for each template of the lines of ``text``, and for each sentence of longer lines.

    A place is -1 less the number of a line, or a line's number times ``PLACES`` plus that of a
    sentence in it; a sentence that fills its line has the line's place. Only searches for blanks cut a line up: that is many times faster than
    splitting it.
    """

    def tokens(line: Column, n: Column) -> Column:
        """The first ``n`` tokens, or the last for a negative ``n``."""
        return F.call_function("substring_index", line, F.lit(" "), n.cast("int"))

    def blanks(line: Column) -> Column:
        return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))

    def part(place: Column, key: Column) -> Column:
        return F.struct(place.cast("long").alias("place"), key.alias("key"))

    none = F.array().cast("array<struct<place: long, key: long>>")

    def of_line(line: Column, i: Column) -> Column:
        n, text, place = line["n"], line["text"], -1 - i
        quarters = [F.floor(n * k / 4) for k in (1, 2, 3)]

        def without(start: Column | None, end: Column | None) -> Column:
            """The template in which the tokens from ``start`` to ``end`` may vary."""
            before = F.lit("") if start is None else tokens(text, start)
            after = F.lit("") if end is None else tokens(text, end - n)
            return part(place, F.xxhash64(n, before, after))

        varying = F.array(*[without(a, b) for a, b in zip([None, *quarters], [*quarters, None])])
        return F.when(n < MIN_TOKENS, none).when(n < MIN_TOKENS_VARYING, F.array(part(place, F.xxhash64(n, text)))).otherwise(varying)

    def of_sentences(line: Column, i: Column) -> Column:
        def place(s: Column, j: Column) -> Column:
            return F.when(s == line["text"], -1 - i.cast("long")).otherwise(i.cast("long") * PLACES + j)

        def long_enough(s: Column, followed: Column) -> Column:
            """Whether a sentence has ``MIN_TOKENS_SENTENCE`` blanks, the one after it included. Only so many are searched."""
            n = F.when(followed, MIN_TOKENS_SENTENCE - 1).otherwise(MIN_TOKENS_SENTENCE)
            return F.octet_length(tokens(s, n)) < F.octet_length(s)

        def parts(whole: Column) -> Column:
            return F.transform(whole, lambda s, j: F.when(long_enough(s, j < F.size(whole) - 1), part(place(s, j), F.xxhash64(F.btrim(s)))))

        found = F.transform(F.array(F.split(line["text"], SENTENCE_BLANK)), parts)[0]
        return F.when(line["n"] > MIN_TOKENS_SENTENCE, F.filter(found, lambda p: p.isNotNull())).otherwise(none)

    # One step at a time: a lambda computes an expression again wherever it is used.
    lines = F.transform(F.split(with_equal_numbers(text), "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    counted = F.transform(lines, lambda line: F.struct(line.alias("text"), blanks(line).alias("blanks")))
    parsed = F.transform(counted, lambda b: F.struct(b["text"].alias("text"), (b["blanks"] + 1).alias("n")))
    return F.flatten(F.transform(parsed, lambda line, i: F.concat(of_line(line, i), of_sentences(line, i))))


def sentences(line: Column) -> Column:
    """The sentences of a line, each with the blank after it."""
    return F.split(line, SENTENCE_END)


def word_hashes(text: Column) -> Column:
    """A hash of each word of a text, numbers being equal."""
    # Splitting at one character needs no regular expression.
    words = F.split(F.replace(with_equal_numbers(text), F.lit("\n"), F.lit(" ")), " ")
    return F.transform(words, lambda w: F.hash(w))


def word_pairs(words: Column) -> Column:
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.hash(a, b))


def word_pairs_once(text: Column) -> Column:
    """``word_pairs`` of a text, of which each word is hashed once."""
    return F.transform(F.array(word_hashes(text)), word_pairs)[0]


def sample(pairs: Column) -> Column:
    """The smallest hashes of two words in a row: a fair sample of a text, alike for like texts."""
    return F.slice(F.sort_array(F.array_distinct(pairs)), 1, SAMPLE_PAIRS)


def run_at(pairs: Column, i: Column) -> Column:
    """The word pairs of the run that starts at word ``i``."""
    return F.slice(pairs, i + 1, F.lit(RUN_WORDS - 1))


def may_start(pairs: Column, pair: Column, i: Column) -> Column:
    """Whether ``pair``, number ``i`` of ``pairs``, says that a run starts, and the text is long enough for it."""
    return (pair % RUN_EVERY == 0) & (i <= F.size(pairs) - (RUN_WORDS - 1))


def is_varied(run: Column) -> Column:
    """Blanks, rules and rows of numbers repeat a few words only and are no runs."""
    return F.size(F.array_distinct(run)) >= RUN_WORDS // 2


def run_starts(pairs: Column) -> Column:
    """Numbers of the words that start a run; the same in a passage wherever it stands."""
    starts = F.filter(F.transform(pairs, lambda x, i: F.when(may_start(pairs, x, i), i)), lambda i: i.isNotNull())
    return F.filter(starts, lambda i: is_varied(run_at(pairs, i)))


def runs(texts: DataFrame) -> DataFrame:
    """``doc, place, key`` of each run of words in the ``text`` of each ``doc``, and its ``sample`` in one row.

    The key is null in rows that hold no run. Word pairs become rows, as Spark compiles
    expressions on rows but not those on the elements of an array.
    """
    # Exploded from an array of one, so that the word pairs are computed once.
    pairs = texts.select("doc", F.explode(F.array(word_pairs_once(F.col("text")))).alias("pairs"))
    rows = pairs.select("doc", "pairs", F.posexplode("pairs").alias("i", "pair"))
    i, run = F.col("i"), run_at(F.col("pairs"), F.col("i"))
    starts = may_start(F.col("pairs"), F.col("pair"), i)
    return rows.where(starts | (i == 0)).select(
        "doc",
        (i.cast("long") + RUNS).alias("place"),
        F.when(starts & is_varied(run), F.xxhash64(run)).alias("key"),
        F.when(i == 0, sample(F.col("pairs"))).alias("sample"),
    )


def around_runs(kept: DataFrame, texts: DataFrame) -> DataFrame:
    """``key, before, after``: the words around each run in the document that keeps it.

    ``kept`` has ``key, first, first_place`` and ``texts`` the ``text`` of each ``doc``. The words reach to the next runs on either side: a
    passage that goes on beyond those is followed from there.
    """
    of_first = kept.groupBy("first").agg(F.collect_list(F.struct("key", (F.col("first_place") - RUNS).cast("int").alias("i"))).alias("runs"))
    read = of_first.join(texts.withColumnRenamed("doc", "first").hint("merge"), "first")
    # Exploded from an array of one, so that the words are hashed once; the same for their pairs.
    read = read.select("runs", F.array(word_hashes(F.col("text"))).alias("words")).select("runs", F.explode("words").alias("words"))
    starts = F.transform(F.array(word_pairs(F.col("words"))), run_starts)[0]
    read = read.select("runs", "words", starts.alias("starts"))
    one = read.select("words", "starts", F.explode("runs").alias("run")).select("words", "run.*", "starts", F.array_position("starts", F.col("run.i")).cast("int").alias("n"))
    low = F.coalesce(F.get("starts", F.col("n") - 2), F.lit(0))
    high = F.coalesce(F.get("starts", F.col("n")) + RUN_WORDS, F.size("words"))
    end = F.col("i") + RUN_WORDS
    return one.select(
        "key",
        F.reverse(F.slice("words", low + 1, F.col("i") - low)).alias("before"),
        F.slice("words", end + 1, F.greatest(high - end, F.lit(0))).alias("after"),
    ).dropDuplicates(["key"])


def shared(a: Column, b: Column) -> Column:
    """Estimated share of the word pairs of two texts that both have, from their samples."""
    both = F.slice(F.sort_array(F.array_union(a, b)), 1, SAMPLE_PAIRS)
    return F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both)


def outside_of_copies(repeats: DataFrame, samples: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of ``repeats`` (``doc, first``, others) whose two documents are not copies.

    ``samples`` has the ``sample`` of each ``doc``. Every document is compared with those that
    it repeats only, so a group of copies costs no more than as many other documents.
    """
    samples = samples.dropDuplicates(["doc"])
    pairs = repeats.select("doc", "first").distinct().join(samples.hint("merge"), "doc")
    of_first = samples.select(F.col("doc").alias("first"), F.col("sample").alias("first_sample"))
    pairs = scratch.staged(pairs, "repeating-documents").join(scratch.staged(of_first, "document-samples").hint("merge"), "first")
    copies = scratch.staged(pairs.where(shared(F.col("sample"), F.col("first_sample")) >= COPY_SHARE).select("doc", "first"), "copies")
    scratch.remove("repeating-documents", "document-samples")
    return repeats.join(copies.hint("merge"), ["doc", "first"], "left_anti")


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text_hash, places, runs``: the lines, sentences and words that each document should lose."""
    scratch = Scratch(docs.sparkSession)
    text = F.col(text_col)
    doc = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"))
    texts = docs.select(doc.alias("doc"), text.alias("text"))
    templates = texts.select("doc", F.inline(template_parts(F.col("text")))).withColumn("sample", F.lit(None).cast("array<int>"))
    parsed = scratch.staged(templates.unionByName(runs(texts)), "line-templates")
    parts = parsed.where(F.col("key").isNotNull()).select("doc", "key", "place")
    # Most lines occur once. Only the others move on, with all that the rest of the work needs.
    often = parts.groupBy("key").count().where(F.col("count") >= MIN_OCCURRENCES)
    often = scratch.staged(often.select("key"), "frequent-lines")
    lines = scratch.staged(parts.join(often.hint("merge"), "key"), "line-places")
    first = lines.groupBy("key").agg(F.min(F.struct("doc", "place")).alias("f")).select("key", F.col("f.doc").alias("first"), F.col("f.place").alias("first_place"))
    repeats = lines.join(scratch.staged(first, "first-lines").hint("merge"), "key").where(F.col("doc") != F.col("first"))
    repeats = scratch.staged(repeats.select("doc", "first", "key", "place", "first_place"), "repeated-lines")
    scratch.remove("frequent-lines", "line-places", "first-lines")
    found = scratch.staged(outside_of_copies(repeats, parsed.where(F.col("sample").isNotNull()).select("doc", "sample"), scratch), "recurring-lines")
    scratch.remove("line-templates", "repeated-lines", "copies")
    kept = found.where(F.col("place") >= RUNS).select("key", "first", "first_place").distinct()
    around = scratch.staged(around_runs(kept, texts), "words-around")
    found = found.join(around.hint("merge"), "key", "left")
    run = F.when(F.col("place") >= RUNS, F.struct((F.col("place") - RUNS).cast("int").alias("i"), "before", "after"))
    places = F.collect_set(F.when(F.col("place") < RUNS, F.col("place")))
    found = found.groupBy("doc").agg(places.alias("places"), F.collect_list(run).alias("runs")).select("doc.*", "places", "runs")
    found = staged(found, "dropped-lines")
    scratch.remove("recurring-lines", "words-around")
    return found


def without_runs(text: Column, found: Column) -> Column:
    """``text`` with ``CUT`` and the sentence ends and line ends only in place of recurring words."""

    def same(a: Column, b: Column) -> Column:
        """Number of leading words that are equal."""
        return (F.array_position(F.concat(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), F.array(F.lit(False))), False) - 1).cast("int")

    def reach(words: Column, run: Column) -> Column:
        i, n = run["i"], F.least(F.size(run["before"]), run["i"])
        before = F.reverse(F.slice(words, i - n + 1, n))
        after = F.slice(words, i + RUN_WORDS + 1, F.size(run["after"]))
        return F.struct((i - same(before, run["before"])).alias("start"), (i + RUN_WORDS + same(after, run["after"])).alias("end"))

    def cut(tokens: Column, start: Column, end: Column) -> Column:
        ends = F.regexp_replace(F.array_join(F.slice(tokens, start + 1, end - start), ""), "([.!?]) |[^\n]", "$1")
        return F.concat(F.lit(CUT), F.regexp_replace(ends, "([.!?])", CUT + "$1 "))

    def joined(tokens: Column, reaches: Column) -> Column:
        def step(done: Column, x: Column) -> Column:
            start, end = F.greatest(x["start"], done["end"]), F.greatest(x["end"], done["end"])
            own = F.array_join(F.slice(tokens, done["end"] + 1, start - done["end"]), "")
            return F.struct(end.alias("end"), F.concat(done["text"], F.array(own, cut(tokens, start, end))).alias("text"))

        none = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("text"))
        rest = lambda done: F.concat(F.array_join(done["text"], ""), F.array_join(F.slice(tokens, done["end"] + 1, F.size(tokens)), ""))
        return F.aggregate(reaches, none, step, rest)

    # Arrays of one, so that words and tokens are computed once.
    reaches = F.transform(F.array(word_hashes(text)), lambda words: F.array_sort(F.transform(found, lambda run: reach(words, run))))[0]
    shorter = F.transform(F.array(F.struct(F.split(text, "(?<=[ \n])").alias("tokens"), reaches.alias("reaches"))), lambda x: joined(x["tokens"], x["reaches"]))[0]
    return F.when(F.size(found) == 0, text).otherwise(shorter)


def without_places(text: Column, places: Column) -> Column:
    """``text`` without the lines and sentences at ``places``; a line that loses all goes too."""

    def shorter(line: Column, i: Column) -> Column:
        kept = F.filter(sentences(line), lambda _, j: ~F.array_contains(places, i.cast("long") * PLACES + j))
        new = F.regexp_replace(F.array_join(kept, ""), f"{CUT}([.!?] )?", "")
        return F.when(~F.array_contains(places, (-1 - i).cast("long")), F.struct(line.alias("old"), new.alias("new")))

    lines = F.filter(F.transform(F.split(text, "\n"), shorter), lambda x: x.isNotNull() & ((x["new"] != "") | (x["old"] == "")))
    return F.array_join(F.transform(lines, lambda x: x["new"]), "\n")


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` without the lines and sentences whose template recurs across documents.

    The document with the smallest id keeps a recurring line, so no text is lost altogether;
    copies of that document stay whole, so that they can still be told as copies.
    A null text stays null, a text of recurring lines only becomes empty, and repeated rows are
    treated alike. All rows and columns stay; ``count_col`` names a column to add with the
    number of lines and sentences dropped, which is 1 at least if words were.
    """
    found = recurring_lines(docs, id_col, text_col)
    text = docs[text_col]
    same = found["id"].eqNullSafe(docs[id_col]) & (found["text_hash"] == F.xxhash64(text))
    shorter = F.when(found["places"].isNull(), text).otherwise(without_places(without_runs(text, found["runs"]), found["places"]))
    columns = [shorter.alias(c) if c == text_col else docs[c] for c in docs.columns]
    counted = [F.when(found["places"].isNull(), 0).otherwise(F.greatest(F.size(found["places"]), F.lit(1))).alias(count_col)] if count_col else []
    # Both tables grow with the corpus, so they are merged at every size, never broadcast.
    return docs.join(found.hint("merge"), same, "left").select(*columns, *counted)


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without recurring lines, and how many it lost."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs, count_col="lines_dropped")
