"""Text operators against plain Python versions on small rows, odd ones included."""

import base64
import collections
import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skymatch.llm import bpe, language_model, line_dedup, packing, quality, simhash, token_counts

DOCS = "doc_id long, text string, text_hash string, key int"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, empty and long texts, repeated rows and ids, exact copies."""
    texts = {1: None, 2: "", 3: " \t\n", 4: "one", 5: prose(5, 30_000), 6: prose(6, 400), 7: prose(6, 400), 8: "a b c d e " * 40}
    texts |= {9: "Été — 漢字 😀 it's we'll\n\n  two  blanks\x1c\u00a0<|endoftext|> 123", 10: "x" * 5000, 11: prose(11, 1100)}
    return [(i, t, "clash", 0) for i, t in texts.items()] + [(6, texts[6], "clash", 0), (4, "another text of id four", "clash", 0), (None, prose(12, 50), "clash", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_bpe_equals_tiktoken_and_round_trips(docs, rows):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    codec = bpe.codec(path)
    expected = tiktoken.Encoding("expected", pat_str=packing.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(0)
    signs = "'''ssttrreevvmlldd aZ  \n\t1٣½!.\"é漢\u3000😀\x1c\x85"
    for _ in range(5000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 14)))
        assert codec.encode(text).tolist() == expected.encode_ordinary(text), repr(text)
    encoded = docs.select("text", bpe.encode(F.col("text"), path).alias("e"))
    back = encoded.select("text", "e.*", bpe.decode(F.col("e.ids"), path).alias("bytes")).collect()
    for row in back:
        text = row["text"] or ""
        assert row["ids"] == expected.encode_ordinary(text)
        assert bytes(row["bytes"]) == text.encode()
        assert len(row["offsets"]) == len(row["ids"]) and row["offsets"][:1] == [0][: len(row["ids"])]
    digests = docs.select("text", bpe.round_trip(F.col("text"), path).alias("d")).select("text", "d.*").collect()
    assert all(d["decoded_sha256"] == hashlib.sha256((d["text"] or "").encode()).hexdigest() for d in digests)


def test_long_and_short_merges_agree():
    codec = bpe.codec(tokenizer_file("byte_bpe_50k.tiktoken"))
    for word in prose(3, 500).encode().split():
        assert codec._merge_short(word) == codec._merge_long(word)


def test_packing_places_every_token_once(docs, no_docs, rows):
    path = tokenizer_file("byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    packed = packing.pack_documents(docs, path).collect()
    ids = collections.Counter((i, len(reference.encode(t or "", add_special_tokens=False).ids) + 1) for i, t, *_ in rows)
    lengths = collections.Counter()
    for r in packed:
        lengths[r["doc_id"]] += r["length"]
    expected = collections.Counter()
    for (i, n), times in ids.items():
        expected[i] += n * times
    assert lengths == expected
    for i, t, *_ in rows[3:5]:
        whole = np.array([*reference.encode(t, add_special_tokens=False).ids, packing.END_ID], "<u4")
        pieces = [r for r in packed if r["doc_id"] == i and r["start"] + r["length"] <= len(whole)]
        assert any(r["ids_crc32"] == zlib.crc32(whole[r["start"] : r["start"] + r["length"]].tobytes()) for r in pieces)
    by_sequence = collections.defaultdict(list)
    for r in packed:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(no_docs, path).count() == 0


def test_packing_is_close_to_the_lower_bound():
    lengths = np.random.default_rng(1).integers(1, 1024, 5000)
    sequence, _ = packing.place(lengths)
    assert sequence.max() + 1 <= 1.02 * math.ceil(lengths.sum() / 1024)


def test_token_counts_add_up_and_follow_the_rule(docs, no_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    for row in docs.select("text", token_counts.section_tokens(F.col("text"), path).alias("s")).collect():
        text = row["text"] or ""
        assert sum(s["n_tokens"] for s in row["s"]) == len(reference.encode(text, add_special_tokens=False).ids)
        assert "".join(text[s["start"] : s["end"]] for s in row["s"]) == text
    # Tokens 0-2, 2-6 and 6-9 over sections 0-3, 3-5 and 7-9: the second token ties at
    # one byte and two, so the second section gets it; the third overlaps only the last.
    section, crossing = token_counts.allocate(np.array([2, 6, 9]), np.array([[0, 3], [3, 5], [7, 9]]))
    assert section.tolist() == [0, 1, 2] and crossing.tolist() == [False, True, False]
    section, _ = token_counts.allocate(np.array([4]), np.array([[0, 2], [2, 4]]))
    assert section.tolist() == [0]
    assert no_docs.select(token_counts.section_tokens(F.col("text"), path)).count() == 0


def test_quality_statistics_equal_a_plain_count(docs):
    def plain(text):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
        return len(words), len(covered)

    for row in docs.select("text", quality.quality_report(F.col("text")).alias("q")).select("text", "q.*").collect():
        assert (row["n_words"], row["n_repeat_words"]) == plain(row["text"])
        assert row["base_failed"] == (row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"])
        assert not (row["kept"] and row["base_failed"])


def test_compression_bands_reject_repetition_and_noise(spark):
    rng = random.Random(2)
    noise = " ".join("".join(rng.choices("".join(map(chr, range(33, 127))), k=12)) for _ in range(2000))
    repeated = " ".join(f"{w} again {i % 7}" for i, w in enumerate(["page", "item"] * 3000))
    texts = spark.createDataFrame([("noise", noise), ("repeated", repeated), ("prose", "The " + prose(1, 900))], "kind string, text string")
    kept = {r["kind"]: r["kept"] for r in texts.select("kind", quality.quality_report(F.col("text"))["kept"].alias("kept")).collect()}
    assert kept == {"noise": False, "repeated": False, "prose": True}


def test_recurring_lines_stay_in_one_document(spark, docs, no_docs):
    notice = "All of these pages were printed on " + "the old press of the town by hand and with great care 17"
    made = [(i, "\n".join([prose(100 + i, 40), notice.replace("17", str(i)), prose(200 + i, 40)]), "clash", 0) for i in range(20, 30)]
    copied = [(i, "\n".join([prose(7, 60), prose(8, 60)]), "clash", 0) for i in range(40, 60)]
    both = docs.unionByName(spark.createDataFrame(made + copied, DOCS))
    result = line_dedup.drop_recurring_lines(both, count_col="dropped")
    assert result.columns == [*docs.columns, "dropped"]
    out = {(r["doc_id"], r["text"]): r["dropped"] for r in result.collect()}
    lost = {i: n for (i, _), n in out.items() if n}
    assert lost == {i: 1 for i in range(21, 30)}  # the first keeps the notice; copies keep all
    assert result.count() == both.count()
    assert line_dedup.drop_recurring_lines(no_docs).count() == 0


def test_passages_inside_of_lines_stay_in_one_document(spark):
    # Made-up documents of one paragraph; from id 5 on they hold the same passage.
    passage = " ".join(f"{prose(900 + k, 9)}." for k in range(8))
    own = {i: [" ".join(f"{prose(1000 * i + k, 10)}." for k in part) for part in (range(6), range(6, 12))] for i in range(1, 15)}
    texts = {i: f"{a} {passage} {b}" if i >= 5 else f"{a} {b}\n\n {a}" for i, (a, b) in own.items()}
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in texts.items()], DOCS)
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(docs).collect()}
    assert out == {i: t if i <= 5 else " ".join(own[i]) for i, t in texts.items()}


def test_copies_do_not_protect_a_notice(spark):
    # Made-up documents: ten different ones and one copied 40 times hold the same notice.
    notice = prose(1, 14)
    own = {i: (prose(300 + min(i, 20), 40), prose(400 + min(i, 20), 40)) for i in range(10, 60)}
    docs = spark.createDataFrame([(i, f"{a}\n{notice}\n{b}", "clash", 0) for i, (a, b) in own.items()], DOCS)
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(docs).collect()}
    assert out == {i: f"{a}\n{notice}\n{b}" if i == 10 else f"{a}\n{b}" for i, (a, b) in own.items()}


def test_passages_are_cut_at_their_first_and_last_word(spark):
    # Made-up documents: the same 60 words, without a full stop, in the middle of a sentence.
    own = {i: (f"{prose(800 + i, 9)}. {prose(820 + i, 20)}", f"{prose(840 + i, 20)}.\n{prose(860 + i, 30)}") for i in range(1, 9)}
    docs = spark.createDataFrame([(i, f"{a} {prose(880, 60)} {b}", "clash", 0) for i, (a, b) in own.items()], DOCS)
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(docs).collect()}
    assert out == {i: f"{a} {prose(880, 60)} {b}" if i == 1 else f"{a} {b}" for i, (a, b) in own.items()}


def test_two_documents_are_enough_for_a_passage(spark):
    # Made-up documents that have nothing in common but one sentence.
    texts = {i: [f"{prose(700 + i, 40)}.", f"{prose(710 + i, 40)}."] for i in (1, 2)}
    docs = spark.createDataFrame([(i, f"{a} {prose(720, 30)}. {b}", "clash", 0) for i, (a, b) in texts.items()], DOCS)
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(docs).collect()}
    assert out == {1: f"{texts[1][0]} {prose(720, 30)}. {texts[1][1]}", 2: " ".join(texts[2])}


def test_a_notice_leaves_texts_that_are_mostly_notice(spark):
    # Made-up documents: three quarters of each are the same notice.
    notice = "\n".join(prose(500 + k, 15) for k in range(20))
    own = {i: prose(600 + i, 100) for i in range(40)}
    docs = spark.createDataFrame([(i, f"{t}\n{notice}", "clash", 0) for i, t in own.items()], DOCS)
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(docs).collect()}
    assert sum(out[i] == t for i, t in own.items()) >= 30 and out[0] == f"{own[0]}\n{notice}"


def brute_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, docs, no_docs, rows):
    base = prose(50, 300).split()
    near = []
    for i in range(60, 100):  # near copies: a few words of a long text are replaced
        words = list(base)
        for k in random.Random(i).sample(range(300), i % 4):
            words[k] = "changed"
        near.append((i, " ".join(words), "clash", 0))
    every = rows + near
    prints = [brute_simhash(t) for _, t, *_ in every]
    group = list(range(len(every)))
    for _ in every:
        for a in range(len(every)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    least = {}
    for g, (i, *_) in zip(group, every):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    expected = collections.Counter((i, p, least.get(g)) for (i, *_), p, g in zip(every, prints, group))
    found = simhash.near_duplicates(spark.createDataFrame(every, DOCS))
    got = collections.Counter((r["id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found.collect())
    assert got == expected
    kept = simhash.drop_near_duplicates(spark.createDataFrame(every, DOCS))
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_chains_connect_what_close_pairs_connect():
    rng = np.random.default_rng(0)
    seeds = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    nodes = np.unique(np.concatenate([seeds, *(seeds ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for a, b in rng.integers(0, 63, (8, 2)))]))
    index = {int(v): i for i, v in enumerate(nodes.view(np.int64))}

    def components(pairs):
        parent = list(range(len(nodes)))

        def root(i):
            while parent[i] != i:
                i = parent[i]
            return i

        for a, b in pairs:
            parent[root(a)] = root(b)
        return len({(root(i)) for i in range(len(nodes))})

    close = np.argwhere(np.bitwise_count(nodes[:, None] ^ nodes) <= 3)
    assert components((index[a], index[b]) for a, b in simhash.chains(nodes, 3)) == components(close.tolist())


def test_language_model_counts_and_held_out_scores(spark, no_docs):
    common = prose(1, 60).split()
    rng = random.Random(4)
    follows = {w: rng.sample(common, 3) for w in common}  # each word has three that may follow it

    def text():
        words = [rng.choice(common)]
        while len(words) < 80:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words)

    made = [(i, text()) for i in range(400)] + [(1, None), (None, "unseen Words"), (401, "")]
    result = language_model.score_documents(spark.createDataFrame(made, "doc_id long, text string"))

    def tokens(t):
        return [*(t or "").encode().lower().split(), None]

    def held_out(i):
        return i is not None and zlib.crc32(str(i).encode()) % 7 == 2

    count = collections.Counter(w for i, t in made if not held_out(i) for w in tokens(t))
    n, v = sum(count.values()), len(count)
    expected = collections.Counter()
    for i, t in made:
        base = sum(math.log10((count[w] + 1) / (n + v + 1)) for w in tokens(t))
        expected[i, held_out(i), len(tokens(t)), sum(count[w] > 0 for w in tokens(t)), n, round(base, 6)] += 1
    rows = result.collect()
    assert collections.Counter((r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in rows) == expected
    unseen = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in unseen) > 0.6 * sum(r["base_score"] for r in unseen)  # higher: less negative
    assert all(r["score"] < 0 for r in rows)
    assert language_model.score_documents(no_docs.select("doc_id", "text")).count() == 0


def test_text_that_occurs_once_stays(spark):
    # Made-up documents: lines that share their first half, or their first 12 of 24 words.
    texts = {1: f"{prose(1, 30)} {prose(2, 30)}", 2: f"{prose(1, 30)} {prose(3, 30)}", 3: f"{prose(4, 12)} {prose(5, 12)}", 4: f"{prose(4, 12)} {prose(6, 12)}"}
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(spark.createDataFrame([(i, t, "clash", 0) for i, t in texts.items()], DOCS)).collect()}
    assert prose(3, 30) in out[2] and out[3] == texts[3] and out[4] == texts[4]
    # Made-up log lines, each with a name of its own.
    logs = [(i, f"{prose(40 + i, 30)}\nUser {prose(60 + i, 1)} logged in from the main office today", "clash", 0) for i in range(8)]
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(spark.createDataFrame(logs, DOCS)).collect()}
    assert out == {i: t if i == 0 else t.split("\n")[0] for i, t, *_ in logs}


def test_every_code_point_is_split_as_tiktoken_splits_it():
    # Single bytes only, so the number of pieces shows in no id: each kind is told by its neighbours.
    ranks = {bytes([b]): b for b in range(256)} | {b"a" * 2: 256}
    expected = tiktoken.Encoding("expected", pat_str=packing.SPLIT.replace("| ?", "|x?"), mergeable_ranks=ranks, special_tokens={})
    assert expected.encode_ordinary("aa") == [256]
    for kind, code in (("L", bpe.LETTER), ("N", bpe.NUMBER)):
        only = tiktoken.Encoding(kind, pat_str=rf"\p{{{kind}}}+", mergeable_ranks=ranks, special_tokens={})
        known = bpe._symbols() == code
        points = np.r_[0:0xD800:1, 0xE000 : 0x110000 : 1]
        for part in np.array_split(points, 500):
            found = bytes(b for i in only.encode_ordinary("|".join(map(chr, part))) for b in (b"aa" if i == 256 else bytes([i]))).decode()
            assert found == "".join(chr(c) for c in part if known[c])


def test_prose_with_a_large_part_of_noise_is_rejected():
    # Made-up noise: random bytes as base64, in lines as in mail attachments.
    noise = base64.b64encode(random.Random(5).randbytes(13_500)).decode()
    noise = "\n".join(noise[i : i + 76] for i in range(0, len(noise), 76))
    compressor = zstandard.ZstdCompressor(level=3)
    words = [prose(i, 1) for i in range(300)]
    text = " ".join(random.Random(6).choices(words, k=3500)).encode()
    assert quality.compression(text, compressor)[2]
    assert not quality.compression(text + b"\n" + noise.encode(), compressor)[2]
