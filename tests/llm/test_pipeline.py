"""Documents followed through all stages, on made-up rows."""

import random

import corpus_pipeline


def prose(seed, words):
    rng = random.Random(seed)
    vocabulary = ["".join(random.Random(i).choices("abcdefghijklmnoprstuvw", k=random.Random(-i).randint(2, 9))) for i in range(4000)]
    return " ".join(rng.choice(vocabulary) for _ in range(words))


NOTICE = "This page was printed by the press of the old town"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def staged_results(spark, rows, tmp_path):
    spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs, results = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs)
    return results


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    own = {i: prose(i, 3000 if i == 5 else 300) for i in range(1, 9)}
    rows = [(i, f"{t}\n{NOTICE}" if i <= 4 else t) for i, t in own.items()]
    near = own[5].split()
    near[150] = "changed"
    rows += [(20, own[5]), (21, " ".join(near)), (22, own[6]), (8, own[8])]  # copies, a near copy and a repeated row
    rows += [(30, None), (31, ""), (32, "too short"), (33, "again and again " * 200), (None, prose(40, 300))]
    good, shorter, single, packed = staged_results(spark, rows, tmp_path)
    ids = lambda df: sorted((r["doc_id"] for r in df.collect()), key=lambda i: (i is None, i))
    assert ids(good) == [1, 2, 3, 4, 5, 6, 7, 8, 8, 20, 21, 22, None]
    assert good.columns == shorter.columns == single.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    texts = {r["doc_id"]: r for r in shorter.collect()}
    assert texts[1]["text"] == f"{own[1]}\n{NOTICE}" and [texts[i]["text"] for i in (2, 3, 4)] == [own[i] for i in (2, 3, 4)]
    assert texts[20]["text"] == own[5] and all(r["n_chars"] == len(r["text"]) for r in texts.values())
    assert ids(single) == [1, 2, 3, 4, 5, 6, 7, 8, None]
    assert {r["doc_id"] for r in packed.collect()} == {1, 2, 3, 4, 5, 6, 7, 8, None}


def test_no_documents_pass_all_stages(spark, tmp_path):
    assert [df.count() for df in staged_results(spark, [], tmp_path)] == [0, 0, 0, 0]
