"""The whole way from documents to token ids, over a small invented corpus with planted faults."""

import random

import corpus_pipeline


def test_each_stage_removes_what_it_should(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = {i: prose(80) for i in range(400)}
    item, long_text = prose(40), prose(900)
    texts |= {
        500: " ".join(f"%%{rng.random()}" for _ in range(80)),  # junk
        501: texts[7].capitalize(),  # a copy but for case
        502: long_text,
        503: f"{long_text} {words[0]}",  # a near copy
        504: f"{prose(40)} {item} {prose(40)}",  # holds a test item
    }
    tables = {
        "documents": ([(i, t, "en", "web", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, 0) for i in range(400)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    near = {502, 503} & set(found)
    assert len(near) == 1
    assert set(found) - near == set(range(400)) - {7} | {501}
    assert all(r.text == texts[i] and len(r.ids) > 0 for i, r in found.items())


def test_no_task_encodes_and_decodes(spark, capsys):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    encoded = corpus_pipeline.encode(spark, docs, "")
    encoded.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    assert encoded.select("doc_id", "text").collect() == docs.collect()
