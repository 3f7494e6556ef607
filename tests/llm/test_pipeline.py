import random

import corpus_pipeline


def test_stages_keep_clean_rows_and_columns(spark, tmp_path):
    chance = random.Random(10)
    word = lambda: "".join(chance.choices("abcdefghijklmnop", k=6))
    text = lambda n: " ".join(word() for _ in range(n))
    item, base = text(40), text(400)
    # Made-up insults for the test.
    toxic = [(1000 + i, text(30) + " blorgface snarkwit " + text(5)) for i in range(120)]
    clean = [(i, text(60)) for i in range(200)]
    rows = toxic + clean + [(300, base), (301, base + " "), (302, base.replace(" ", "  ", 1)), (303, base + " end"), (304, text(20) + " " + item), (305, None), (305, None), (None, text(50))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, text_hash string, fingerprint int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i, _ in toxic] + [(i, 0) for i, _ in clean], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        kept = spark.read.parquet(f"{tmp_path}/{number}")
        assert kept.columns == docs.columns, name
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and sum(i is not None and i >= 1000 for i in ids) <= 3
    assert sum(i is not None and i < 200 for i in ids) >= 196
    assert 304 not in ids and 305 in ids and None in ids and len({300, 301, 302} & set(ids)) <= 1
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(ids)
    assert corpus_pipeline.STAGES[2][1](spark, kept.limit(0), str(tmp_path)).count() == 0


def test_near_copies_go_by_text_where_ids_are_missing_or_shared(spark, tmp_path):
    chance = random.Random(12)
    texts = [" ".join("".join(chance.choices("abcdefghijklmnop", k=6)) for _ in range(60)) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, texts[4]), (None, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).collect()
    assert sorted((r.text, r.doc_id) for r in kept if r.doc_id) == sorted([(texts[2], 7), (texts[3], 7), (texts[4], 8)])
    assert {r.text for r in kept if r.doc_id is None} == {texts[0], texts[1]}
