"""The whole pipeline over small tables with odd rows."""

import random

import corpus_pipeline


def write_tables(spark, folder, docs):
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")


def test_pipeline_keeps_one_of_each_text_and_takes_odd_rows(spark, tmp_path):
    rng = random.Random(9)
    text = lambda: " ".join(rng.choice(["the", "river", "runs", "past", "old", "mills.", "stone", "bridge"]) for _ in range(80))
    texts = [text() for _ in range(60)]
    docs = [(i, texts[i] if i % 2 else texts[i].upper().replace(" ", "!! "), "en", f"s{i % 2}", 1) for i in range(60)]
    docs += [(100, texts[1], None, "s1", 1), (101, None, None, None, None), (102, "", "en", "empty", 0), (None, "", "en", "empty", 0)]
    write_tables(spark, tmp_path, docs)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r.doc_id for r in rows}
    assert 100 in found and 1 not in found
    assert set(range(3, 60, 2)) <= found and not found & {0, 2, 4, 101, 102, None}
    assert all(r.n_tokens == len(r.ids) / 4 > 0 for r in rows)


def test_pipeline_over_an_empty_table(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
