"""The stages of the corpus pipeline on made-up documents."""

import random

from corpus_pipeline import STAGES, cut_repeated_passages, drop_near_duplicates, run


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(6)
    letters = {"aa": "abcde", "bb": "fghij"}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=6)) for _ in range(60))
    docs = [(k, text(lang), lang, "s", 1, "extra") for k in range(200) for lang in [("aa", "bb")[k % 2]]]
    docs = [(k, t + " vileword meanword" if k % 5 == 3 else t, *rest) for k, t, *rest in docs]
    docs += [(500, docs[0][1], "aa", "s", 1, None), (501, None, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, score string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, int(k % 5 == 3)) for k in range(200)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    table = source = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == source.columns
    clean = {k for k in range(200) if k % 5 != 3}
    assert {r["doc_id"] for r in table.select("doc_id").collect()} == clean
    assert {r["doc_id"] for r in run(spark, str(tmp_path)).select("doc_id").collect()} == clean


def test_copy_with_a_fifth_appended_is_a_near_duplicate(spark):
    words = [f"word{k}" for k in range(900)]
    texts = [words[:500], words[:600], words[:500] + words[600:740]]  # 0.83 and 0.78 of the first one's shingles
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"] for r in drop_near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_only_remains_of_cut_characters_go(spark):
    passage = " ".join(f"word{k}" for k in range(30))
    # made-up texts; é and ĩ end with the same byte, so the cut parts ĩ
    docs = spark.createDataFrame([(1, "a\ufffdb é" + passage), (2, "c\ufffdd ĩ" + passage)], "doc_id long, text string").selectExpr("*", "0L as n_chars")
    found = {r["doc_id"]: r["text"] for r in cut_repeated_passages(spark, docs, "").collect()}
    assert found == {1: "a\ufffdb é" + passage, 2: "c\ufffdd "}
