"""Benchmark items in documents, and the stages from documents to token ids."""

import os

import corpus_pipeline
from shoplens.llm.benchmark_leaks import find_leaks, remove_leaks


def test_leaks_match_brute_force(spark):
    words = [f"w{i}" for i in range(400)]
    item = " ".join(words[100:130])
    docs = spark.createDataFrame([
        (1, " ".join(words)), (1, "another text of one id"), (2, item.upper().replace(" ", ", ")), (3, " ".join(words[105:130])),
        (4, " ".join(words[100:126])), (5, None), (6, ""), (None, item), (2, item.upper().replace(" ", ", ")), (7, "of")],
        "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (10, item), (11, None), (12, "of"), (13, " ".join(words[300:306]))],
                                  "item_id long, text string")
    got = sorted((str(r["doc_id"]), r["item_id"], r["shared"], r["shingles"]) for r in find_leaks(docs, items).collect())
    # 21 of 26 shingles are enough, and the item of six words lies in the first text
    assert got == [("1", 10, 26, 26), ("1", 13, 2, 2), ("2", 10, 26, 26), ("3", 10, 21, 26), ("4", 10, 22, 26),
                   ("None", 10, 26, 26)]
    assert sorted(r["doc_id"] for r in remove_leaks(docs, items).collect()) == [1, 5, 6, 7]
    assert find_leaks(docs, items.limit(0)).count() == 0 and find_leaks(docs.limit(0), items).count() == 0


def test_pipeline_keeps_columns_and_restores_texts(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(data, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, data).columns == docs.columns
    result = corpus_pipeline.run(spark, data)
    assert 0 < result.count() < docs.count() and result.where("not restored").count() == 0
