"""The stages in a row, on made-up documents."""

import corpus_pipeline
from tests.llm.helpers import SCHEMA, odd_documents, prose


def test_each_stage_drops_what_it_should(spark, tmp_path):
    good = [prose(i, 60).replace("7 ", "7. ") for i in range(300)]
    bad = [prose(i, 60).upper().replace(" ", "!! ") for i in range(300, 400)]
    near = good[1].replace(" ", "\n", 1).upper().lower() + " end"
    texts = [*good, *bad, good[0].replace(" ", "  "), near, prose(8, 30) + " " + prose(77, 30), ""]
    docs = spark.createDataFrame([(i, t, "en", "s", None, 1, "x", -1, None) for i, t in enumerate(texts)], SCHEMA)
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(77, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.schema.names == [f.split()[0] for f in SCHEMA.split(", ")]
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert not kept["quality"] & set(range(300, 400)) and len(kept["quality"] & set(range(300))) >= 297
    assert kept["quality"] - kept["exact_copies"] == {400}
    assert 402 in kept["near_copies"] and kept["near_copies"] - kept["benchmark_leaks"] == {77, 402}
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept["benchmark_leaks"]


def test_rows_without_an_id_or_with_a_repeated_one(spark, tmp_path):
    folder = str(tmp_path)
    leak = prose(77, 30)
    rows = [(1, prose(1, 60)), (1, prose(1, 60)), (2, prose(2, 50)), (2, leak), (None, leak), (None, prose(3, 40)),
            (None, prose(3, 40)), (None, prose(1, 60)), (4, prose(4, 55))]
    spark.createDataFrame([(i, t, "en", "s", None, 1, "x", -1, None) for i, t in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
    want = [(1, prose(1, 60)), (2, prose(2, 50)), (4, prose(4, 55)), (None, prose(3, 40))]
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(want, key=str)
    packed = corpus_pipeline.run(spark, folder).where("start = 0").collect()
    assert sorted((r.doc_id for r in packed), key=str) == [1, 2, 4, None]


def test_short_benchmark_items_only_take_documents_they_make_up(spark, tmp_path):
    folder = str(tmp_path)
    docs = spark.createDataFrame([(1, "What is the capital?"), (2, prose(2, 40) + " the " + prose(3, 9)), (3, "The")], "doc_id long, text string")
    spark.createDataFrame([(1, "the"), (2, "what is the capital")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert [r.doc_id for r in corpus_pipeline.drop_leaks(spark, docs, folder).collect()] == [2]


def test_odd_rows_pass_through(spark, tmp_path):
    folder = str(tmp_path)
    odd_documents(spark).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {None, 0, 3, 4, 7, 8, 9}
