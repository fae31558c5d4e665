"""Stages of the corpus pipeline on small rows made up for the tests."""

import corpus_pipeline
from tests.llm.test_text_operators import prose


def test_texts_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 %", None), (3, None, "en")], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.keep_identified(spark, docs, "").collect()] == [(1, "some words", None)]


def test_a_text_stays_when_another_with_its_id_is_a_copy(spark):
    copied, unique = prose(31, 100), prose(32, 100)
    rows = [(1, copied), (2, copied + " more"), (2, unique), (2, unique), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert {tuple(r) for r in got} == {(1, copied), (2, unique), (None, copied)} and len(got) == 3


def test_benchmark_texts_go_by_text_not_by_id(spark, tmp_path):
    item, clean = prose(41, 60), prose(42, 100)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"{clean} {item}"), (1, clean), (None, item), (None, clean), (2, None)], "doc_id long, text string")
    got = corpus_pipeline.keep_clean_of_benchmarks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [(1, clean), (None, clean), (2, None)]))


def test_columns_named_like_inner_ones_change_nothing(spark, tmp_path):
    spark.createDataFrame([(1, prose(41, 60))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    own = ["judged", "Document_Key", "mix_row", "mix_size", "mix_parts", "_row", "_judged"]
    rows = [(i, prose(50 + i, 80), "en", f"s{i % 2}", *own) for i in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *own])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", *own]
        assert {r.doc_id for r in docs.collect()} == {0, 1, 2, 3}  # the mix may repeat some
        assert {tuple(r)[4:] for r in docs.collect()} == {tuple(own)}
