"""The stages together, on rows that repeat, share ids and carry columns with awkward names."""

import corpus_pipeline
from dropledger.llm.language import known_language
from dropledger.llm.similar import one_of_each_group
from tests.llm.corpus import frame, rows, words


def test_unique_texts_that_share_an_id_stay(spark):
    a, b = " ".join(words(1, 60)), " ".join(words(2, 60))
    made = spark.createDataFrame([(1, a, "x"), (2, a, "x"), (2, b, "x"), (2, b, "x"), (None, b, "y"), (3, None, "z"), (3, None, "z")], "doc_id long, text string, _other string")
    assert sorted((r["text"] for r in one_of_each_group(made).collect()), key=str) == sorted([a, b, None], key=str)


def test_a_label_for_unknown_languages_is_a_language(spark):
    made = frame(spark, [(i, text, lang, None, 0, "own") for i, (text, lang) in enumerate([(" ".join(words(1, 40)), "und"), ("12 34", "und"), (None, "und")])])
    assert [r["doc_id"] for r in known_language(made).collect()] == [0]


def test_all_stages(spark, tmp_path):
    docs = frame(spark, [*rows(), *rows()]).withColumnRenamed("chunk", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(words(1, 120)[:30]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept.count(), stage(spark, kept, str(tmp_path))
        assert kept.schema == docs.schema, name
        assert name == "mixing" or 0 < kept.count() < before or name == "repeated passages"
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.schema == docs.schema and found.count() > 0
    assert not [r for r in found.collect() if " ".join(words(1, 120)[:30]) in r["text"]]
