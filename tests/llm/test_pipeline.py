"""The whole corpus pipeline on small tables made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from railspark.session import work_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng, n):
    return " ".join("".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n))


def _folder(spark, rows, items, extra=()):
    path = work_path(spark, "corpus")
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in extra:
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} of "), "doc_id"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("labels", [True, False])
@pytest.mark.parametrize("extra", [(), ("lang_pred", "score", "leaks", "row", "doc")])
def test_every_clean_document_reaches_the_end(spark, labels, extra):
    rng = random.Random(12)
    texts = [_prose(rng, 60) for _ in range(12)]
    item = _prose(rng, 30)
    # The last four: a copy, one with a benchmark item, one without letters, none.
    texts += [texts[3], f"{texts[0]} {item} {texts[1]}", "12 34", None]
    rows = [(n, text, "aa" if labels and n % 2 else None, "s", 0) for n, text in enumerate(texts)]
    path = _folder(spark, [*rows, rows[5]], [(1, item)], extra)
    pieces = corpus_pipeline.run(spark, path).collect()
    assert {r.doc_id for r in pieces} == set(range(12)) and len(pieces) == 12


def test_stages_keep_all_columns_as_they_were(spark):
    rng = random.Random(13)
    # A made-up password.
    rows = [(n, f"{_prose(rng, 40)} password=Zq8Lw3Xv9Pt5", "aa", "s", 0) for n in range(6)]
    path = _folder(spark, rows, [(1, _prose(rng, 20))], ("lang_pred", "score", "leaks"))
    docs = before = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == before.columns
    kept = ["doc_id", "lang", "source", "lang_pred", "score", "leaks"]
    assert sorted(docs.select(*kept).collect()) == sorted(before.select(*kept).collect())
    assert all("Zq8" not in r.text and r.n_chars == len(r.text) for r in docs.collect())
    assert "n_chars" not in corpus_pipeline.hide_secrets(spark, before.drop("n_chars"), path).columns


def test_only_wanted_languages_stay(spark):
    rng = random.Random(14)
    other = str.maketrans("bdfglmnprstaeiou", "kqvwxzjhckqyyiey")
    rows = [(n, _prose(rng, 50).translate(other if n % 2 else {}), "ab"[n % 2], "s", 0) for n in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = corpus_pipeline.keep_known_languages(spark, docs, "", languages=["b"])
    assert {r.doc_id for r in left.collect()} == set(range(1, 40, 2))


def test_an_empty_corpus(spark):
    path = _folder(spark, [], [(1, "some item text")])
    assert corpus_pipeline.run(spark, path).count() == 0
