"""The pipeline as a whole: each stage's decisions show in the next one's input.

The credentials and texts here are made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline as C

rng = random.Random(12)
WORDS = {"en": "the and of that with from have this were their which would there people about after".split(),
         "de": "der die und nicht eine sich auch werden wurde über können müssen schön größer straße".split()}


def prose(lang, n=80):
    return " ".join(rng.choices(WORDS[lang], k=n)) + "."


def made_up_documents():
    rows = [(i, prose(lang), lang, f"src{i % 3}") for i in range(240) for lang in ["en" if i % 3 else "de"]]
    copied = rows[10][1]
    rows += [(1000 + i, copied, "en", "src0") for i in range(5)]
    rows += [(2000, "123 456 !!!", "en", "src1"), (2001, None, "en", "src1"), (2002, "", None, None),
             (2003, prose("de") + " password=abcdef123 " + prose("de"), None, "src2")]
    return rows


def test_each_stage_takes_effect(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string, source string").withColumn(
        "n_chars", F.char_length("text").cast("long")).withColumn("copies", F.lit("extra"))
    at = {}
    for name, stage in C.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        docs = C.stage_table(spark, out, name)
        at[name] = docs.toPandas()
    ids = {name: set(rows.doc_id) for name, rows in at.items()}
    assert ids["identify_language"] >= set(range(240)) and not ids["identify_language"] & {2000, 2001, 2002}
    assert at["identify_language"].set_index("doc_id").lang[2003] == "de"
    assert ids["drop_near_duplicates"] == ids["identify_language"] - set(range(1000, 1005))
    assert ids["redact_secrets"] == ids["drop_near_duplicates"]
    text = at["redact_secrets"].set_index("doc_id").text
    assert "[SECRET]" in text[2003] and "abcdef123" not in text[2003] and "[SECRET]" not in text[5]
    assert ids["mix_sources"] <= ids["redact_secrets"] and at["mix_sources"].groupby("doc_id").size().max() <= 3
    packed = C.STAGES[-1][1](spark, docs, "").toPandas()
    assert set(packed.doc_id) == ids["mix_sources"]
    assert packed.groupby("sequence_id").length.sum().max() <= 1024


def test_documents_without_any_language_label_stay(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string, source string").withColumn(
        "lang", F.lit(None).cast("string"))
    kept = C.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in made_up_documents()} - {2000, 2001, 2002}


def test_an_empty_table_runs_through(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in C.STAGES:
        docs = C.stage_table(spark, stage(spark, docs, ""), name)
    assert docs.count() == 0
