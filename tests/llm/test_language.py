"""Language identification: held-out accuracy, odd rows, and the gradients themselves."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import jobs
from strata.llm import language as L

#: Made-up sentences.
TEXTS = {"en": "the cat and the dog went with their friends to that house over there ",
         "de": "der Hund und die Katze gingen nicht über das schöne große Feld zurück ",
         "es": "el perro y la señora fueron después a la pequeña casa del niño también "}


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(1)
    names = sorted(TEXTS) * 40
    return L.train([" ".join(rng.permutation(TEXTS[x].split())).encode() for x in names], names, steps=150)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {k: v.astype("f8") * 0.5 for k, v in L._new_direction(rng, 3).items()}
    bytes_, into = rng.integers(0, 256, (7, 4)), rng.normal(0, 1, (7, 3, 4))
    loss = lambda: sum((g * h).sum() for g, h in zip(into, L._run(weights, bytes_, None)))
    kept = []
    list(L._run(weights, bytes_, None, kept))
    found = L._gradients(weights, bytes_, kept, into.astype("f8"))
    for name, at in [("gates", (4, 1)), ("gates", (0, 2)), ("state", (1, 2)), ("byte", (7, bytes_[2, 1])),
                     ("byte", (0, bytes_[3, 3]))]:
        before = weights[name][at]
        weights[name][at] = before + 1e-3
        up = loss()
        weights[name][at] = before - 1e-3
        down = loss()
        weights[name][at] = before
        assert found[name][at] == pytest.approx((up - down) / 2e-3, abs=0.02)


def test_every_position_is_labelled(network):
    text = TEXTS["en"] * 2 + TEXTS["de"] * 2
    labels = network.label_positions(text)
    half = len(TEXTS["en"].encode()) * 2
    assert len(labels) == len(text.encode())
    assert np.mean([x == "en" for x in labels[:half]]) > 0.9 and np.mean([x == "de" for x in labels[half:]]) > 0.9


def test_windows_side_by_side_pool_like_single_texts(network):
    texts = [(TEXTS[x] * n).encode() for n, x in enumerate(["en", "de", "es", "en", "de", "es", "en"] * 3)] + [b""]
    together = network.pooled(texts)
    assert np.allclose(together, np.concatenate([network.pooled([t]) for t in texts]), atol=1e-4)
    assert np.allclose(together[1:-1].sum(1), 1, atol=1e-3)


def test_odd_rows_keep_their_row(spark, network):
    rows = [(1, None), (2, ""), (3, "123 !?"), (6, "½ ² 123"), (7, "Ⅷ"), (None, TEXTS["de"]), (4, TEXTS["es"]), (4, TEXTS["es"]),
            (5, TEXTS["en"] * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("old"))
    got = [(r.doc_id, r.lang_pred, r.score) for r in L.identify(spark, docs, network).collect()]
    assert [(i, lang) for i, lang, _ in got] == [(1, "und"), (2, "und"), (3, "und"), (6, "und"), (7, "und"), (None, "de"), (4, "es"),
                                                 (4, "es"), (5, "en")]
    assert all(0 <= s <= 1 for _, _, s in got)
    assert L.identify(spark, docs.limit(0), network).count() == 0


def test_no_labelled_text_leaves_all_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert L.identify(spark, docs, jobs.fit_languages(spark, docs)).first().lang_pred == "und"


def test_held_out_documents_are_named_right(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lang = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    out = jobs.run_identify_languages(spark, folder).join(lang, "doc_id").where("held_out").toPandas()
    assert len(out) > 150 and (out.lang == out.lang_pred).mean() > 0.95


def test_copies_count_once_in_the_training_sample(spark):
    docs = spark.createDataFrame([(f"{TEXTS['en']}{i}", "en") for i in range(40) for _ in range(20)], "text string, lang string")
    rows = L.labelled_snippets(docs, per_language=10).collect()
    assert len(rows) == len({r.h for r in rows}) == 10
