"""Packing: exact round trip of the tokens, and close to the fewest sequences."""

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm import packing as P


def tokens_by_the_other_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2]


TEXTS = [(1, "A short text."), (2, None), (3, ""), (None, "without id"), (1, "A short text."), (4, "word and " * 3000),
         (5, "é中😀 <|endoftext|> it's\n\n  x\t" * 40), (6, " " * 5000), (7, "ab" * 40_000)]


def test_sequences_hold_every_token_once(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "1 AS part", "2 AS length").repartition(3)
    rows = P.pack(spark, P.tokenize_pieces(spark, docs, capacity=256), capacity=256).collect()
    sequences = defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    texts = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id or 0, r.start)):
        texts[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist() if not (r.doc_id == 1) else []
    for doc_id, text in TEXTS:
        if doc_id != 1:
            assert texts[doc_id] == tokens_by_the_other_library(text)
    assert sum(r.doc_id == 1 for r in rows) == 2
    assert all(r.length == 256 for r in rows if r.piece > 0)


def test_an_empty_table_gives_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert P.pack(spark, P.tokenize_pieces(spark, docs)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 3000), max_size=12))
def test_plan_places_every_piece_without_overlap(histogram):
    counts = np.zeros(41, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    plan = P.plan_packing(counts, 40)
    length = np.repeat(np.arange(41), counts)
    number = np.concatenate([np.arange(n) for n in counts]).astype(np.int64)
    sequence, offset = plan.place(length, number)
    order = np.lexsort((offset, sequence))
    sequence, offset, length = sequence[order], offset[order], length[order]
    new = np.concatenate(([True], sequence[1:] != sequence[:-1])) if len(length) else np.empty(0, bool)
    ends = offset + length
    assert (offset[new] == 0).all() and (offset[~new] == ends[:-1][~new[1:]]).all() and (ends <= 40).all()
    assert plan.sequences == len(set(sequence.tolist()))
    # Best-fit decreasing never needs more than 11/9 of the optimum and 6/9 of a sequence.
    assert plan.sequences <= 11 / 9 * sum(n for _, n in P.best_fit(counts, 40)) + 1


@pytest.mark.parametrize("scale", [1, 50])
def test_few_more_sequences_than_the_tokens_need(scale):
    rng = np.random.default_rng(5)
    lengths = np.minimum(rng.lognormal(5.5, 1, 20_000).astype(int) + 1, 1024)
    counts = np.bincount(lengths, minlength=1025) * scale
    need = -(-int(counts @ np.arange(1025)) // 1024)
    assert P.plan_packing(counts, 1024).sequences <= 1.003 * need


#: Histograms of few lengths, the capacity, and the least total use of fillings, worked out by hand.
SMALL = [({6: 30, 5: 40, 3: 7}, 10, 50),    # a 6 leaves room for a 3 only, two 5s share
         ({4: 90, 3: 60}, 10, 60),          # 4+3+3 takes all 3s, the other 4s go in pairs
         ({7: 20, 3: 20}, 10, 20),          # every pair is full
         ({4: 5}, 10, 2.5)]                 # half a filling is allowed


@pytest.mark.parametrize("histogram, capacity, least", SMALL)
def test_fractional_solution_is_near_the_optimum(histogram, capacity, least):
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    fillings = P.fractional_fillings(counts, capacity)
    covered = sum(filling * times for filling, times in fillings)
    assert (np.abs(covered - counts) <= 2e-3 * counts).all()
    assert all(filling @ np.arange(capacity + 1) <= capacity for filling, _ in fillings)
    assert 0.995 * least <= sum(times for _, times in fillings) <= 1.02 * least
