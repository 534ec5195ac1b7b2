"""The similarity join against a comparison of all pairs."""

import os
import random

import pytest

from strata.llm import jaccard as J, jobs

BLANKS = " \t\n\r\x0b\f"


def words(text):
    out = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in BLANKS[1:]:
        out = out.replace(c, " ")
    return [w for w in out.split(" ") if w]


def expected(rows, shingle, percent):
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted(((d, len(s), least.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=repr)


def result(spark, rows, shingle, percent):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, grp int")
    return sorted(map(tuple, J.near_duplicates(spark, docs, shingle=shingle, percent=percent).collect()), key=repr)


@pytest.mark.parametrize("shingle, percent", [(4, 85), (5, 80), (1, 50)])
def test_edited_copies_equal_all_pairs(spark, shingle, percent):
    rng = random.Random(shingle)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one"), (4, "ONE"), (5, "one two"), (6, "É é"), (7, "é é"), (None, "one"), (3, "one"),
            (8, "a b c"), (None, None)]
    passage = rng.choices(vocabulary, k=30)           # stands in many texts that are otherwise different
    for base in range(12):
        text = rng.choices(vocabulary, k=rng.randint(5, 90)) + (passage if base % 3 else [])
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(text)
            for _ in range(rng.randint(0, 4)):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], [rng.choice(vocabulary)], [copy[at], "new"]])
            rows.append((rng.randrange(10_000), " ".join(copy)))
    assert result(spark, rows, shingle, percent) == expected(rows, shingle, percent)


def test_the_limit_is_exact(spark):
    # 17 of 20 shingles in common are 85 per cent, 16 of 19 are not.
    rows = [(1, " ".join(f"a{i}" for i in range(20))), (2, " ".join(f"a{i}" for i in range(17))),
            (3, " ".join(f"b{i}" for i in range(19))), (4, " ".join(f"b{i}" for i in range(16)))]
    assert [r[2] for r in result(spark, rows, 1, 85)] == [1, 1, 3, 4]


def test_copies_that_are_too_different_are_seldom_compared(spark, monkeypatch):
    # Made-up text: each copy is a few edits too far from most others, so that all 28,680 pairs come close to the limit.
    rng = random.Random(7)
    text = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(240):
        copy = list(text)
        for at in rng.sample(range(4, 146), 2):
            copy[at] = f"new{i}x{at}"
        rows.append((i, " ".join(copy)))
    compared, stage = [], J.stage_table

    def counted(session, df, name):
        out = stage(session, df, name)
        if name == "pairs":
            compared.append(out.count())
        return out

    monkeypatch.setattr(J, "stage_table", counted)
    assert result(spark, rows, 4, 85) == expected(rows, 4, 85)
    assert 0 < sum(compared) < 10_000


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_whole_tables_equal_all_pairs(spark, data_root, table):
    folder = os.path.join(data_root, table)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = expected([tuple(r) for r in docs], 4, 85)
    assert sorted(map(tuple, jobs.run_jaccard_near_duplicates(spark, folder).collect()), key=repr) == want
    assert len({r[2] for r in want}) < len(want)


def test_an_empty_table_gives_no_rows(spark):
    assert result(spark, [], 5, 80) == []
