"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents become pieces of at most ``capacity`` tokens.  Only the histogram of
piece lengths, at most ``capacity`` numbers, decides how sequences are filled.
Choosing among all possible fillings is a linear program, the configuration program.
Multiplicative weights solve it: lengths that are still badly covered weigh more, a
knapsack over the capacity finds the best fillings at these weights, and each is used
a little before the weights change.  The solution is rounded to whole sequences, and
the pieces left are packed by best fit.

The plan then holds a few thousand fillings and how often each is used.  Pieces
are numbered within their length, without gathering a length in one task, and
the number alone tells each piece its sequence and place.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import configure, stage_table

#: How the public byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def piece_bounds(tokens: int, capacity: int) -> np.ndarray:
    """Where the pieces of a document start and end: all full but perhaps the first."""
    first = tokens % capacity or capacity
    return np.concatenate(([0], np.arange(first, tokens + 1, capacity)))


def tokenize_pieces(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    capacity: int = 1024, end_id: int = 2, vocabulary: str | None = None) -> DataFrame:
    """One row per piece: doc_id, piece (from 0), start, length and ids.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers; each
    document ends with ``end_id``.  Only documents longer than ``capacity`` are
    cut.  A null text is an empty document, so every row gives at least one
    piece; repeated rows and ids each give their own.  ``part`` and ``nth``
    number the pieces of each length within an input partition.  The vocabulary
    is a rank file, read here and sent to the workers; by default the 50k
    byte-level one in the folder TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = _encoding(ranks.value), np.array([end_id], "<u4")
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for key, part, value in zip(*(batch.column(i) for i in range(3))):
                ids = np.concatenate((encoding.encode_to_numpy(value.as_py() or "", allowed_special="all"), end))
                bounds = piece_bounds(ids.size, capacity).tolist()
                for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((key.as_py(), n, a, b - a, ids[a:b].astype("<u4").tobytes(), part.as_py(),
                                 int(seen[b - a])))
                    seen[b - a] += 1
                size += ids.size
                if size > 1_000_000:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    return docs.select(F.col(doc_id).cast("long"), F.spark_partition_id(), F.col(text)).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary, part int, nth long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["doc_id", "piece", "start", "length", "ids", "part", "nth"])


def knapsack(prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each room up to ``capacity``, the last piece of its filling with the highest total price (0: leave a token)."""
    lengths = np.flatnonzero(prices)
    worth, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    values = prices[lengths]
    upto = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        worth[room] = worth[room - 1]
        if n := upto[room]:
            total = values[:n] + worth[room - lengths[:n]]
            if total[best := int(total.argmax())] > worth[room]:
                worth[room], last[room] = total[best], lengths[best]
    return last


def fractional_fillings(counts: np.ndarray, capacity: int, passes: int = 300, rate: float = 0.5,
                        step: float = 0.1) -> list[tuple[np.ndarray, float]]:
    """Solve the configuration program: fillings, and how often to use each, for all counts at the least total use.

    Multiplicative weights.  Each length has a price: the room it takes, times a
    weight that decays exponentially with the share of its pieces placed so far.
    In every pass one knapsack table gives, for each length, the best filling at
    these prices that holds it.  These fillings are used a little, placing at
    most a share ``step`` of any length, before all weights are set anew.  The
    solution is the sum of these small steps, so no single pass decides it.  No
    length is covered more than once; pieces still open after the last pass are
    left to the rounding.
    """
    chosen: dict[tuple, float] = {}
    lacks = counts.astype(float)
    for _ in range(passes):
        open_ = np.flatnonzero(lacks > 1e-3 * counts)
        if not open_.size:
            break
        prices = np.zeros(capacity + 1)
        prices[open_] = open_ * np.exp(rate * lacks[open_] / counts[open_])
        last = knapsack(prices, capacity).tolist()
        allowed = np.minimum(lacks, step * counts)
        for length in open_[::-1].tolist():
            filling, room = {length: 1}, capacity - length
            while room:
                if last[room]:
                    filling[last[room]] = filling.get(last[room], 0) + 1
                room -= last[room] or 1
            times = min(allowed[x] / n for x, n in filling.items())
            if times > 0:
                for x, n in filling.items():
                    allowed[x] = max(0.0, allowed[x] - n * times)
                    lacks[x] = max(0.0, lacks[x] - n * times)
                key = tuple(sorted(filling.items()))
                chosen[key] = chosen.get(key, 0.0) + times
    out = []
    for key, times in chosen.items():
        filling = np.zeros(capacity + 1, np.int64)
        for length, n in key:
            filling[length] = n
        out.append((filling, times))
    return out


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Best-fit decreasing over a histogram: each step places equal pieces in equal sequences."""
    open_: dict[int, list[tuple[np.ndarray, int]]] = {capacity: []}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = min((r for r, group in open_.items() if r >= length and group), default=None)
            if room is None:
                filling, n = np.zeros(capacity + 1, np.int64), -(-left // (capacity // length))
                room = capacity
            else:
                filling, n = open_[room].pop()
            each = min(room // length, max(1, left // n))
            now = min(n, left // each)
            if now < n and filling.any():
                open_[room].append((filling, n - now))
            filling = filling.copy()
            filling[length] += each
            open_.setdefault(room - each * length, []).append((filling, now))
            left -= each * now
    return [x for group in open_.values() for x in group]


@dataclass
class Plan:
    """For each length, from which number on its pieces go to which sequences.

    The pieces of entry i are numbered from ``number[i]``; ``each[i]`` of them
    share a sequence, from ``sequence[i]`` on, and start at ``offset[i]``.
    """
    bounds: np.ndarray
    number: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their length and number within that length."""
        at = np.empty(length.size, np.int64)
        for x in np.unique(length):
            mine = length == x
            a, b = self.bounds[x], self.bounds[x + 1]
            at[mine] = a + np.searchsorted(self.number[a:b], number[mine], side="right") - 1
        turn, slot = np.divmod(number - self.number[at], self.each[at])
        return self.sequence[at] + turn, self.offset[at] + slot * length


def plan_packing(counts: np.ndarray, capacity: int) -> Plan:
    """Choose the fillings for a histogram of piece lengths (``counts[length]``)."""
    left, uses = counts.astype(np.int64), []
    for filling, times in sorted(fractional_fillings(left, capacity), key=lambda x: -x[1]):
        inside = filling > 0
        # Rounded up where the pieces allow it, so that little is left for the end.
        n = min(math.ceil(times), int((left[inside] // filling[inside]).min()))
        if n:
            uses.append((filling, n))
            left -= n * filling
    uses += best_fit(left, capacity)
    entries, given, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for filling, n in uses:
        offset = 0
        for length in np.flatnonzero(filling)[::-1].tolist():
            each = int(filling[length])
            entries.append((length, given[length], each, sequence, offset))
            given[length] += each * n
            offset += each * length
        sequence += n
    table = np.array(sorted(entries), np.int64).reshape(-1, 5)
    return Plan(np.searchsorted(table[:, 0], np.arange(capacity + 2)), *table[:, 1:].T, sequence)


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset`` (their place there, gapless from 0).

    ``pieces`` needs length, part and nth as ``tokenize_pieces`` gives them; all
    its columns are kept but the last two.  They are written once to the shared
    folder, so that numbers and ids always belong together.  The histogram is
    all that reaches the driver.
    """
    configure(spark)
    pieces = stage_table(spark, pieces, "pieces")
    per_part = stage_table(spark, pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = spark.sparkContext.broadcast(plan_packing(counts, capacity))
    earlier = per_part.selectExpr("part", "length", "coalesce(sum(n) OVER (PARTITION BY length ORDER BY part "
                                  "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.value.place(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    kept = [c for c in pieces.columns if c not in ("part", "nth")]
    return (pieces.join(earlier, ["part", "length"])
            .select(*kept, place("length", F.col("nth") + F.col("earlier")).alias("place"))
            .select(*kept, "place.sequence_id", "place.offset"))
