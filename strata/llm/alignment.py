"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences of a text cover the same bytes.  Every token start looks up the
other side's covering token with an as-of merge, keyed by document; both directions
together give all pairs of tokens that overlap.  Where two tokens end together, a
group of tokens on one side equals a group on the other.  Such a pair is a link.

Of two linked tokens, one's bytes end with the other's.  The vocabularies alone thus
bound the pairs that can ever be linked, to a few hundred thousand.  That is why the
counts over all documents may be sent to every task, whatever the corpus.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.packing import SPLIT
from strata.session import configure, stage_table

#: Texts are aligned together until they have this many characters.
CHUNK = 1 << 20
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_overlaps long, groups_sha256 string, "
          "pairs array<int>, times array<int>")


@dataclass
class Vocabularies:
    """The two tokenizers, the bytes of each token, and all pairs that can end together.

    A pair's key is its first id times the size of the second vocabulary plus its
    second id; ``pairs`` holds the keys in order.
    """
    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    a_bytes: list[bytes]
    b_bytes: list[bytes]
    pairs: np.ndarray

    def __post_init__(self):
        self.a_size = np.array([len(x) for x in self.a_bytes])
        self.b_size = np.array([len(x) for x in self.b_bytes])
        # Ids as text with what follows them inside a group and at its end.
        self.a_text = [np.array([f"{i}{end}" for i in range(len(self.a_bytes))], object) for end in ",|"]
        self.b_text = [np.array([f"{i}{end}" for i in range(len(self.b_bytes))], object) for end in ",;"]


def piece_bytes(piece: str) -> bytes:
    """The bytes a sentence piece stands for."""
    if byte := re.fullmatch("<0x([0-9A-F]{2})>", piece):
        return bytes([int(byte[1], 16)])
    return piece.replace("▁", " ").encode()


def linkable_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Keys of all pairs of which one token's bytes end with the other's, ascending."""
    ids: tuple[dict, dict] = {}, {}
    for side, tokens in enumerate((a, b)):
        for i, token in enumerate(tokens):
            ids[side].setdefault(token, []).append(i)
    keys = {i * len(b) + j for i, token in enumerate(a) for at in range(len(token)) for j in ids[1].get(token[at:], ())}
    keys |= {i * len(b) + j for j, token in enumerate(b) for at in range(len(token)) for i in ids[0].get(token[at:], ())}
    return np.array(sorted(keys), np.int64)


@lru_cache(maxsize=1)
def load(ranks: bytes, model: bytes) -> Vocabularies:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    b = sentencepiece.SentencePieceProcessor(model_proto=model)
    a_bytes = [token for token, _ in sorted(merges.items(), key=lambda x: x[1])]
    b_bytes = [piece_bytes(b.id_to_piece(i)) for i in range(b.get_piece_size())]
    return Vocabularies(tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={}), b,
                        a_bytes, b_bytes, linkable_pairs(a_bytes, b_bytes))


def read_vocabularies(folder: str | None = None) -> tuple[bytes, bytes]:
    """The rank file and the piece model from ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    out = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            out.append(file.read())
    return out[0], out[1]


def tokenize(text: str | None, v: Vocabularies) -> tuple[np.ndarray, np.ndarray]:
    """Both sides' token ids; none if the text is null or empty or the second side does not give back its bytes.

    The first side always does: its vocabulary holds every single byte.
    """
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    if not text:
        return none
    b = v.b.encode(text)
    if b"".join(map(v.b_bytes.__getitem__, b)) != (" " + text).encode():
        return none
    return v.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(b, np.int64)


def tokens_of(ids: list[np.ndarray], sizes: np.ndarray) -> pd.DataFrame:
    """One row per token: its document (place in the list), id, and start and end in bytes over all documents."""
    token = np.concatenate(ids)
    end = np.cumsum(sizes[token])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(x) for x in ids]), "token": token,
                         "start": end - sizes[token], "end": end, "at": np.arange(token.size)})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Every pair of overlapping tokens of the same document, once: doc, at_a, at_b and both ends.

    Of two tokens that overlap, the later start lies in the other token.  So each
    start's covering token, looked up in both directions, gives all pairs.
    """
    def covering(own: pd.DataFrame, other: pd.DataFrame, suffixes: tuple[str, str]) -> pd.DataFrame:
        return pd.merge_asof(own, other, on="start", by="doc", suffixes=suffixes)

    columns = ["doc", "token_a", "token_b", "end_a", "end_b", "at_a", "at_b"]
    later_b = covering(b, a, ("_b", "_a"))
    both = np.isin(b["start"], a["start"], assume_unique=True)
    return pd.concat([covering(a, b, ("_a", "_b"))[columns], later_b[~both][columns]])


def _groups_text(a: pd.DataFrame, b: pd.DataFrame, ends: np.ndarray, v: Vocabularies) -> tuple[np.ndarray, np.ndarray]:
    """All ids as text with their separators, in the order of the groups, and each token's document."""
    last = [np.isin(side["end"], ends, assume_unique=True) for side in (a, b)]
    # The tokens of a side come behind the other side's in all groups that are complete by then.
    at_a = np.arange(len(a)) + np.searchsorted(b["end"], np.concatenate(([0], ends))[np.searchsorted(ends, a["end"])], side="right")
    at_b = np.arange(len(b)) + np.searchsorted(a["end"], ends[np.searchsorted(ends, b["end"])], side="right")
    out, doc = np.empty(len(a) + len(b), object), np.empty(len(a) + len(b), np.int64)
    for at, side, texts, ended in ((at_a, a, v.a_text, last[0]), (at_b, b, v.b_text, last[1])):
        out[at] = np.where(ended, texts[1][side["token"]], texts[0][side["token"]])
        doc[at] = side["doc"]
    return out, doc


def align_texts(texts: list[str | None], v: Vocabularies) -> list[tuple]:
    """For each text: tokens of both sides, groups, links, overlaps, the groups' digest, and its links by pair."""
    ids = [tokenize(text, v) for text in texts]
    if not any(a.size for a, _ in ids):
        return [(0, 0, 0, 0, 0, "", [], []) for _ in texts]
    a, b = tokens_of([x for x, _ in ids], v.a_size), tokens_of([x for _, x in ids], v.b_size)
    pairs = overlaps(a, b)
    links = pairs[pairs["end_a"] == pairs["end_b"]].sort_values("end_a")
    text, doc = _groups_text(a, b, links["end_a"].to_numpy(), v)
    cuts = np.searchsorted(doc, np.arange(len(texts) + 1))
    n_links, n_overlaps = (np.bincount(x["doc"], minlength=len(texts)) for x in (links, pairs))
    # One number for each document and pair; only distinct ones are looked up.
    room, width = len(v.a_bytes) * len(v.b_bytes), len(v.b_bytes)
    kinds, times = np.unique((links["doc"] * room + links["token_a"] * width + links["token_b"]).to_numpy(), return_counts=True)
    bounds = np.searchsorted(kinds, np.arange(len(texts) + 1) * room)
    kinds = np.searchsorted(v.pairs, kinds % room)
    out = []
    for i, (x, y) in enumerate(ids):
        groups = "".join(text[cuts[i]:cuts[i + 1]])[:-1]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        mine = slice(bounds[i], bounds[i + 1])
        out.append((x.size, y.size, n_links[i], n_links[i], n_overlaps[i], digest, kinds[mine], times[mine]))
    return out


def align(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """One row per document: its tokens, groups, links and overlaps, and how often it links each pair.

    The first tokenizer reads the text behind a blank, which the second adds by
    itself.  Marks of special tokens inside a text are plain text.  A text that is
    null or empty, or that a tokenizer does not give back byte by byte, has no tokens:
    all its counts are 0 and its digest is empty.  ``groups_sha256`` is the digest of
    ``a1,a2|b1;a3|b2,b3``, the ids of each group of both sides.  ``pairs`` are places
    in ``Vocabularies.pairs``, ``times`` the links of each.  Repeated rows and ids each
    give their own row; other columns are ignored.
    """
    configure(spark)
    files = spark.sparkContext.broadcast(read_vocabularies(folder))
    kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]
    names = [field.split()[0] for field in RESULT.split(", ")]

    def rows(keys: list, texts: list) -> pa.RecordBatch:
        columns = zip(*[(key, *found) for key, found in zip(keys, align_texts(texts, load(*files.value)))])
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, size = [], [], 0
            for key, value in zip(*(batch.column(i) for i in range(2))):
                keys.append(key.as_py())
                texts.append(value.as_py())
                size += len(texts[-1] or "")
                if size >= CHUNK:
                    yield rows(keys, texts)
                    keys, texts, size = [], [], 0
            if keys:
                yield rows(keys, texts)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(work, RESULT)


def score_links(spark: SparkSession, aligned: DataFrame, folder: str | None = None) -> DataFrame:
    """The aligned documents with ``count_sum`` and ``n_best`` instead of their pairs.

    A pair's count is how many links of all documents hold it.  ``count_sum`` adds it up
    over a document's links; ``n_best`` counts the links whose pair is the most frequent,
    ties included, among all pairs of its second token.
    """
    aligned = stage_table(spark, aligned, "aligned")
    v = load(*read_vocabularies(folder))
    counts = np.zeros(v.pairs.size, np.int64)
    found = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).groupBy("x.pairs").agg(F.sum("x.times").alias("n")).toPandas()
    counts[found["pairs"]] = found["n"]
    second = v.pairs % len(v.b_bytes)
    highest = np.zeros(len(v.b_bytes), np.int64)
    np.maximum.at(highest, second, counts)
    table = spark.sparkContext.broadcast((counts, counts == highest[second]))

    @F.pandas_udf("count_sum long, n_best long")
    def score(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        count, best = table.value
        return pd.DataFrame([(int(count[p] @ t), int(t[best[p]].sum())) for p, t in zip(pairs, times)],
                            columns=["count_sum", "n_best"], dtype="int64")

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    return aligned.select(*kept, score("pairs", "times").alias("score")).select(*kept, "score.*")
