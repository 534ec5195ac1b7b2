"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A document's fingerprint holds, for each of 64 bits, whether most of its word
shingles' hashes have the bit set.  Equal fingerprints are one class from the
start, so thousands of copies count as one row from then on.

Classes that differ in at most ``max_bits`` bits are found by deletion
variants.  The 64 bits are cut into so few segments that at least one of them
differs in at most one bit.  Each fingerprint is indexed once per bit: under
that bit's segment with the bit masked out.  Two fingerprints within reach
share at least one such key, so equal keys bring every linked pair together,
and the full distance is then verified.

Within a key, only a spanning forest of the verified links is returned, never
all pairs: enough for the connected components, and at most one row per
fingerprint however many copies an edit has spawned.  Keys shared by more than
``block`` fingerprints are cut into blocks, and pairs of blocks are dealt over
tasks, so that no group is ever held whole by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.components import connected_components
from strata.session import configure, stage_table

SEED = 42
CHUNK = 1 << 16
#: Groups up to this size compare all their members at once.
SMALL = 16
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of one text as a signed 64-bit integer.

    Words are runs of anything but ASCII blanks, with A-Z lower-cased.  A text
    of fewer words than ``shingle`` is one shingle; without words it is zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[at:at + CHUNK], ends[at:at + CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4, name: str = "fingerprint") -> DataFrame:
    """The frame with each text's fingerprint as a long column."""

    @F.pandas_udf(T.LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle)).astype("int64")

    return docs.withColumn(name, fingerprints(F.col(text)))


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments of which one always differs in at most one bit."""
    n = max_bits // 2 + 1
    edges = [round(64 * i / n) for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def variant_masks(max_bits: int) -> np.ndarray:
    """For each bit, the mask of its segment without that bit."""
    masks = np.zeros(64, np.uint64)
    for start, width in segments(max_bits):
        for bit in range(start, start + width):
            masks[bit] = (((1 << width) - 1) << start) & ~(1 << bit)
    return masks


def _variants(classes: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint and wildcard bit: the bit, the masked segment and the fingerprint."""
    keys = [F.struct(F.lit(bit).cast("byte").alias("bit"),
                     F.col("fp").bitwiseAND(int(mask.view(np.int64))).alias("part"))
            for bit, mask in enumerate(variant_masks(max_bits))]
    return classes.select("fp", F.explode(F.array(*keys)).alias("key")).select("key.bit", "key.part", "fp")


def spanning_links(left: np.ndarray, right: np.ndarray | None, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever fingerprints within ``max_bits`` of each other connect.

    With ``right`` None the links are those within ``left``; otherwise those
    between the two.  Each step takes one fingerprint and compares it with all
    that are not yet reached, so at most one link per fingerprint comes out.
    """
    sides = [left.copy(), (left if right is None else right).copy()]
    one = right is None
    found: list[tuple[np.ndarray, np.ndarray]] = []
    stack: list[tuple[int, np.uint64]] = []
    while stack or sides[0].size:
        if stack:
            side, fp = stack.pop()
        else:
            side, fp, sides[0] = 0, sides[0][0], sides[0][1:]
        other = 0 if one else 1 - side
        near = np.bitwise_count(sides[other] ^ fp) <= max_bits
        if near.any():
            hits = sides[other][near]
            sides[other] = sides[other][~near]
            found.append((np.full(hits.size, fp), hits))
            stack.extend((other, h) for h in hits)
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _links(a, b) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                                       pa.nulls(len(a), pa.int8()), pa.nulls(len(a), pa.int64())],
                                      names=["a", "b", "bit", "part"])


def _large_key(bit, part) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                                       pa.array([int(bit)], pa.int8()), pa.array([int(part)], pa.int64())],
                                      names=["a", "b", "bit", "part"])


def _small_group_links(bits, parts, fps, masks, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Every link within groups of at most SMALL rows, all groups at once."""
    for step in range(1, SMALL):
        same = np.flatnonzero((bits[step:] == bits[:-step]) & (parts[step:] == parts[:-step]))
        if not same.size:
            break
        apart = fps[same] ^ fps[same + step]
        near = np.bitwise_count(apart) <= max_bits
        same, apart = same[near], apart[near]
        # A pair shares several keys: it counts at the first of them only.
        first = ((apart[:, None] & masks[None, :]) == 0).argmax(1) == bits[same]
        yield _links(fps[same[first]], fps[same[first] + step])


def _link_groups(batches: Iterator[pa.RecordBatch], max_bits: int, block: int) -> Iterator[pa.RecordBatch]:
    """Links within each key of a partition sorted by key; keys of over ``block`` rows are only named."""
    masks = variant_masks(max_bits)

    def work(bits, parts, fps):
        if not fps.size:
            return
        first = np.flatnonzero(np.concatenate(([True], (bits[1:] != bits[:-1]) | (parts[1:] != parts[:-1]))))
        sizes = np.diff(np.append(first, fps.size))
        for i in np.flatnonzero(sizes > SMALL):
            a, b = first[i], first[i] + sizes[i]
            yield (_large_key(bits[a], parts[a]) if sizes[i] > block
                   else _links(*spanning_links(fps[a:b], None, max_bits)))
        small = np.repeat(sizes <= SMALL, sizes)
        yield from _small_group_links(bits[small], parts[small], fps[small], masks, max_bits)

    bits, parts, fps = np.empty(0, np.int8), np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        bits = np.concatenate((bits, batch.column(0).to_numpy()))
        parts = np.concatenate((parts, batch.column(1).to_numpy()))
        fps = np.concatenate((fps, batch.column(2).to_numpy().view(np.uint64)))
        # The last key may go on in the next batch; once it is known to be large, its rows can go.
        ended = np.flatnonzero((bits != bits[-1]) | (parts != parts[-1])) if bits.size else []
        last = int(ended[-1]) + 1 if len(ended) else 0
        if fps.size - last > block:
            last = fps.size
        yield from work(bits[:last], parts[:last], fps[:last])
        bits, parts, fps = bits[last:], parts[last:], fps[last:]
    yield from work(bits, parts, fps)


def _link_blocks(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between the two blocks named in each row."""
    for batch in batches:
        for left, right, same in zip(*(batch.column(i).to_pylist() for i in range(3))):
            a, b = spanning_links(np.array(left, np.int64).view(np.uint64),
                                  None if same else np.array(right, np.int64).view(np.uint64), max_bits)
            yield _links(a, b).select(["a", "b"])


def fingerprint_links(spark: SparkSession, classes: DataFrame, max_bits: int, block: int = 20_000) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints (column ``fp``).

    Their connected components are those of all pairs within ``max_bits``.
    """
    variants = _variants(classes, max_bits)
    found = stage_table(spark, (
        variants.repartition("bit", "part").sortWithinPartitions("bit", "part")
        .mapInArrow(lambda it: _link_groups(it, max_bits, block), "a long, b long, bit byte, part long")), "links")
    links = found.where("b is not null").select("a", "b")
    hot = found.where("bit is not null").select("bit", "part").distinct()
    if hot.isEmpty():
        return links.distinct()
    rows = variants.join(hot, ["bit", "part"])
    sizes = rows.groupBy("bit", "part").agg(F.ceil(F.count("*") / block).cast("int").alias("n"))
    dealt = rows.join(sizes, ["bit", "part"]).withColumn("i", F.pmod(F.xxhash64("fp"), "n").cast("int"))
    blocks = stage_table(spark, dealt.groupBy("bit", "part", "n", "i").agg(F.collect_list("fp").alias("fps")), "blocks")
    pairs = (blocks.select("bit", "part", "i", F.explode(F.expr("sequence(i, n - 1)")).alias("j"),
                           F.col("fps").alias("lefts"))
             .join(blocks.select("bit", "part", F.col("i").alias("j"), F.col("fps").alias("rights")),
                   ["bit", "part", "j"])
             .select("lefts", "rights", (F.col("i") == F.col("j")).alias("same")))
    more = pairs.repartition(F.rand(SEED)).mapInArrow(
        lambda it: _link_blocks(it, max_bits), "a long, b long")
    return links.unionByName(more).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: its id, text hash, fingerprint, group and component.

    ``group_fp`` names the group of linked documents; ``component_id`` is the
    smallest document id in it.  Null and wordless texts have fingerprint zero
    and link like any other.  Repeated rows and repeated ids each keep their
    row; a null id is never a component's smallest unless all are null.  An
    empty table gives an empty result, and other columns are ignored.
    """
    configure(spark)
    rows = with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle=shingle)
    prints = stage_table(spark, rows.select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"), "prints")
    classes = stage_table(spark, prints.groupBy(F.col("fingerprint").alias("fp")).agg(
        F.min("doc_id").alias("first_id")), "classes")
    found = connected_components(spark, fingerprint_links(spark, classes.select("fp"), max_bits), "a", "b")
    groups = stage_table(spark, classes.join(found, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("group_fp")), "groups")
    smallest = groups.groupBy("group_fp").agg(F.min("first_id").alias("component_id"))
    labels = groups.join(smallest, "group_fp").select("fp", "group_fp", "component_id")
    return prints.join(labels, prints["fingerprint"] == labels["fp"]).select(
        "doc_id", "text_hash", "fingerprint", "group_fp", "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with one row left of each near-duplicate group, all columns kept.

    The row with the smallest id stays (nulls last); among rows that share id
    and text, any one.
    """
    labels = near_duplicates(spark, docs, doc_id, text, shingle, max_bits)
    first = labels.groupBy("group_fp").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"),
                                                          F.col("text_hash"))).alias("first"))
    keys = ["first.doc_id", "first.text_hash"]
    kept = stage_table(spark, labels.join(first, "group_fp").where(
        F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash")))
        .groupBy("group_fp", *keys).agg(F.count("*").alias("copies")), "kept")
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"), "copies")

    def rows(which):
        k = kept.where(which)
        return docs.join(k, docs[doc_id].eqNullSafe(k["kept_id"]) & (F.xxhash64(docs[text]) == k["kept_hash"]),
                         "left_semi")

    if kept.where("copies > 1").isEmpty():
        return rows("copies = 1")
    return rows("copies = 1").unionByName(rows("copies > 1").dropDuplicates([doc_id, text]))
