"""Near-duplicate documents by the Jaccard similarity of their word shingles.

An exact similarity join that never compares all pairs.  All shingles get one order
in which widespread ones come last.  Two sets that are similar enough must then
share one of their first few shingles, their prefixes.

Documents are collapsed twice before any comparison: equal sets into classes, and
classes of equal prefix and size into groups.  Groups are matched by the shingles
of their prefixes and filtered by size, by where the common shingle stands and by
small digests of their sets; only then are they expanded, and the members' whole sets
are compared.

Large clusters would still give all pairs of their members.  So where many groups hold a
shingle, each is first compared with a few of them only, again and again while that
connects any.  Where it links all that hold the shingle, nothing is left to compare;
elsewhere all pairs that are not connected yet are.  The components are the same as with
all pairs.

Shingles are compared by 64-bit hashes, sets by 128-bit ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.session import configure, stage_table

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Shingles are counted in this many slots, over all documents; the table's size never changes.
SLOTS = 1 << 20
#: The slots travel in so many pieces, so that they can be added up in parallel.
PIECES = 64
#: A set's digest has so many words of 64 bits.  Each bit says whether an odd number of shingles fall on it,
#: so that two sets differ in at least as many shingles as their digests do in bits.
WORDS = 4
#: Texts to be read again are marked in a table of so many bits; sharing one costs time but never a result.
TEXT_BITS = 1 << 26
#: All groups that share a shingle are compared at once if there are no more than this.
FEW = 16
#: Otherwise each is compared with so many of them at a time.
HUBS = 4
_RANDOM = np.random.default_rng(42)
BYTE_CODES = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
#: Powers of the base, and of its inverse, as far as texts have needed them.
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    if _POWERS[0].size <= n:
        size = max(1 << 16, 2 * n)
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS


def shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """The distinct hashes of a text's word shingles, ascending.

    Words are runs of anything but ASCII blanks, with A-Z lower-cased.  A text of
    fewer words than ``shingle`` is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    letters = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    power, inverse = _powers(letters.size)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[letters] * power[:letters.size])))
    h = (sums[ends[-n:]] - sums[starts[:n]]) * inverse[starts[:n]]
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(h ^ (h >> np.uint64(32)))


def digest(hashes: np.ndarray) -> np.ndarray:
    """Which of 64 * WORDS bits an odd number of these hashes fall on, as words."""
    counts = np.bincount((hashes >> np.uint64(48)).astype(np.int64) % (64 * WORDS), minlength=64 * WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def prefix_length(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many first shingles of a set hold one of every set at least ``percent`` similar."""
    return size - (percent * size + 99) // 100 + 1


def shingle_ranks(spark: SparkSession, docs: DataFrame, text: str, shingle: int) -> np.ndarray:
    """For each slot, how widespread its shingles are among all documents, in eighths of powers of two.

    The table decides only in which order shingles are looked at, so that sharing
    a slot costs time but never a result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(SLOTS, np.int64)
        for batch in batches:
            hashes = [shingle_hashes(value.as_py(), shingle) for value in batch.column(0)]
            slots += np.bincount((np.concatenate(hashes) % SLOTS).astype(np.int64), minlength=SLOTS)
        if slots.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array(
                [x.astype("<u4").tobytes() for x in np.split(np.minimum(slots, 0xFFFFFFFF), PIECES)])], names=["piece", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(counts.as_py(), "<u4").astype(np.int64)
        ranks = [np.ceil(8 * np.log2(np.maximum(x, 1))).astype("<u2").tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(ranks, pa.binary())], names=["piece", "ranks"])

    counted = docs.select(text).mapInArrow(count, "piece int, counts binary")
    found = counted.repartition("piece").mapInArrow(add, "piece int, ranks binary").collect()
    out = np.zeros((PIECES, SLOTS // PIECES), np.uint16)
    for piece, ranks in found:
        out[piece] = np.frombuffer(ranks, "<u2")
    return out.reshape(-1)


def with_sets(spark: SparkSession, docs: DataFrame, doc_id: str, text: str, shingle: int, percent: int) -> DataFrame:
    """Per document: id, hash of id and text, set size, the set's and its group's keys, its digest and its prefix."""
    ranks = spark.sparkContext.broadcast(shingle_ranks(spark, docs, text, shingle))

    @F.pandas_udf("n long, class binary, grp binary, bits array<long>, prefix array<long>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            h = shingle_hashes(value, shingle)
            # Both orders are by hash in the end, so a stable sort by rank is enough.
            first = h[np.argsort(ranks.value[h % SLOTS], kind="stable")[:prefix_length(h.size, percent)]] if h.size else h
            rows.append((h.size, xxhash.xxh3_128_digest(h.tobytes()), xxhash.xxh3_128_digest(first.tobytes(), h.size),
                         digest(h), first.view(np.int64)))
        return pd.DataFrame(rows, columns=["n", "class", "grp", "bits", "prefix"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("text_hash"), describe(text).alias("s"))
    return rows.select("doc_id", "text_hash", "s.*")


def class_sets(spark: SparkSession, shown: DataFrame, docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """(class, set) of the classes in ``shown``, from their texts; a set is its hashes in ascending order.

    Few texts are needed again.  They are marked in a small table first, so that the others are not moved.
    """
    words = np.zeros(TEXT_BITS // 64, np.int64)
    place = F.col("text_hash").bitwiseAND(TEXT_BITS - 1)
    marked = shown.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(text_hash & 63 as int))")).alias("bits")).toArrow()
    words[marked["word"].to_numpy()] = marked["bits"].to_numpy()
    table = spark.sparkContext.broadcast(words)

    @F.pandas_udf("boolean")
    def wanted(hashes: pd.Series) -> pd.Series:
        at = hashes.to_numpy() & (TEXT_BITS - 1)
        return pd.Series((table.value[at >> 6] >> (at & 63)) & 1 == 1)

    @F.pandas_udf("binary")
    def hashes(values: pd.Series) -> pd.Series:
        return values.map(lambda t: shingle_hashes(t, shingle).tobytes())

    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("_hash")).where(wanted("_hash"))
    found = texts.join(shown, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash")))
    return stage_table(spark, found.dropDuplicates(["class"]).select("class", hashes("text").alias("set")), "sets")


def verified_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose whole sets are at least ``percent`` similar."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(a: bytes, b: bytes) -> bool:
            x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            if x.size > y.size:
                x, y = y, x
            common = int((y[np.minimum(np.searchsorted(y, x), y.size - 1)] == x).sum())
            return 100 * common >= percent * (x.size + y.size - common)
        return pd.Series([one(a, b) for a, b in zip(left, right)], dtype=bool)

    return (pairs.join(sets.select(F.col("class").alias("b"), F.col("set").alias("right")), "b")
            .join(sets.select(F.col("class").alias("a"), F.col("set").alias("left")), "a")
            .where(similar("left", "right")).select("a", "b"))


def _near(percent: int, size: str, other_size: str, at: str, other_at: str) -> Column:
    """Whether sets of these sizes can be similar if their first common shingle stands at these places."""
    n, m = F.col(size), F.col(other_size)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (
        (100 + percent) * F.least(n - F.col(at), m - F.col(other_at)) >= percent * (n + m))


def _alike(percent: int, every: str, some: str) -> Column:
    """Whether sets with these digests can be similar; the other side's columns end in 2.

    For groups, ``every`` has the bits that all members have and ``some`` those that any has.
    """
    differ = reduce(add, [F.bit_count(F.col(every)[i].bitwiseAND(F.bitwise_not(F.col(f"{some}2")[i])).bitwiseOR(
        F.col(f"{every}2")[i].bitwiseAND(F.bitwise_not(F.col(some)[i])))) for i in range(WORDS)])
    return (100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("n2"))


def _other(df: DataFrame) -> DataFrame:
    """The same rows with a 2 behind each column's name."""
    return df.select([F.col(c).alias(f"{c}2") for c in df.columns])


def class_links(spark: SparkSession, sets: DataFrame, classes: DataFrame, docs: DataFrame, doc_id: str, text: str, shingle: int,
                percent: int, rounds: int = 2) -> DataFrame:
    """Links between classes whose connected components are those of all similar pairs."""
    checked = []

    def verify(pairs: DataFrame) -> DataFrame:
        """Of pairs (class, class2), those that are similar and weren't looked at before."""
        new = pairs.select(F.least("class", "class2").alias("a"), F.greatest("class", "class2").alias("b")).distinct()
        for before in checked:
            new = new.join(before, ["a", "b"], "left_anti")
        new = stage_table(spark, new, "pairs")
        if new.isEmpty():
            return new
        checked.append(new)
        ends = new.select(F.col("a").alias("class")).union(new.select("b")).distinct()
        shown = stage_table(spark, classes.select("class", "doc_id", "text_hash").join(ends, "class", "left_semi"), "shown")
        return stage_table(spark, verified_links(new, class_sets(spark, shown, docs, doc_id, text, shingle), percent), "links")

    prefixes = stage_table(spark, sets.where("n > 0").groupBy("grp").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"))
                           .withColumn("gid", F.monotonically_increasing_id()), "prefixes")
    postings = prefixes.select("gid", F.posexplode("prefix").alias("at", "token"))
    # Most shingles stand in one group only: they leave first, before anything else is known of them.
    shared = postings.groupBy("token").agg(F.count("*").alias("k")).where("k > 1")
    postings = stage_table(spark, postings.join(shared, "token").join(prefixes.select("gid", "n"), "gid"), "postings")
    members = stage_table(spark, classes.join(prefixes.select("grp", "gid"), "grp").select("class", "gid", "n", "bits"), "members")
    groups = stage_table(spark, members.groupBy("gid").agg(
        F.min(F.struct("class", "bits")).alias("head"), F.first("n").alias("n"),
        *[F.array(*[f(F.col("bits")[i]) for i in range(WORDS)]).alias(name) for f, name in ((F.bit_and, "every"), (F.bit_or, "some"))]), "groups")
    heads = groups.select("gid", "n", "head.*")

    def verify_heads(pairs: DataFrame) -> DataFrame:
        return verify(pairs.join(heads, "gid").join(_other(heads), "gid2").where(_alike(percent, "bits", "bits")))

    def unsettled(links: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The classes with their components so far, each group's span of components, and the frequent shingles that more than one holds."""
        found = connected_components(spark, links, "a", "b")
        placed = stage_table(spark, members.join(found, F.col("class") == F.col("node"), "left").select(
            *members.columns, F.coalesce("component", "class").alias("part")), "placed")
        spread = placed.groupBy("gid").agg(F.min("part").alias("low"), F.max("part").alias("high"))
        held = frequent.join(spread, "gid")
        tokens = held.groupBy("token").agg(F.min("low").alias("a"), F.max("high").alias("b")).where("a <> b").select("token")
        return placed, spread, stage_table(spark, held.join(tokens, "token"), "open")

    # First each member with its group's head, and all groups that share a shingle few others hold.
    inside = members.join(_other(heads), F.col("gid") == F.col("gid2")).where(F.col("class") != F.col("class2"))
    links = verify(inside.where(_alike(percent, "bits", "bits")))
    near = _near(percent, "n", "n2", "at", "at2")
    few, frequent = postings.where(F.col("k") <= FEW), postings.where(F.col("k") > FEW).drop("k")
    close = few.join(_other(few), F.col("token") == F.col("token2")).where((F.col("gid") < F.col("gid2")) & near).select("gid", "gid2").distinct()
    ranges = groups.select("gid", "n", "every", "some")
    close = stage_table(spark, close.join(ranges, "gid").join(_other(ranges), "gid2").where(_alike(percent, "every", "some")).select("gid", "gid2"), "close")
    links = links.unionByName(verify_heads(close))

    # Then each group with a few others that hold the same frequent shingle, as long as that connects any.
    # The others change with the shingle and the round.
    apart = ~((F.col("low") == F.col("high")) & (F.col("low2") == F.col("high2")) & (F.col("low") == F.col("low2")))
    placed, spread, open_ = unsettled(links)
    for turn in range(rounds):
        hubs = open_.groupBy("token").agg(F.array(*[F.min(F.struct(
            F.xxhash64("gid", "token", F.lit(turn * HUBS + i)).alias("place"), "gid", "n", "at", "low", "high")) for i in range(HUBS)]).alias("hubs"))
        hubs = _other(hubs.select("token", F.inline("hubs")).drop("place")).distinct()
        spokes = open_.join(hubs, F.col("token") == F.col("token2")).where((F.col("gid") != F.col("gid2")) & apart & near)
        found = verify_heads(spokes.select("gid", "gid2").distinct())
        if found.isEmpty():
            break
        links = links.unionByName(found)
        placed, spread, open_ = unsettled(links)

    # Last, where a shingle or a group is not in one component yet, all pairs of different components.
    open_ = open_.join(groups.select("gid", "every", "some"), "gid")
    matched = open_.join(_other(open_), F.col("token") == F.col("token2")).where(
        (F.col("gid") < F.col("gid2")) & apart & near & _alike(percent, "every", "some")).select("gid", "gid2").distinct()
    matched = matched.unionByName(close).unionByName(spread.where("low <> high").select("gid", F.col("gid").alias("gid2")))
    rest = matched.join(placed, "gid").join(_other(placed), "gid2").where((F.col("part") != F.col("part2")) & _alike(percent, "bits", "bits"))
    return links.unionByName(verify(rest))


def near_duplicates(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: its id, number of distinct shingles and component.

    Documents link if their sets have at least ``percent`` per cent of their union in
    common; ``component_id`` is the smallest id reachable over links, the document's own
    included.  Null and wordless texts have no shingles and link with nothing.
    Repeated rows and ids each keep their row; a null id is never a component's
    smallest unless all are null.  An empty table gives an empty result; other
    columns are ignored.
    """
    configure(spark)
    sets = stage_table(spark, with_sets(spark, docs, doc_id, text, shingle, percent), "sets")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    # Classes get numbers, which take less room than their keys wherever pairs are moved.
    classes = stage_table(spark, sets.where("n > 0").groupBy("class").agg(
        F.min(first).alias("first"), *[F.first(c).alias(c) for c in ("grp", "n", "bits")]).select(
        F.col("class").alias("key"), F.monotonically_increasing_id().alias("class"), "first.doc_id", "first.text_hash", "grp", "n", "bits"), "classes")
    links = class_links(spark, sets, classes, docs, doc_id, text, shingle, percent)
    found = connected_components(spark, links, "a", "b")
    parts = stage_table(spark, classes.join(found, F.col("class") == F.col("node"), "left").select(
        "key", "doc_id", F.coalesce("component", "class").alias("part")), "parts")
    named = parts.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    labels = parts.join(named, "part").select(F.col("key").alias("class"), "component_id")
    return sets.join(labels, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
