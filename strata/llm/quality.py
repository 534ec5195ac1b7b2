"""Quality rules: does a document look like its language?

Plain counts come first: words, symbols, repeated lines and repeated windows of
three words.  Then a document's histogram of character classes, and that of its
language's commonest words, are compared with the language as a whole by the
Jensen-Shannon distance (0: the same, 1: nothing in common).  Short texts have
ragged histograms, so each comparison has a least number of words.

Everything runs in Spark's own functions; the reference histograms cover all
documents and have one row per language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import configure, stage_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
COMMON = 16
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: DataFrame, name: str = "words") -> DataFrame:
    """Add ``n_repeat_words``: the words inside windows of three that occur more than once in the row."""
    hashes = F.expr(f"CASE WHEN size({name}) < 4 THEN array() ELSE transform(sequence(0, size({name}) - 3), "
                    f"i -> xxhash64({name}[i], {name}[i + 1], {name}[i + 2])) END")
    # Most texts repeat no window; only the others are sorted to find where.
    ordered = F.expr("CASE WHEN size(array_distinct(_windows)) = size(_windows) THEN array() ELSE "
                     "sort_array(transform(_windows, (h, i) -> struct(h, i))) END")
    starts = F.expr("sort_array(transform(filter(_ordered, (w, k) -> w.h = get(_ordered, k - 1).h "
                    "OR w.h = get(_ordered, k + 1).h), w -> w.i))")
    # A window adds the words that the next one does not cover.
    covered = F.expr("aggregate(transform(_starts, (s, k) -> least(3, coalesce(get(_starts, k + 1) - s, 3))), 0L, "
                     "(total, n) -> total + n)")
    return (words.withColumn("_windows", hashes).withColumn("_ordered", ordered).drop("_windows")
            .withColumn("_starts", starts).drop("_ordered").withColumn("n_repeat_words", covered).drop("_starts"))


def _times(text: str, char: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(F.col(text), F.lit(char)))


def _classes(mask: str, chars: Column, symbols: Column) -> list[Column]:
    """Upper-case letters, lower-case letters, digits, symbols and all other characters of a masked text."""
    upper, digit, rest = _times(mask, "U"), _times(mask, "d"), _times(mask, "o")
    return [upper, chars - upper - digit - rest, digit, symbols, rest - symbols]


def _masked(text: str) -> Column:
    return F.mask(text, F.lit("U"), F.lit("l"), F.lit("d"), F.lit("o"))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """The frame with the plain counts, a histogram of character classes and the words of each text.

    A null text has no words and only zeros.
    """
    rows = (docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
            .withColumn("words", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)))
            .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD)))
            .withColumn("_mask", _masked("_text"))
            .withColumn("n_symbols", F.regexp_count("_text", F.lit(SYMBOL)).cast("long")))
    rows = rows.withColumns({
        "n_words": F.size("words").cast("long"), "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "classes": F.array(*[c.cast("double") for c in _classes("_mask", F.char_length("_text"), F.col("n_symbols"))])})
    return repeated_words(rows.drop("_text", "_lines", "_mask"))


def language_references(spark: SparkSession, docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per language: its character classes, its commonest words and how often they occur.

    The last word count stands for all other words.  Documents without a
    language form a group of their own.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = rows.select("lang", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    common = words.groupBy("lang").agg(F.expr(f"approx_top_k(word, {COMMON}, 10000)").alias("top"),
                                       F.count("*").alias("n"))
    masks = rows.select("lang", F.char_length("text").alias("chars"), _masked("text").alias("mask"),
                        F.regexp_count("text", F.lit(SYMBOL)).alias("symbols"))
    classes = masks.groupBy("lang").agg(F.array(*[F.sum(c).cast("double") for c in _classes(
        "mask", F.col("chars"), F.col("symbols"))]).alias("lang_classes"))
    both = common.join(classes, common["lang"].eqNullSafe(classes["lang"])).select(
        common["lang"], "lang_classes", F.expr("transform(top, t -> t.item)").alias("common"),
        F.expr("concat(transform(top, t -> double(t.count)), "
               "array(double(greatest(0, n - aggregate(top, 0L, (a, t) -> a + t.count)))))").alias("common_counts"))
    return stage_table(spark, both, "languages")


def js_distance(a: str, b: str) -> Column:
    """The Jensen-Shannon distance of two histograms (arrays of counts); null if either is empty."""
    share = "transform({0}, x -> x / nullif(aggregate({0}, 0D, (s, y) -> s + y), 0D))"
    half = "aggregate(zip_with({0}, {1}, (p, q) -> CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0D END), 0D, (s, x) -> s + x)"
    p, q = share.format(a), share.format(b)
    return F.expr(f"sqrt(greatest(0D, ({half.format(p, q)} + {half.format(q, p)}) / 2))")


def score_quality(spark: SparkSession, docs: DataFrame, text: str = "text", lang: str = "lang",
                  max_classes: float = 0.29, max_words: float = 0.38, min_words: int = 50) -> DataFrame:
    """The documents with the plain counts, both distances, ``base_failed`` and ``kept``.

    A document fails outright with fewer than ``min_words`` words, or with more
    than half of them in repeated windows.  The others are kept unless one of
    their histograms is further from their language's than the limit.  A null
    language is compared with the other documents without one.  All rows and
    columns stay; input columns named like an added one are replaced.
    """
    configure(spark)
    added = [*COUNTS, "base_failed", "kept", "class_distance", "word_distance"]
    kept = [c for c in docs.columns if c.lower() not in added]
    references = language_references(spark, docs, text, lang)
    rows = measured(docs.select(F.struct(*kept).alias("_row"), F.col(text).alias("text"), F.col(lang).alias("lang")))
    rows = rows.join(references.withColumnRenamed("lang", "_lang"), rows["lang"].eqNullSafe(F.col("_lang")), "left")
    rows = rows.withColumn("_common", F.expr("filter(words, w -> array_contains(common, w))"))
    counts = F.expr("transform(common, c -> double(size(_common) - size(array_remove(_common, c))))")
    rows = rows.withColumn("_counts", F.concat(counts, F.array((F.col("n_words") - F.size("_common")).cast("double"))))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    alike = ((F.coalesce(F.col("class_distance"), F.lit(0.0)) <= max_classes)
             & (F.coalesce(F.col("word_distance"), F.lit(0.0)) <= max_words))
    return (rows.withColumns({"class_distance": js_distance("classes", "lang_classes"),
                              "word_distance": js_distance("_counts", "common_counts"), "base_failed": failed})
            .withColumn("kept", ~F.col("base_failed") & alike).select("_row.*", *added))
