"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a frame that is written as
Parquet and read again as the next stage's ``docs``.  All but the last return the
columns of ``documents``.  ``run`` applies them all to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language, mixing, packing, secret_scan, simhash
from strata.llm.jobs import fit_languages
from strata.session import configure, stage_table
from strata.sources.tables import read_source

#: A document stays if one language holds at least this share of it.
LEAST_SHARE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language; name the language where none is given.

    Without any labelled document to learn from, all documents with letters stay as they are.
    """
    network = fit_languages(spark, docs)
    if not network.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(spark, docs.select(F.struct("*").alias("row"), "text"), network)
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SHARE))
    return kept.select(*[F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"row.`{c}`")
                         for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return simhash.drop_near_duplicates(spark, docs, shingle=4, max_bits=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; documents without one stay as they are."""
    found = secret_scan.find_secrets(docs.select(F.struct("*").alias("row"), "text"))
    clean = F.when(F.size("secrets") > 0, secret_scan.redact("text", "secrets")).otherwise(F.col("text"))
    rows = found.select("row", clean.alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its target weight asks, in random order over the output files."""
    return mixing.Mix(spark, docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, each piece with its place in a 1024-token sequence."""
    return packing.pack(spark, packing.tokenize_pieces(spark, docs))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_secrets", redact_secrets),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result but the last is written and read again."""
    configure(spark)
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stage_table(spark, stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
