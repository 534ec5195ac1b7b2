"""Runnable training-data jobs: each reads whole tables under ``source_dir`` and
returns one row per document, vector, page or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import alignment, jaccard, language, manifest, mixing, packing, pii, quality, secret_scan, sharding, simhash, topk, urls
from strata.session import configure
from strata.sources.tables import read_source

#: Hosts and path starts to take or leave; the longest that fits a page decides.
CRAWL_RULES = [urls.Rule("org", "/", "allow"), urls.Rule("example.org", "/es/", "block"),
               urls.Rule("example.org", "/en/1", "block"), urls.Rule("com", "/fr/", "allow"),
               urls.Rule("com", "/de/", "block")]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_source(spark, source_dir, name)


def run_simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id it links to, directly or not."""
    found = simhash.near_duplicates(spark, _table(spark, source_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces and their places in as few 1024-token sequences as possible."""
    pieces = packing.tokenize_pieces(spark, _table(spark, source_dir, "documents"), capacity=1024, end_id=2)
    return packing.pack(spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def run_shuffle_into_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and random slot among 24 shards, read from the shards as written."""
    shards = sharding.shuffle_into_shards(spark, _table(spark, source_dir, "documents"), 24)
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def run_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors, among all others, of every hundredth vector id."""
    return topk.nearest_vectors(spark, _table(spark, source_dir, "embeddings"), every=100, k=10)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of all training: a fifth of the ids; null ids are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_languages(spark: SparkSession, docs: DataFrame) -> language.Network:
    """The language network, trained on labelled documents that are not held out."""
    return language.fit(spark, docs.where(~held_out() & F.col("doc_id").isNotNull()).select("text", "lang"))


def run_identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, and whether the document was held out of training."""
    docs = _table(spark, source_dir, "documents")
    found = language.identify(spark, docs.select("doc_id", "text"), fit_languages(spark, docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def run_filter_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return urls.judge(_table(spark, source_dir, "pages").select("page_id", "url"), CRAWL_RULES).drop("url")


def run_score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's counts, its distances from its language, and whether it is kept."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    return quality.score_quality(spark, docs).drop("text", "lang")


def span_digest(spans: str, kinds: list[str]) -> tuple[Column, Column]:
    """SHA-256 of the spans of the given kinds, and all spans, as ``kind:start:end`` joined by commas."""
    def joined(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return F.sha2(joined(F.filter(spans, lambda s: s["kind"].isin(kinds))), 256), joined(F.col(spans))


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def run_find_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's secrets: counts of the known forms and where all of them stand."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs)
    kinds = list(secret_scan.FORMS)
    base, spans = span_digest("secrets", kinds)
    return found.select("doc_id", *[count_kind("secrets", k).alias(f"n_{k}") for k in kinds], base.alias("base_sha256"), spans.alias("spans"))


def run_mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, what a mix of all sources at weights 1, 2, 3 takes of it."""
    mix = mixing.Mix(spark, _table(spark, source_dir, "documents"))
    return mix.takings().select("doc_id", "size", "source_size", "target", "taken", "source")


def run_find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's personal data: counts of the strict forms and where all of it stands."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.train())
    base, spans = span_digest("personal", pii.KINDS)
    return found.select("doc_id", *[count_kind("personal", k).alias(f"n_{k}") for k in pii.KINDS],
                        base.alias("base_sha256"), spans.alias("spans"))


def run_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's proof in the manifest, tried on the document without its line breaks for half of the ids."""
    docs = _table(spark, source_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    leaf = manifest.row_hash([*columns, "text"])
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0,
                     manifest.row_hash([*columns, F.replace("text", F.lit("\n"), F.lit(""))])).otherwise(leaf)
    made = manifest.build(spark, docs.select("doc_id", "source", leaf.alias("leaf"), changed.alias("changed")),
                          leaf="leaf", tree="source", order="doc_id")
    found = manifest.proofs(spark, made).withColumn("folded_root", manifest.fold("row.changed", "proof"))
    root = F.lit(made.root).cast("string")
    return found.select("row.doc_id", F.col("hash").alias("leaf"), "subroot", root.alias("root"),
                        manifest.proof_hash("proof").alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == root).alias("verified"))


def run_align_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their links are."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return alignment.score_links(spark, alignment.align(spark, docs)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def run_jaccard_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of distinct 4-word shingles and the smallest document id it links to, directly or not."""
    found = jaccard.near_duplicates(spark, _table(spark, source_dir, "documents"), shingle=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")
