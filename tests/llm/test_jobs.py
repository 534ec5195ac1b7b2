"""Every job runs over its whole table and returns a row for each of its rows."""

import os

import pytest

from strata.llm import jobs as J

SPANS = ["base_sha256", "spans"]
COLUMNS = {
    J.run_shuffle_into_shards: ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    J.run_identify_languages: ["doc_id", "held_out", "lang_pred", "score"],
    J.run_find_personal_data: ["doc_id", "n_email", "n_ip", "n_card", "n_phone", *SPANS],
    J.run_mix_sources: ["doc_id", "size", "source_size", "target", "taken"],
    J.run_find_secrets: ["doc_id", "n_assign", "n_access", "n_hex", *SPANS],
    J.run_simhash_near_duplicates: ["doc_id", "fingerprint", "component_id"],
    J.run_score_quality: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda f: f.__name__)
@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_one_row_per_document(spark, data_root, job, table):
    folder = os.path.join(data_root, table)
    out = job(spark, folder)
    assert out.columns[:len(COLUMNS[job])] == COLUMNS[job]
    ids = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id")
    got = out.select("doc_id").toPandas().doc_id.value_counts(dropna=False)
    assert got.sort_index().equals(ids.toPandas().doc_id.value_counts(dropna=False).sort_index())


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_jobs_with_other_rows(spark, data_root, table):
    folder = os.path.join(data_root, table)
    pages = spark.read.parquet(f"{folder}/pages.parquet").count()
    assert J.run_filter_urls(spark, folder).count() == pages
    assert J.run_nearest_vectors(spark, folder).columns == ["query_id", "rank", "vec_id", "score"]
    pieces = J.run_pack_sequences(spark, folder)
    assert pieces.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert pieces.where("piece = 0").count() == spark.read.parquet(f"{folder}/documents.parquet").count()
