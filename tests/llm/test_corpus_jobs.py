"""Integration tests for the corpus jobs and pipeline on sample and empty tables."""

import html
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.frames import make_df, values
from transitlake.llm import jobs, jobs_sql
from transitlake.llm.tables import SCHEMAS
from transitlake.operators import joins
from transitlake.sources.inputs import table_path

IDENTIFIER_PATTERN = (
    r"[\w.]+@[\w.]+\w|\d{16}|\d{3}-\d{4}|(?:\d+\.){3}\d+|[0-9a-fA-F]{40}"
)


@pytest.fixture(scope="module")
def tables(sample_dir):
    raw_tables = {
        name: pq.read_table(table_path(sample_dir, name)).to_pandas()
        for name in SCHEMAS
    }
    return {
        name: table.set_index(table.columns[0]) for name, table in raw_tables.items()
    }


def join_documents_and_labels(result, tables):
    rows = result.toPandas().set_index("doc_id")
    assert sorted(rows.index) == sorted(tables["documents"].index)
    return rows.join(tables["documents"], rsuffix="_before").join(tables["labels"])


def contains_benchmark_item(texts, tables):
    items = [item.casefold() for item in tables["benchmark"].text]
    return texts.map(lambda text: any(item in text.casefold() for item in items))


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir, tables):
    rows = join_documents_and_labels(jobs.language_id(spark, sample_dir), tables)
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in rows.index
    ]
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.98


def test_toxicity_error_rates_on_held_out_documents(spark, sample_dir, tables):
    rows = join_documents_and_labels(jobs.toxicity_scores(spark, sample_dir), tables)
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in rows.index
    ]
    flag_rate_by_label = rows[rows.held_out].groupby("toxic").predicted.mean()
    assert flag_rate_by_label[0] <= 0.02 and flag_rate_by_label[1] >= 0.8


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, sample_dir, tables):
    rows = join_documents_and_labels(jobs.balanced_shards(spark, sample_dir), tables)
    assert list(rows["size"]) == [len(text.encode()) + 1 for text in rows.text]
    assert list(rows.text_crc32) == [zlib.crc32(text.encode()) for text in rows.text]
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and shard_sizes.max() <= 1.03 * shard_sizes.min()
    )
    assert (rows.groupby("text").shard.nunique() == 1).all()


def test_main_text_matches_article_element(spark, sample_dir, tables):
    def extract_article(page: str) -> str:
        blocks = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    actual = dict(values(jobs.html_main_text(spark, sample_dir), "page_id", "text"))
    assert actual == tables["pages"].html.map(extract_article).to_dict()


def test_fingerprints_map_one_to_one_to_texts(spark, sample_dir, tables):
    rows = join_documents_and_labels(
        jobs.merkle_fingerprints(spark, sample_dir).drop("tree"), tables
    )
    assert (
        rows.fingerprint.nunique()
        == rows.text.nunique()
        == len({*zip(rows.fingerprint, rows.text)})
    )


def test_flags_only_documents_containing_benchmark_items(spark, sample_dir, tables):
    rows = join_documents_and_labels(jobs.benchmark_leaks(spark, sample_dir), tables)
    assert rows.contaminated.any() and list(rows.contaminated) == list(
        contains_benchmark_item(rows.text, tables)
    )


def test_jaccard_components_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = sorted(connection.sql(jobs_sql.JACCARD_COMPONENTS).fetchall())
    assert sorted(jobs.jaccard_components(spark, sample_dir).collect()) == expected


def test_replaces_all_pii_and_preserves_clean_texts(spark, sample_dir, tables):
    rows = join_documents_and_labels(jobs.pii_surrogates(spark, sample_dir), tables)
    assert rows.n_replaced.any()
    for text, original_text, n_replaced in zip(
        rows.text, rows.text_before, rows.n_replaced
    ):
        identifiers = re.findall(IDENTIFIER_PATTERN, original_text)
        assert n_replaced == len(identifiers) and not any(
            identifier in text for identifier in identifiers
        )
        assert identifiers or text == original_text


def test_flags_documents_over_token_limit(spark, sample_dir, tables):
    rows = join_documents_and_labels(jobs.token_counts(spark, sample_dir), tables)
    assert rows.over_limit.any() and list(rows.over_limit) == list(rows.n_tokens > 4096)


def test_encoding_round_trips_every_document(spark, sample_dir, tables):
    encoded = jobs.piece_encodings(spark, sample_dir).select("doc_id", "round_trip")
    assert join_documents_and_labels(encoded, tables).round_trip.all()


def test_pipeline_applies_every_stage(spark, sample_dir, tables, tmp_path):
    encoded = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    non_toxic, deduplicated, decontaminated, masked = (
        pq.read_table(Path(tmp_path, name)).to_pandas().set_index("doc_id").sort_index()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    toxic_labels = tables["labels"].toxic
    retention_by_label = (
        toxic_labels.index.to_series()
        .isin(non_toxic.index)
        .groupby(toxic_labels)
        .mean()
    )
    assert retention_by_label[0] >= 0.99 and retention_by_label[1] <= 0.1
    assert (
        deduplicated.text.is_unique
        and 0.9 * len(non_toxic) < len(deduplicated) < non_toxic.text.nunique()
    )
    assert decontaminated.equals(
        deduplicated[~contains_benchmark_item(deduplicated.text, tables)]
    )
    assert list(masked.text != decontaminated.text) == list(
        decontaminated.text.str.contains(IDENTIFIER_PATTERN)
    )
    assert list(masked.n_chars) == list(masked.text.str.len())
    assert values(encoded.where("round_trip"), "doc_id") == list(masked.index)


def test_stages_handle_edge_cases_and_extra_columns_without_broadcasts(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = with_conflicting_columns(make_df(spark, SCHEMAS["documents"], rows * 2))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sample_dir)
        assert result.dtypes == docs.dtypes
        docs = result.checkpoint()
    encoded = corpus_pipeline.encode(spark, docs, sample_dir)
    assert values(encoded.where(col("round_trip")), "doc_id") == list(range(len(rows)))


def test_empty_tables_produce_empty_corpus(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, []).write.parquet(table_path(tmp_path, name))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
