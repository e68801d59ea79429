"""Corpus pipeline: filter toxic text, deduplicate, decontaminate, pseudonymize PII and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. All
stages but the last preserve the columns of `docs`. Documents with null or empty text pass through
every stage. The near-duplicate stage also deduplicates rows by `doc_id`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from transitlake.llm.decontamination import drop_contaminated, split_items
from transitlake.llm.jaccard import JaccardJoin
from transitlake.llm.jobs import DEFAULT_TOKENIZER
from transitlake.llm.piece_model import read_piece_model
from transitlake.llm.pieces import encode_pieces
from transitlake.llm.surrogates import replace_entities
from transitlake.llm.tables import read_table, read_texts
from transitlake.llm.tokenizer_files import TokenizerFile
from transitlake.llm.toxicity import drop_toxic, fit_toxicity, label_texts
from transitlake.sources.storage import resolve_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on all labelled documents in `sf_dir`."""
    training_df = label_texts(
        read_texts(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, fit_toxicity(training_df))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest `doc_id` in each cluster."""
    return JaccardJoin(docs).one_per_component()


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars` for modified documents."""
    edit_count_col = "_" * max(map(len, docs.columns)) + "edits"
    n_chars = when(col(edit_count_col) > 0, length("text")).otherwise(col("n_chars"))
    return (
        replace_entities(docs, count_as=edit_count_col)
        .withColumn("n_chars", n_chars)
        .drop(edit_count_col)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with SentencePiece, and check that decoding restores it."""
    return encode_pieces(docs, read_piece_model(TokenizerFile.load(DEFAULT_TOKENIZER)))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output under a new `work_dir`."""
    docs = read_texts(spark, sf_dir)
    output_dir = resolve_work_dir(spark, work_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
