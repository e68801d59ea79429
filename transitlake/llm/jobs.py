"""Job entry points that run the corpus operators on a directory. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, xxhash64

from transitlake.llm.decontamination import flag_contaminated, split_items
from transitlake.llm.fingerprints import fingerprint_documents
from transitlake.llm.jaccard import JaccardJoin
from transitlake.llm.language import fit_language_model, identify_languages
from transitlake.llm.main_text import extract_main_text
from transitlake.llm.piece_model import read_piece_model
from transitlake.llm.pieces import encode_pieces
from transitlake.llm.sharding import assign_shards, link_by_key
from transitlake.llm.surrogates import replace_entities
from transitlake.llm.tables import read_table, read_texts
from transitlake.llm.token_counts import count_tokens
from transitlake.llm.tokenizer_files import TokenizerFile
from transitlake.llm.toxicity import fit_toxicity, label_texts, score_toxicity
from transitlake.sources.storage import checkpoint, resolve_work_dir

DEFAULT_TOKENIZER = "piece_bpe_32k.model"


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training."""
    docs = read_texts(spark, data_dir)
    held_out = _assign_fold(3) == 1
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = checkpoint(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (length(text_bytes).cast("long") + 1).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            xxhash64(text_bytes).alias("text_hash"),
        )
    )
    doc_metadata = docs.drop("text_hash")
    return assign_shards(
        doc_metadata, link_by_key(docs, "text_hash"), shards
    ).selectExpr(
        *doc_metadata.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_texts(spark, data_dir, "pages"))


def merkle_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Merkle tree for comparison with later versions."""
    return fingerprint_documents(read_texts(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark test item."""
    items = split_items(read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(read_texts(spark, data_dir), items)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return JaccardJoin(read_texts(spark, data_dir)).components()


def pii_surrogates(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Replace the PII in each document with consistent surrogate values."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    return replace_entities(docs, key, count_as="n_replaced")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = DEFAULT_TOKENIZER,
    context_tokens: int = 4096,
    work_dir: str | None = None,
) -> DataFrame:
    """Count each document's tokens. A rerun with the same `work_dir` encodes only new texts."""
    cache_dir = f"{resolve_work_dir(spark, work_dir)}/token_counts"
    counts = count_tokens(
        read_texts(spark, data_dir), TokenizerFile.load(tokenizer), cache_dir
    )
    return counts.withColumn("over_limit", col("n_tokens") > context_tokens)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding a fifth of the labels out of training."""
    docs = read_texts(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = fit_toxicity(
        label_texts(docs, read_table(spark, data_dir, "labels").where(~held_out))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "log_ratio"
    )


def piece_encodings(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = DEFAULT_TOKENIZER,
    n_best: int = 4,
) -> DataFrame:
    """Encode each document as its n-best segmentations and check the decoding round trip."""
    model = read_piece_model(TokenizerFile.load(tokenizer))
    return encode_pieces(read_texts(spark, data_dir), model, n_best)


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of `doc_id`, so that other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
