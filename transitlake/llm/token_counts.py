"""Count tokens, caching the results to avoid re-encoding a text with the same tokenizer.

The cache is an append-only Parquet table of `content` digests and their `n_tokens`, partitioned by
the digest of the `tokenizer` version. Concurrent or retried jobs may write duplicate counts, which
is harmless.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, sha2, unhex, xxhash64

from transitlake.llm.arrays import iter_text_chunks
from transitlake.llm.selection import prepare_lookup_table
from transitlake.llm.tokenizer_files import TokenizerFile
from transitlake.operators.joins import join_lookup
from transitlake.sources.storage import Location, checkpoint

_TOKEN_COUNT_SCHEMA = "content binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each row's `doc_id` with the `n_bytes` (UTF-8) and `n_tokens` of its normalised text.

    Null text is treated as an empty string, which has no tokens. `normalise` can apply further
    changes, such as standardising line endings. Its output is both hashed and tokenized, so cache
    hits are always exact. Cache misses are encoded in full, using one document per distinct text,
    and appended to the cache. Duplicate rows and rows with a null ID are kept. Only `doc_id` and
    `text` are read.
    """
    text = coalesce("text", lit(""))
    texts = docs.select(
        "doc_id", (normalise(text) if normalise else text).alias("text")
    )
    digest = unhex(sha2("text", 256)).alias("content")
    doc_keys = checkpoint(
        texts.select("doc_id", expr("bigint(octet_length(text)) AS n_bytes"), digest)
    )

    cache_misses = (
        doc_keys.groupBy("content")
        .agg(F.min(xxhash64("doc_id", "n_bytes")).alias("chosen"))
        .join(
            read_cached_counts(docs.sparkSession, tokenizer, cache_dir),
            "content",
            "left_anti",
        )
    )
    representatives = prepare_lookup_table(cache_misses.select("chosen"))
    if not representatives.isEmpty():
        is_representative = expr(
            "xxhash64(doc_id, bigint(octet_length(text))) = chosen"
        )
        uncached = texts.join(representatives, is_representative, "left_semi").select(
            digest, "text"
        )
        new_counts = uncached.mapInArrow(
            partial(_count, tokenizer), _TOKEN_COUNT_SCHEMA
        )
        new_counts.write.mode("append").parquet(_partition(tokenizer, cache_dir))

    counts = read_cached_counts(docs.sparkSession, tokenizer, cache_dir).dropDuplicates(
        ["content"]
    )
    return join_lookup(doc_keys, counts, ["content"]).drop("content")


def read_cached_counts(
    spark: SparkSession, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Read the cached token counts for this tokenizer version."""
    partition_path = _partition(tokenizer, cache_dir)
    Location(spark, partition_path).make_folder()
    return spark.read.schema(_TOKEN_COUNT_SCHEMA).parquet(partition_path)


def _partition(tokenizer: TokenizerFile, cache_dir: str) -> str:
    return f"{cache_dir}/tokenizer={tokenizer.version}"


def _count(
    tokenizer: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    count_fn = tokenizer.counter()
    for chunk in iter_text_chunks(batches):
        text_by_digest = dict(
            zip(chunk["content"].to_pylist(), chunk["text"].to_pylist())
        )
        yield pa.record_batch(
            {
                "content": list(text_by_digest),
                "n_tokens": list(map(count_fn, text_by_digest.values())),
            }
        )
