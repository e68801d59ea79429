"""Lookup joins and filters that minimise shuffling of document text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from transitlake.llm.arrays import iter_text_chunks
from transitlake.operators.joins import fits_broadcast, estimate_size_bytes
from transitlake.sources.storage import checkpoint


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and hint it as the build side of a join.

    The table is broadcast if its estimated size is small enough. Otherwise a shuffle hash join is
    used, which shuffles both sides but avoids sorting the document text.
    """
    checkpointed = checkpoint(df)
    can_broadcast = fits_broadcast(estimate_size_bytes(checkpointed))
    return (
        broadcast(checkpointed) if can_broadcast else checkpointed.hint("shuffle_hash")
    )


def filter_by_text(
    docs: DataFrame, predicate: Callable[[list[str | None]], np.ndarray]
) -> DataFrame:
    """Return the rows whose `text` satisfies the batch `predicate`, preserving all columns.

    Runs in a single scan with no shuffle, however many rows are dropped. Only the `text` column is
    sent to Python.
    """

    @arrow_udf("boolean")
    def evaluate_predicate(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        masks = [predicate(chunk["text"].to_pylist()) for chunk in chunks]
        return pa.chunked_array(masks, pa.bool_()).combine_chunks()

    # Mark the UDF nondeterministic so Spark cannot push this expensive filter below a repartition.
    return docs.where(evaluate_predicate.asNondeterministic()("text"))


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids`, preserving all columns."""
    return _filter_by_id(docs, ids, docs["doc_id"], "left_semi")


def exclude_ids(
    docs: DataFrame, ids: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Return the rows of `docs` whose `join_key` (default `doc_id`) is not a `doc_id` in `ids`."""
    return _filter_by_id(
        docs, ids, docs["doc_id"] if join_key is None else join_key, "left_anti"
    )


def _filter_by_id(
    docs: DataFrame, ids: DataFrame, join_key: Column, how: str
) -> DataFrame:
    id_lookup = prepare_lookup_table(ids.select(col("doc_id").alias("listed_id")))
    return docs.join(id_lookup, join_key.eqNullSafe(id_lookup["listed_id"]), how)
