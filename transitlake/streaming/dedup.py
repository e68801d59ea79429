"""Streaming deduplication across micro-batches and restarts.

By default keys are retained indefinitely, so state grows with the stream. Callers can bound it with
a `state_ttl` such as `7 days`, measured in processing time. Rows are never dropped as late, but a
duplicate that arrives after the TTL is treated as a new row.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from transitlake.streaming.runner import Run


def deduplicate_stream(
    stream: DataFrame, key_cols: Sequence[str], state_ttl: str | None = None
) -> DataFrame:
    """Keep the first row for each key. Setting `state_ttl` adds a watermarked `seen_at` column.

    Spark's streaming deduplication shuffles every row to the task that owns its key. Duplicates are
    first dropped within each Arrow batch to limit skew from heavily duplicated keys.
    """
    columns = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(columns)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = keys.group_by(columns, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    pre_deduped_df = stream.mapInArrow(deduplicate_batches, stream.schema)
    if state_ttl is None:
        return pre_deduped_df.dropDuplicates(columns)
    timestamped_df = pre_deduped_df.withColumn("seen_at", current_timestamp())
    return timestamped_df.withWatermark(
        "seen_at", state_ttl
    ).dropDuplicatesWithinWatermark(columns)


def start_message_dedup(
    records: DataFrame, output_path: str, run: Run, state_ttl: str | None = None
) -> StreamingQuery:
    """Append one record per distinct value to a topic directory, dropping retries and re-ingests.

    Values are compared by the SHA-256 of their raw bytes, so only the digest is kept in state.
    """
    hashed_df = records.where("msg_value IS NOT NULL").selectExpr(
        "*", "unhex(sha2(msg_value, 256)) AS digest"
    )
    return run.append_to(
        deduplicate_stream(hashed_df, ["digest"], state_ttl).select(*records.columns),
        output_path,
    )
