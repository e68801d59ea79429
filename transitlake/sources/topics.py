"""Topics backed by Kafka or by a directory of Parquet records with the same columns."""

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from transitlake import schemas
from transitlake.operators.ordered import KeyOrder, count_before
from transitlake.sources import storage
from transitlake.sources.inputs import stream_folder_recursively

DEFAULT_PARTITIONS = 8

# Number of low offset bits for the position within a segment. The high bits are the segment number.
_POSITION_BITS = 36


class FolderTopic:
    """A topic backed by an append-only directory, with one segment per published batch.

    Offsets increase within a partition, have gaps, and are never reused. In addition to the record
    columns, the topic stores the provenance columns in `origin_schema`. Write to a topic with
    either `publish` or `republish`, but not both.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        origin_schema: StructType | None = None,
        partitions: int = DEFAULT_PARTITIONS,
    ):
        if partitions < 1:
            raise ValueError(f"a topic needs at least one partition, not {partitions}")
        self._spark = spark
        self.path = path.rstrip("/")
        self._partitions = partitions
        self._schema = schemas.struct_of(
            schemas.TOPIC_RECORD, origin_schema or StructType()
        )

    def create(self) -> None:
        """Create the topic directory so that consumers can start before the first message."""
        storage.Location(self._spark, self.path).make_folder()

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""
        return self._spark.read.schema(self._schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self) -> DataFrame:
        """Stream all records, starting from the earliest."""
        return stream_folder_recursively(self._spark, self.path, self._schema)

    def publish(
        self, messages: DataFrame, order_cols: Sequence[str], batch_id: str
    ) -> None:
        """Append `msg_key`, `msg_value` and `msg_time`, partitioned by key, in `order_cols` order.

        Retrying the most recent `batch_id` appends only the records that are still missing.
        Earlier segments are not read.
        """
        segment_number = self._segment_number(batch_id)
        segment_dir = f"{self.path}/{segment_number:012d}-{batch_id}"
        if storage.is_complete(self._spark, segment_dir):
            return
        # Break ties by content hash so that a replay assigns every message the same offset.
        partitioned_df = self._placed(messages, order_cols).withColumn(
            "_content", xxhash64("msg_value")
        )
        key_order = KeyOrder.of(
            partitioned_df, ["msg_partition"], [*order_cols, "_content"]
        )
        records = key_order.scan(partitioned_df, _place=count_before()).withColumn(
            "msg_offset", col("_place") + (segment_number << _POSITION_BITS)
        )
        storage.append_missing(
            records.to(self._schema), segment_dir, schemas.TOPIC_POSITION.names
        )
        storage.mark_complete(self._spark, segment_dir)

    def republish(self, messages: DataFrame, position_col: str) -> None:
        """Deduplicate by `position_col`, use it as the offset, and append the missing offsets."""
        partitioned_df = self._placed(
            messages.dropDuplicates([position_col]), [position_col]
        )
        records = partitioned_df.withColumn("msg_offset", col(position_col)).to(
            self._schema
        )
        sorted_df = records.sortWithinPartitions("msg_partition", "msg_offset")
        storage.append_missing(sorted_df, f"{self.path}/republished", ["msg_offset"])

    def _placed(self, messages: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        partition_hash = expr(
            f"IF(msg_key IS NULL, xxhash64({', '.join(order_cols)}), xxhash64(msg_key))"
        )
        partition = pmod(partition_hash, self._partitions)
        name = lit(self.path.rpartition("/")[2])
        return messages.withColumns(
            {"msg_partition": partition.cast("int"), "topic": name}
        )

    def _segment_number(self, batch_id: str) -> int:
        """Return the batch's segment number, tracked in a marker file to survive segment expiry."""
        marker = storage.Location(self._spark, f"{self.path}/_last_segment")
        last_segment = marker.read_text() or max(self._segments(), default="")
        last_number, _, last_batch_id = last_segment.partition("-")
        if last_batch_id == batch_id:
            return int(last_number)
        next_number = int(last_number) + 1 if last_number else 0
        marker.write_text(f"{next_number}-{batch_id}")
        return next_number

    def _segments(self) -> list[str]:
        names = storage.Location(self._spark, self.path).names()
        return [name for name in names if name.partition("-")[0].isdigit()]


class KafkaTopic:
    """A topic backed by Kafka. The session requires Spark's `spark-sql-kafka-0-10` package."""

    # Producer settings: wait for every replica, retry, and send small compressed batches.
    PRODUCER_OPTIONS = {
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.linger.ms": "10",
        "kafka.compression.type": "gzip",
    }

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self._spark = spark
        broker_options = {"kafka.bootstrap.servers": bootstrap_servers}
        self.read_options = broker_options | {
            "subscribe": name,
            "startingOffsets": "earliest",
        }
        self.write_options = broker_options | {"topic": name} | self.PRODUCER_OPTIONS

    def create(self) -> None:
        """No-op: the brokers create topics automatically."""

    def read(self) -> DataFrame:
        """Read all currently retained records."""
        return from_kafka_columns(
            self._spark.read.load(format="kafka", **self.read_options)
        )

    def read_stream(self) -> DataFrame:
        """Stream all retained records, starting from the earliest offset."""
        return from_kafka_columns(
            self._spark.readStream.load(format="kafka", **self.read_options)
        )

    def publish(
        self, messages: DataFrame, order_cols: Sequence[str], batch_id: str
    ) -> None:
        """Send the messages. A replayed batch is resent, which is safe for idempotent upserts."""
        to_kafka_columns(messages, order_cols).write.save(
            format="kafka", **self.write_options
        )

    def republish(self, messages: DataFrame, position_col: str) -> None:
        """Deduplicate by `position_col` and send. Brokers cannot detect messages already sent."""
        self.publish(
            messages.dropDuplicates([position_col]), [position_col], "republished"
        )


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the topic record schema."""
    return records.selectExpr(
        "offset AS msg_offset",
        "partition AS msg_partition",
        "topic",
        "timestamp AS msg_time",
        "key AS msg_key",
        "value AS msg_value",
    )


def to_kafka_columns(messages: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink.

    Kafka guarantees ordering only per producer, so one task must send all messages for a key.
    """
    partition_key = coalesce("msg_key", "msg_value")
    sorted_df = messages.repartition(partition_key).sortWithinPartitions(*order_cols)
    return sorted_df.selectExpr("msg_key AS key", "msg_value AS value")


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, location: str, partitions: int = DEFAULT_PARTITIONS
) -> Topic:
    """Open the feed topic at a `kafka://host:port[,host:port]/name` URL or a directory path.

    `partitions` applies only when publishing to a directory and must never change for that topic.
    """
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.strip("/"))
    return FolderTopic(spark, location, schemas.FEED_POSITION, partitions)
