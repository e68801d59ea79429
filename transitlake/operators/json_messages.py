"""Encode and parse topic messages as UTF-8 JSON values, optionally keyed by trip."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_json, inline, lit, struct, to_json
from pyspark.sql.types import StructType

from transitlake import schemas

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


@dataclass(frozen=True)
class MessageFormat:
    """A JSON payload schema, the column mapped to its `timestamp`, and an optional key column."""

    payload: StructType
    time_column: str
    key_column: str | None

    def encode(self, messages: DataFrame) -> DataFrame:
        """Replace the message columns with `msg_key` and `msg_value`. The JSON includes nulls."""
        payload = to_json(struct(*self.payload.names), {"ignoreNullFields": "false"})
        key = col(self.key_column) if self.key_column else lit(None)
        return (
            messages.withColumnRenamed(self.time_column, "timestamp")
            .withColumns(
                {"msg_key": key.cast("binary"), "msg_value": payload.cast("binary")}
            )
            .drop(*self.payload.names)
        )

    def parse(self, records: DataFrame) -> DataFrame:
        """Parse `msg_value` into message columns, with a `reason` if it cannot be upserted.

        The reason is `corrupt` if the value is not a single UTF-8 JSON object whose known fields
        match the schema, and `null_key` if it is null, blank or has no `trip_id`.
        """
        schema = schemas.struct_of(self.payload, _unparsed=schemas.STRING)
        message = from_json(
            col("msg_value").cast("string"), schema, _STRICT_JSON_OPTIONS
        )
        reason = """CASE WHEN _unparsed IS NOT NULL THEN 'corrupt'
                         WHEN NOT is_valid_utf8(CAST(msg_value AS STRING)) THEN 'corrupt'
                         WHEN trip_id IS NULL THEN 'null_key' END AS reason"""
        # Use a generator to parse each value once; a projection would be inlined into every filter.
        parsed = records.select("*", inline(array(message)))
        return parsed.selectExpr(
            "* EXCEPT (timestamp, _unparsed)",
            f"timestamp AS {self.time_column}",
            reason,
        )


TRIP_FORMAT = MessageFormat(schemas.TRIP_MESSAGE, "trip_timestamp", "trip_id")
TIMETABLE_FORMAT = MessageFormat(schemas.TIMETABLE_MESSAGE, "header_timestamp", None)


def filter_valid_messages(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed messages without their raw key and value."""
    return parsed.where("reason IS NULL").drop("reason", "msg_key", "msg_value")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected records with their original topic columns and the `reason`."""
    return parsed.where("reason IS NOT NULL").select(
        *schemas.TOPIC_RECORD.names, "reason"
    )
