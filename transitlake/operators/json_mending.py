"""Repair known producer errors in trip message JSON.

The repair runs in Python, on quarantined values only, because Spark's JSON functions rewrite
numbers: they would turn a corrupt delay of `7.0` into a valid `7`.
"""

import json
import math
import sys
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _ExactFloat(float):
    """A float that preserves its original JSON literal for exact decimal conversion."""

    def __init__(self, digits: str):
        self.digits = digits


def mended(value: Column | str) -> Column:
    """Apply `mend` to a binary column using an Arrow UDF."""

    def repair_batch(values: pa.Array) -> pa.Array:
        return pa.array(map(mend, values.to_pylist()), pa.binary())

    return arrow_udf(repair_batch, "binary")(value)


def mend(value: bytes | None) -> bytes | None:
    """Unwrap a single-object array, lowercase top-level keys and round `timestamp` down.

    Anything other than a JSON object or a single-object array is returned unchanged.
    """
    try:
        message = json.loads((value or b"").decode(), parse_float=_ExactFloat)
    except (ValueError, RecursionError):
        return value
    if isinstance(message, list) and len(message) == 1:
        message = message[0]
    if not isinstance(message, dict):
        return value
    fields = {_ascii_lower(name): field_value for name, field_value in message.items()}
    timestamp = fields.get("timestamp")
    if isinstance(timestamp, _ExactFloat) and math.isfinite(timestamp):
        fields["timestamp"] = math.floor(Decimal(timestamp.digits)) if timestamp else 0
    return json.dumps(fields, separators=(",", ":")).encode()


def _ascii_lower(name: str) -> str:
    return "".join(char.lower() if char.isascii() else char for char in name)
