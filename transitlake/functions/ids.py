"""IDs are opaque strings, compared exactly. Feeds encode a missing ID as the empty string."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named(*id_cols: str) -> Column:
    """Return a predicate that is true when all ID columns are non-null and non-empty."""
    return expr(" AND ".join(f"{column} != ''" for column in id_cols))


def null_if_empty(column: str) -> Column:
    """Replace empty IDs with null."""
    return expr(f"nullif({column}, '')")
