"""Helpers for building small synthetic corpora, and edge cases that every operator must handle."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import make_df

# Column names that the operators use internally or that need quoting.
CONFLICTING_COLUMNS = """before component_id content digest edited_id ids key kind label lane listed_id
    n_shingles n_tokens names pool positive row score text_hash tree value a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "1234",
    "one",
    "é́ ▁ 漢字 😀\x00",
    "x" * 70_000,
]


def make_vocabulary(
    size: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz", seed: int = 0
) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(size)]


def generate_text(rng: Random, vocabulary: list[str], n_words: int) -> str:
    """Generate text with a Zipf-like distribution skewed toward the start of `vocabulary`."""
    return " ".join(
        vocabulary[int(len(vocabulary) ** rng.random()) - 1] for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a DataFrame of texts with zero-based IDs and extra columns that must not affect results."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", list(enumerate(texts)))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
