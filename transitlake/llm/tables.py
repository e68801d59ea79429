"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from transitlake.sources.inputs import table_path
from transitlake.sources.storage import Location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

_SMALL_BYTES_PER_CORE = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning a single small file so that it uses all cores."""
    df = read_table(spark, data_dir, table_name)
    location = Location(spark, table_path(data_dir, table_name))
    num_cores = spark.sparkContext.defaultParallelism
    if location.is_file() and location.size() < num_cores * _SMALL_BYTES_PER_CORE:
        return df.repartition(num_cores, df.columns[0])
    return df
