"""Corpus table schemas, a table reader and helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.session import settings
from rookery.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
PAGES_SCHEMA = "page_id bigint, url string, html string"

# A step's shuffle files are as large as the corpus and no longer needed once its output is written.
_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``pages``. Each has at least the columns defined above."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory, clean up its shuffle files and read it back."""
    with settings(df.sparkSession, _CHECKPOINT_CONF):
        return materialize(df, label)


def deduplicate_by_key(df: DataFrame, key: str, order_column: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_column`` value per key.

    Full rows are shuffled only if a check on the key column alone finds duplicates.
    """
    df = df.filter(F.isnotnull(key))
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(F.desc_nulls_last(order_column))
    )
    return (
        df.select(F.struct("*").alias("row"), row_number.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
