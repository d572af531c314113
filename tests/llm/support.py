"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rookery.llm.corpus import DOCUMENTS_SCHEMA, EMBEDDINGS_SCHEMA

# Column names that the operators use internally, for testing collisions with input columns.
CONFLICTING_COLUMNS = (
    "row document score place fingerprint component_id start length ids piece offset sequence_id number size "
    "anchor content cut is_cut kept spans rank point band count shard slot stratum cell bucket times payload"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "\x00\x00",
    "é中😀 ß x   y",
    "12 34 !!",
    "a" * 700,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, num_words, alphabet="abcdefghiklmnoprstu"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def create_dataframe(spark, ddl, rows):
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark, texts, lang=lambda doc_id: None, source=lambda doc_id: None):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their index as the id."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    rows = [
        (
            doc_id,
            text,
            lang(doc_id),
            source(doc_id),
            None if text is None else len(text),
        )
        for doc_id, text in pairs
    ]
    return create_dataframe(spark, DOCUMENTS_SCHEMA, rows)


def embeddings(spark, rows):
    return create_dataframe(spark, EMBEDDINGS_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def read_column_by_key(data_dir, table_name, column):
    """Read a column of a sample table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
