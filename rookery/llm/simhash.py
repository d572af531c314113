"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.corpus import checkpoint_to_parquet, deduplicate_by_key, table
from rookery.llm.hamming_join import SUBTRIE_LEAVES, find_hamming_edges
from rookery.llm.texts import apply_to_texts
from rookery.operators.graphs import connected_components
from rookery.operators.skew import salted_join
from rookery.sources.inputs import spread

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Long texts are split into words one chunk at a time. Each chunk ends on a word boundary.
_CHUNK_PATTERN = re.compile(rb".{1,500000}\S*", re.DOTALL)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting repeated shingles.
    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def hash_text(data: bytes) -> bytes:
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        for shingles in _iter_shingles(data.lower(), shingle_words):
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            num_shingles += len(hashes)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), "<i8")
        )

    return apply_to_texts(hash_batch, "bigint", text)


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    subtrie_leaves: int = SUBTRIE_LEAVES,
) -> DataFrame:
    """Label each (``doc_id``, ``fingerprint``) row with ``component_id``, the smallest id in its connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. Fingerprints are
    deduplicated before the search.
    """
    fingerprints = checkpoint_to_parquet(
        fingerprints.select("doc_id", "fingerprint"), "fingerprints"
    )
    distinct = checkpoint_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct",
    )
    edges = checkpoint_to_parquet(
        find_hamming_edges(
            distinct.select("fingerprint"), max_distance, subtrie_leaves
        ),
        "links",
    )
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    connected = checkpoint_to_parquet(distinct.join(labels, "fingerprint"), "linked")

    component_ids = connected.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    clustered = salted_join(
        connected, component_ids, ["label"], ["fingerprint"]
    ).select("fingerprint", "component_id")
    singletons = distinct.join(connected, "fingerprint", "left_anti")
    clusters = salted_join(
        fingerprints, clustered.union(singletons), ["fingerprint"], ["doc_id"]
    )
    return clusters.select("doc_id", "fingerprint", "component_id")


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

    Null and empty texts have fingerprint 0 and are clustered normally. Rows are deduplicated by id, rows
    with a null id are dropped, and other columns are ignored. Empty input returns no rows.
    """
    texts = spread(deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text"))
    return cluster_fingerprints(
        texts.withColumn("fingerprint", fingerprint("text", shingle_words)),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns."""
    duplicates = cluster_near_duplicates(docs, shingle_words, max_distance).filter(
        "doc_id != component_id"
    )
    duplicates = checkpoint_to_parquet(duplicates.select("doc_id"), "copies")
    unique_docs = deduplicate_by_key(docs, "doc_id", "text")
    return unique_docs.join(
        duplicates, unique_docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def query_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    words, has_full_shingle = [], False
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[start:] for start in range(size))))
            words, has_full_shingle = words[len(words) - size + 1 :], True
    if words and not has_full_shingle:
        yield [b" ".join(words)]
