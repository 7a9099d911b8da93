"""Vectors compressed to a few bytes each: one codebook entry for each part of a vector.

A vector's components become integers and its parts are matched with the entries of their
codebooks. Many components hold the same integer, so no distance is computed pair by pair:
for each dimension, the distinct integers of a batch form a dictionary, the squared difference
of each of them to every entry is tabulated once, and the distances of all parts are sums of
table rows picked by dictionary code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from gridcast.llm.stored import stored
from gridcast.operators.common import broadcast_if_small
from gridcast.sources.tables import read_table

STEPS = 1024  # integers per unit of a component
LARGEST = 1 << 28  # integers up to this size keep sums of squares within 64 bits
LABEL_ROWS = 1_000_000


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    return vectors.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def as_integers(column: pa.ListArray, width: int) -> np.ndarray:
    """A batch's vectors of ``width`` components as rows of integers, all rounded down."""
    x = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    if len(x) and np.abs(x).max() > LARGEST:
        raise ValueError(f"a component beyond {LARGEST / STEPS:.0f} is too large to compare exactly")
    return x.astype(np.int64).reshape(-1, width)


def part_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``x`` to each entry, from one table per dimension."""
    far = max(int(np.abs(x).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.int32 if x.shape[1] * (2 * far) ** 2 < 1 << 31 else np.int64
    total = np.zeros((len(x), len(entries)), kind)
    for d in range(x.shape[1]):
        dictionary, code = np.unique(x[:, d], return_inverse=True)
        table = ((dictionary[:, None] - entries[:, d]) ** 2).astype(kind)
        total += table[code]
    return total


def nearest_entries(x: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row its nearest entry in every codebook (the first of equal ones) and the summed distance."""
    codes = np.empty((len(x), len(books)), np.uint8)
    error = np.zeros(len(x), np.int64)
    for p, (part, entries) in enumerate(zip(np.split(x, len(books), axis=1), books)):
        distance = part_distances(part, entries)
        codes[:, p] = distance.argmin(axis=1)
        error += distance[np.arange(len(x)), codes[:, p]]
    return codes, error


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                  key: str = "vec_id", vector: str = "embedding") -> np.ndarray | None:
    """Codebooks as integers by part, entry and place within the part; None without any vector.

    They start as the parts of the vectors with the smallest keys (equal keys: the smaller
    vector; null keys last), fewer than ``entries`` if there are no more. In each round, every
    vector's parts go to their nearest entries, and an entry becomes the mean of its parts,
    rounded down; an unused entry stays. All vectors count in every round. Tasks send sums, so
    what reaches the driver has the size of the codebooks. Only vectors as long as the first
    one take part, and ``parts`` must divide that length.
    """
    if not 1 <= entries <= 256:
        raise ValueError("an entry's number must fit in one byte")
    usable = usable_vectors(vectors, vector).select(key, vector)
    first = usable.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).toPandas()[vector].tolist()
    if not first:
        return None
    width = len(first[0])
    if not width or width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    start = as_integers(pa.array([v for v in first if len(v) == width], pa.list_(pa.float64())), width)
    books = np.stack(np.split(start, parts, axis=1))
    usable = usable.where(F.size(vector) == width).select(vector)
    for _ in range(rounds):
        books = _moved(usable, books)
    return books


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the mean of the parts nearest to it."""
    parts, n, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, n, width + 1), np.int64)  # the last place counts
        for batch in batches:
            x = as_integers(batch.column(0), parts * width)
            codes, _ = nearest_entries(x, books)
            for p, part in enumerate(np.split(x, parts, axis=1)):
                np.add.at(total[p], codes[:, p], np.column_stack([part, np.ones(len(x), np.int64)]))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], names=["cell", "v"])

    cells = vectors.mapInArrow(sums, "cell long, v long").groupBy("cell").agg(F.sum("v").alias("v")).toPandas()
    total = np.zeros(parts * n * (width + 1), np.int64)
    total[cells["cell"].to_numpy(np.int64)] = cells["v"].to_numpy(np.int64)
    total = total.reshape(parts, n, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Every usable row with its vector replaced by ``code`` (one byte per part) and ``error``.

    ``error`` is the squared distance, in integer steps, between the vector and the entries
    that stand for it. Rows whose vector is null or holds a null or non-finite component are
    left out; a vector of another length than the codebooks' gets a null code and error.
    Repeated rows are coded alike. Other columns pass through, but those named ``code`` or
    ``error`` are replaced.
    """
    width = books.shape[0] * books.shape[2]
    kept = [f for f in vectors.schema.fields if f.name not in (vector, "code", "error")]
    schema = StructType([*kept, StructField("code", BinaryType()), StructField("error", LongType())])
    usable = usable_vectors(vectors, vector).select(*[f.name for f in kept], vector)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = nearest_entries(as_integers(batch.column(vector), width), books)
            columns = [batch.column(f.name) for f in kept] + [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    other = usable.where(F.size(vector) != width).drop(vector)
    others = other.select("*", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
    return usable.where(F.size(vector) == width).mapInArrow(encode, schema).unionByName(others)


def with_label_error(coded: DataFrame, label: str = "label") -> DataFrame:
    """``coded`` with ``label_error``, the summed error of all rows with an equal label (nulls together).

    Errors are summed before they are joined back, so a label that many rows share stays spread.
    """
    sums = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.drop("label_error").join(broadcast_if_small(sums, LABEL_ROWS), F.col(label).eqNullSafe(F.col("_label"))).drop("_label")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' integers, by part, entry and place within the part."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all stored embeddings in 4 parts of 256 entries, with what each and its label lose."""
    vectors = read_table(spark, tables_dir, "embeddings")
    books = fit_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = stored(encode_vectors(vectors.select("vec_id", "label", "embedding"), books), "vector-codes")
    return with_label_error(coded).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                                          F.lit(codebook_digest(books)).alias("codebooks_sha256"))
