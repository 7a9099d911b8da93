"""Documents in random order, dealt evenly to shards.

The order comes from an external shuffle in two passes. The first scatters records by a
seeded hash into buckets that fit in a task's memory, the second puts each bucket into a
random order with a Fisher-Yates shuffle and writes it. Buckets one after another are a
random order of all records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.stored import stored
from gridcast.sources.tables import read_table


def text_bytes(text: str = "text"):
    """UTF-8 bytes of a text (none for null) and one more for the record itself."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffle_into_shards(docs: DataFrame, shards: int = 16, bucket_bytes: int = 16 << 20, seed: int = 1) -> DataFrame:
    """Every record of ``docs`` once, with its ``shard`` (from 0) and ``slot`` (from 0 in each shard).

    Shards differ by one record at most. ``docs`` must come from Parquet files: records are
    dealt by file and row number, not by content, so repeated rows, ids and texts spread like
    any others, and a task that runs again deals them alike. Columns of ``docs`` named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty one. Each bucket is a
    partition of its own, about ``bucket_bytes`` large; raise it for tables so large that
    this makes too many.
    """
    total = docs.agg(F.sum(text_bytes())).first()[0] or 0
    buckets = 1 + total // bucket_bytes
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index", F.lit(seed))
    bucket = F.pmod(place, F.lit(buckets)).cast("int")

    # How many records a bucket gets is known before any text moves, and so is where it begins
    # in the order of all. There is one row per bucket.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = docs.select(bucket.alias("bucket")).groupBy("bucket").count()
    begins = stored(sizes.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin")), "buckets")

    records = docs.select(F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("record"), place.alias("place"), bucket.alias("bucket"))
    in_place = lambda a, b: F.when(a["place"] < b["place"], -1).otherwise(1)
    members = F.array_sort(F.collect_list(F.struct("place", "record")), in_place)
    shuffled = records.repartitionById(buckets, F.col("bucket")).groupBy("bucket").agg(F.shuffle(members, F.lit(seed)).alias("records"))
    order = F.col("begin") + F.col("nth")
    return shuffled.join(F.broadcast(begins), "bucket").select("begin", F.posexplode("records").alias("nth", "r")).select(
        "r.record.*", F.pmod(order, F.lit(shards)).cast("int").alias("shard"), F.floor(order / shards).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 1) -> None:
    """Write shuffled ``docs`` to one folder per shard under ``path``, which must not exist yet."""
    shuffle_into_shards(stored(docs, "records"), shards, seed=seed).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document goes: 16 shards whose numbers of documents differ by one at most."""
    dealt = shuffle_into_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return dealt.select("doc_id", text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
