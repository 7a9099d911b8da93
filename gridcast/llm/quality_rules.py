"""Rules that decide from a text alone whether a document is worth keeping.

Fixed rules drop short and repetitive texts. For the rest, hashed n-grams of bytes are
counted once over trusted documents and once over the whole corpus; a text's mean log
ratio of the two says how much more it looks like the trusted ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.words import NOT_NEWLINE, Texts, describe_texts, repeated, slices
from gridcast.sources.tables import read_table

BUCKETS = 1 << 14
GRAM_BYTES = 4
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SALT = np.uint64(0x9E3779B97F4A7C15)


def rule_counts(texts: Texts) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated runs of three.

    A line counts as repeated if it holds a word and equals an earlier line of its text; a
    word, if it stands in a run of three words that its text has twice or more.
    """
    words, lines = texts.words(), texts.words(NOT_NEWLINE)
    n = words.counts
    continued = texts.count((texts.data & 0xC0) == 0x80)
    chars = np.bincount(words.text, words.end - words.start, len(n)).astype(np.int64) - continued
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_text = lines.text[filled]
    keys = np.unique(np.column_stack([line_text.astype(np.uint64), lines.hash[filled]]), axis=0)[:, 0].astype(np.int64)
    twice = np.bincount(line_text, minlength=len(n)) - np.bincount(keys, minlength=len(n))
    grams, whole = words.grams(3)
    word_text = words.text
    found = np.zeros(len(grams), bool)
    found[whole] = repeated((grams + word_text.astype(np.uint64) * _SALT)[whole])
    covered = found.copy()
    covered[1:] |= found[:-1]
    covered[2:] |= found[:-2]
    return [n, chars, texts.count(_SYMBOL[texts.data]), twice, np.bincount(word_text[covered], minlength=len(n))]


def gram_buckets(texts: Texts) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte, lower and upper case apart."""
    code = texts.data[: len(texts.data) - GRAM_BYTES + 1].astype(np.uint32)
    for k in range(1, GRAM_BYTES):
        code |= texts.data[k : len(texts.data) - GRAM_BYTES + 1 + k].astype(np.uint32) << np.uint32(8 * k)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)


def corpus_log_ratio(docs: DataFrame, trusted: DataFrame, trusted_rows: int = 5000) -> np.ndarray:
    """Log of trusted over corpus frequency for each bucket, from all texts of ``docs``.

    The trusted counts come from at most ``trusted_rows`` ids of ``trusted``, those with the
    smallest hash; the corpus counts from every row. Tasks count on their own, and the
    driver gets one sum per bucket.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows)
    marked = docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("trusted", F.lit(True))), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS))
        for batch in batches:
            for rows, texts in slices(batch):
                buckets = gram_buckets(texts)
                total[0] += np.bincount(buckets, minlength=BUCKETS)
                for i in np.flatnonzero(rows.column("trusted").is_valid().to_numpy(zero_copy_only=False)):
                    total[1] += np.bincount(buckets[texts.start[i] : max(texts.start[i], texts.end[i] - GRAM_BYTES + 1)], minlength=BUCKETS)
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0][seen]), pa.array(total[1][seen])], names=["bucket", "corpus", "trusted"])

    sums = (marked.select("text", "trusted").mapInArrow(count, "bucket long, corpus double, trusted double")
            .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas())
    counts = np.ones((2, BUCKETS))
    counts[:, sums["bucket"]] += sums[["corpus", "trusted"]].to_numpy().T
    if not sums["trusted"].sum():
        return np.zeros(BUCKETS)
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, least_ratio: float = -0.25) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id``, ``text``), from whole texts.

    ``base_failed`` marks texts under 50 words or with over half their words in repeated runs
    of three. ``log_ratio`` is the mean over a text's n-grams (0 without any), and ``kept``
    asks for at least ``least_ratio`` of a text that passes the fixed rules. A null text
    counts as empty and fails. Without trusted rows every ratio is 0. Repeated rows get equal
    results, and other columns are ignored.
    """
    ratio = corpus_log_ratio(docs, trusted)

    def describe(texts: Texts) -> list[np.ndarray]:
        sums = np.concatenate([[0], np.cumsum(ratio[gram_buckets(texts)])])
        last = np.maximum(texts.start, texts.end - GRAM_BYTES + 1)
        return [*rule_counts(texts), (sums[last] - sums[texts.start]) / np.maximum(last - texts.start, 1)]

    found = describe_texts(docs.select("doc_id", "text"), describe,
                           "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least_ratio))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the rules to every document; labelled good, harmless ones are the trusted side."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
    return apply_quality_rules(read_table(spark, tables_dir, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio")
