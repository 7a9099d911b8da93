"""Quality scores for documents, learned from labelled ones.

Each text becomes a few statistics (word lengths, symbols, repetition, ...). Random
Fourier features of them approximate a Gaussian kernel; ridge regression on the features
needs only sums over the labelled rows, which tasks add up before anything is moved. An
isotonic fit turns its output into the chance that a document is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.stored import stored
from gridcast.llm.words import NOT_NEWLINE, Texts, describe_texts, lists, repeated
from gridcast.sources.tables import read_table

STATISTICS = (
    "log_words", "word_bytes", "upper", "digit", "symbol", "bang", "bar", "other_ascii", "non_ascii",
    "lines_per_word", "distinct_words", "repeated_words", "repeated_lines", "repeated_neighbour",
)
_UPPER, _DIGIT, _SYMBOL, _OTHER = (np.zeros(256, bool) for _ in range(4))
_UPPER[0x41:0x5B] = True
_DIGIT[0x30:0x3A] = True
_SYMBOL[list(b"#*$%&<>@^~=+_\\/{}[]")] = True
_OTHER[list(b".,;:?'\"()-")] = True


def text_statistics(texts: Texts) -> np.ndarray:
    """STATISTICS of each text as a matrix; all zero for a text without words."""
    words, lines = texts.words(), texts.words(NOT_NEWLINE)
    n = words.counts.astype(float)
    size = np.maximum(texts.end - texts.start, 1)
    share = lambda table: texts.count(table[texts.data]) / size
    of_text = lambda at, mask: np.bincount(at[mask], minlength=len(n))
    word_text, line_text = words.text, lines.text
    salt = np.uint64(0x9E3779B97F4A7C15)
    grams, whole = words.grams(3)
    again = repeated(grams + word_text.astype(np.uint64) * salt) & whole
    order = np.lexsort((words.hash, word_text))
    new = np.ones(len(order), bool)
    new[1:] = (words.hash[order][1:] != words.hash[order][:-1]) | (word_text[order][1:] != word_text[order][:-1])
    twin = np.zeros(len(order), bool)
    twin[1:] = (words.hash[1:] == words.hash[:-1]) & (word_text[1:] == word_text[:-1])
    per_word = np.maximum(n, 1)
    out = np.column_stack([
        np.log1p(n), np.log1p(np.bincount(word_text, words.end - words.start, len(n)) / per_word),
        share(_UPPER), share(_DIGIT), share(_SYMBOL),
        texts.count(texts.data == 0x21) / size, texts.count(texts.data == 0x7C) / size,
        share(_OTHER), texts.count(texts.data >= 0x80) / size,
        lines.counts / per_word, of_text(word_text[order], new) / per_word, of_text(word_text, again) / per_word,
        of_text(line_text, repeated(lines.hash + line_text.astype(np.uint64) * salt)) / np.maximum(lines.counts, 1),
        of_text(word_text, twin) / per_word,
    ])
    out[n == 0] = 0
    return out


@dataclass
class QualityModel:
    """Scaling, random features, ridge weights and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    frequency: np.ndarray
    phase: np.ndarray
    weight: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.scale, -8, 8)
        waves = np.cos(z @ self.frequency + self.phase) * np.sqrt(2 / len(self.phase))
        return np.column_stack([np.ones(len(x)), waves])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weight

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), *self.curve)


def _rows_as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def isotonic(at: np.ndarray, total: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing means for points sorted by ``at``: merge neighbours that are out of order."""
    blocks: list[list[float]] = []
    for x, s, w in zip(at, total, weight, strict=True):
        blocks.append([s, w, x, x])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            s, w, _, last = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += w
            blocks[-1][3] = last
    x = np.array([v for b in blocks for v in (b[2], b[3])])
    return x, np.array([b[0] / b[1] for b in blocks for _ in range(2)])


def fit_quality_model(labelled: DataFrame, n_features: int = 160, width: float = 3.0, ridge: float = 1e-3,
                      seed: int = 7) -> QualityModel | None:
    """Fit on ``statistics`` and ``good`` (0 or 1) of every labelled row; None where there are none.

    Only sums come to the driver: one pair per statistic, one per cell of the feature
    matrix, and one per bin of the calibration curve (at most 2,001).
    """
    k = len(STATISTICS)
    first = labelled.agg(F.count(F.lit(1)).alias("n"), *[f(F.col("statistics")[i]).alias(f"{f.__name__}{i}")
                                                          for f in (F.avg, F.stddev_pop) for i in range(k)]).first()
    if not first["n"]:
        return None
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.array([first[f"avg{i}"] for i in range(k)]),
        np.array([first[f"stddev_pop{i}"] for i in range(k)]) + 1e-3,
        rng.normal(0, 1 / width, (k, n_features)), rng.uniform(0, 2 * np.pi, n_features))
    size = n_features + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for b in batches:
            if b.num_rows:
                f = model.features(_rows_as_matrix(b.column("statistics")))
                y = b.column("good").to_numpy(zero_copy_only=False)
                total += f.T @ np.column_stack([f, y])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "v"])

    cells = labelled.mapInArrow(sums, "cell long, v double").groupBy("cell").agg(F.sum("v").alias("v")).toPandas()
    total = np.zeros(size * (size + 1))
    total[cells["cell"]] = cells["v"]
    total = total.reshape(size, size + 1)
    model.weight = np.linalg.solve(total[:, :size] + ridge * first["n"] * np.eye(size) / n_features, total[:, size])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                bins = np.round(np.clip(model.raw(_rows_as_matrix(b.column("statistics"))), -0.5, 1.5) * 1000)
                yield pa.RecordBatch.from_arrays([pa.array(bins.astype(np.int64)), b.column("good")], names=["bin", "good"])

    bins = (labelled.mapInArrow(raw, "bin long, good double").groupBy("bin")
            .agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("n")).orderBy("bin").toPandas())
    model.curve = isotonic(bins["bin"].to_numpy() / 1000, bins["good"].to_numpy(), bins["n"].to_numpy())
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from=None, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with another value teach
    nothing. ``learn_from`` is a condition on ``doc_id`` that limits the rows to learn from.
    A null text counts as empty, and an empty one is scored like any other. Repeated rows
    are scored alike. Without labelled rows every score is 0.5. ``predicted`` is 1 from
    ``threshold`` on. Other columns of either table are ignored.
    """
    stats = stored(describe_texts(docs.select("doc_id", "text"), lambda t: [lists(text_statistics(t))],
                                  "statistics array<double>"), "text-statistics")
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("good"))
    if learn_from is not None:
        known = known.where(learn_from)
    model = fit_quality_model(stats.join(known, "doc_id").select("statistics", "good"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _rows_as_matrix(b.column("statistics")) if b.num_rows else np.zeros((0, len(STATISTICS)))
            s = model.score(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(s), pa.array((s >= threshold).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    return stats.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, predicted int")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of the labelled ones is held out from learning.

    A document is held out if the CRC-32 of its id as text is a multiple of 5.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
