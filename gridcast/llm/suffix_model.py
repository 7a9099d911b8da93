"""How probable texts are to a language model: a probabilistic suffix tree over words.

A state of the tree is a run of words; the longest one that ends where a word begins decides
how probable that word is. A run becomes a state if it is followed by some word more than once
and what follows it differs enough from what follows its shorter suffix. Each state's
distribution is smoothed with that of its suffix, down to the smoothed frequencies of single words.

The tree is a distributed table: each run has the log probability that it adds to a text at
every place where it stands, so a text is scored by a join with its runs. Only frequent runs
go to every task, which keeps them out of the join. They are a bounded table, since no more
than 1 / s runs of a length can each make up a share s of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridcast.llm.stored import Steps
from gridcast.llm.words import FOLDED, Texts, mix, slices
from gridcast.sources.tables import read_table

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, as a word of its own
_SALT = np.uint64(0x9E3779B97F4A7C15)
DISCOUNT = 0.5  # taken from each count of a state, for its suffix
MAP_BITS = 27  # of a key, by which most keys that a table lacks are told
TURN = 7  # bits by which the key of a run turns when a word is added
SHARES = 3  # of the texts, scored one after the other so that their words don't fill the disk at once


def words_and_ends(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, A to Z in lower case, with an ``END`` after each text, and where texts start."""
    words = texts.words(codes=FOLDED)
    return np.insert(words.hash, words.first[1:], END), words.first[:-1] + np.arange(len(words.first) - 1)


def run_keys(hashes: np.ndarray, starts: np.ndarray, longest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the runs of 1 to ``longest`` words that end at each word, and each word's place in its text."""
    keys = [hashes]
    for _ in range(longest - 1):
        before = np.append(np.uint64(0), keys[-1][:-1])
        keys.append((before << np.uint64(TURN) | before >> np.uint64(64 - TURN)) ^ hashes)
    size = np.diff(starts, append=len(hashes))
    return keys, np.arange(len(hashes)) - np.repeat(starts, size)


def _longer(run: str, word: str) -> Column:
    """Key of a run with one more word, as in ``run_keys``."""
    return F.shiftleft(run, TURN).bitwiseOR(F.shiftrightunsigned(run, 64 - TURN)).bitwiseXOR(F.col(word))


def _base(seen: str) -> Column:
    """What a word seen that often adds to a text by its frequency alone; nothing if it wasn't."""
    return F.log10((F.col(seen) + 0.5) / 0.5)


class Finder:
    """Places of 64-bit hashes in a sorted array of them."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = max(1, int(len(hashes)).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(hashes >> self.shift, np.arange(1 << bits, dtype=np.uint64))
        self.longest = int(np.diff(self.first, append=len(hashes)).max(initial=0))
        self.hashes = np.append(hashes, np.uint64(0xFFFFFFFFFFFFFFFF))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash, -1 if it isn't there."""
        at = self.first[hashes >> self.shift]
        for _ in range(self.longest):
            at = at + (self.hashes[at] < hashes)
        return np.where((self.hashes[at] == hashes) & (at < len(self.hashes) - 1), at, -1)


class KeyMap:
    """Tells most keys that a table doesn't have, in bounded memory; never one that it has."""

    def __init__(self, keys: DataFrame) -> None:
        slot = F.shiftrightunsigned("key", 64 - MAP_BITS)
        bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - MAP_BITS}) & 63 as int))")
        rows = keys.groupBy(F.shiftright(slot, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.bits = np.zeros(1 << (MAP_BITS - 6), np.uint64)
        self.bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)

    def maybe(self, keys: np.ndarray) -> np.ndarray:
        slots = keys >> np.uint64(64 - MAP_BITS)
        return (self.bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


@dataclass
class SuffixModel:
    """Totals of the training words, and what each word and run adds to a text.

    ``table`` has a row for each ``key``: ``seen`` (a word's count, 0 for longer runs), ``adds``
    (log10) and ``n``, how often the run occurs.
    """

    tokens: int
    distinct: int
    longest: int
    least: int  # occurrences that make a run frequent
    table: DataFrame

    @property
    def unseen(self) -> float:
        """Log10 probability of a word that wasn't seen."""
        return float(np.log10(0.5 / (self.tokens + 0.5 * (self.distinct + 1))))


def _total(rows: DataFrame, schema: str, count) -> DataFrame:
    """Sums of what ``count`` makes of each run of texts: its arrays are keys and, last, numbers to add up."""
    *keys, n = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch):
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in count(texts)], names=[*keys, n])

    return rows.select("text").mapInArrow(run, schema).groupBy(*keys).agg(F.sum(n).alias(n))


def _continuations(docs: DataFrame, length: int, known: KeyMap) -> DataFrame:
    """Contexts of ``length`` words and the words that follow them twice or more: ``context``, ``word``, ``n``.

    ``known`` has the runs of ``length`` words that occur twice; no others can be part of one that does.
    """
    def pairs(texts: Texts) -> tuple[np.ndarray, ...]:
        hashes, starts = words_and_ends(texts)
        keys, place = run_keys(hashes, starts, length + 1)
        maybe = known.maybe(keys[-2])
        at = np.flatnonzero(place >= length)
        at = at[maybe[at] & maybe[at - 1]]
        _, first, n = np.unique(keys[-1][at], return_index=True, return_counts=True)
        return keys[-2][at[first] - 1], hashes[at[first]], n

    return _total(docs, "context long, word long, n long", pairs).where("n > 1")


def learn_suffix_model(docs: DataFrame, steps: Steps, longest: int = 3, least_share: float = 2 ** -18, least_gain: float = 5.0) -> SuffixModel:
    """A model of the texts of ``docs``.

    Every word of every text counts, and so does every run that occurs twice. Contexts have up
    to ``longest`` words. ``least_gain`` is what a context must gain to become a state: how much
    more probable (as a natural logarithm) the training words after it are by its own
    distribution than by its suffix's. Words and runs that make up ``least_share`` of all words
    go to every task when texts are scored; the scores don't depend on it. Of what ``steps``
    stores here, only the model's table, ``suffix-tree``, stays.
    """
    def single(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(words_and_ends(texts)[0], return_counts=True)

    counts = steps.store(_total(docs, "key long, n long", single), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shorter = counts.where("n > 1").select("key", "n", ((F.col("n") + 0.5) / (tokens + 0.5 * (distinct + 1))).alias("p"), F.lit(0).cast("long").alias("suffix"))
    levels = []
    for length in range(1, longest + 1):
        known = KeyMap(shorter)
        if not known.bits.any():
            break
        found = steps.store(_continuations(docs, length, known), "continuations")
        sizes = shorter.select(F.col("key").alias("context"), F.col("n").alias("size"), F.col("suffix").alias("context_suffix"))
        contexts = steps.store(found.groupBy("context").agg(F.sum("n").alias("known"), F.count("*").alias("words")).join(sizes, "context").select(
            "context", "context_suffix", "size", "known", (1 - (F.col("known") - DISCOUNT * F.col("words")) / F.col("size")).alias("rest")), f"contexts-{length}")
        suffix = _longer("context_suffix", "word") if length > 1 else F.col("word")
        runs = found.join(contexts, "context").select("context", "n", "size", "rest", _longer("context", "word").alias("key"), suffix.alias("suffix"))
        p = (F.col("n") - DISCOUNT) / F.col("size") + F.col("rest") * F.col("before")
        kept = ["key", "context", "n", F.log10(p / F.col("before")).alias("more"), *(["suffix", p.alias("p")] if length < longest else [])]
        shorter = steps.store(runs.join(shorter.select(F.col("key").alias("suffix"), F.col("p").alias("before")), "suffix").select(*kept), f"runs-{length}")
        steps.drop("continuations")
        levels.append((contexts, shorter))
    rows, needed = [counts.select("key", F.col("n").alias("seen"), _base("n").alias("adds"), "n")], None
    for length, (contexts, runs) in reversed(list(enumerate(levels, 1))):
        gain = F.col("more") * float(np.log(10)) + (F.col("size") - F.col("known")) * F.log("rest")
        states = runs.groupBy("context").agg(F.sum(F.col("n") * F.col("more")).alias("more")).join(contexts, "context").where(gain >= least_gain).select("context")
        if needed is not None:  # a state's suffix is a state too
            states = states.union(needed).distinct()
        states = steps.store(contexts.join(states, "context").select("context", "context_suffix", "size", F.log10("rest").alias("rest")), f"states-{length}")
        needed = states.select(F.col("context_suffix").alias("context"))
        # Where a state stands, its suffix gets what is left; where a known word follows, that word's probability counts instead.
        known = runs.join(states.select("context", "rest"), "context").select("key", (F.col("more") - F.col("rest")).alias("adds"), "n")
        added = steps.store(known.union(states.select("context", "rest", "size")), f"added-{length}")
        rows.append(added.select("key", F.lit(0).cast("long"), "adds", "n"))
        steps.drop(f"contexts-{length}", f"runs-{length}")
    table = reduce(DataFrame.union, rows).groupBy("key").agg(F.max("seen").alias("seen"), F.sum("adds").alias("adds"), F.max("n").alias("n"))
    table = steps.store(table, "suffix-tree")
    steps.drop(*steps.paths.keys() - {"suffix-tree"})
    return SuffixModel(tokens, distinct, longest, max(2, int(np.ceil(tokens * least_share))), table)


def score_texts(docs: DataFrame, learn_from=None, **settings) -> DataFrame:
    """Log10 probability of each whole text of ``docs`` (``doc_id``, ``text``), its end included.

    The model learns from the rows that the condition ``learn_from`` selects, or from all. Per
    row: ``doc_id``, ``n_tokens``, ``n_known`` (those seen in learning), ``train_tokens``,
    ``base_score`` (by the smoothed frequencies of single words alone) and ``score``. Words are
    runs without ASCII white space, A to Z in lower case. A null text counts as empty and has
    its end only. Repeated rows are scored alike. With nothing to learn from, every word has
    probability 1. Other columns are ignored. ``settings`` go to ``learn_suffix_model``.
    """
    with Steps(docs.sparkSession) as steps:
        model = learn_suffix_model(docs if learn_from is None else docs.where(learn_from), steps, **settings)
        return _scores(docs, model, steps)


def _scores(docs: DataFrame, model: SuffixModel, steps: Steps) -> DataFrame:
    """What ``score_texts`` returns, by a learned model, whose table is dropped afterwards."""
    unseen, longest, tokens = model.unseen, model.longest, model.tokens
    often = model.table.where(F.col("n") >= model.least).select("key", "seen", _base("seen").alias("base"), "adds").toArrow()
    hashes = often.column("key").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    frequent = Finder(hashes[order])
    # The last value is for all keys that aren't frequent.
    seen, base, adds = (np.append(often.column(c).to_numpy()[order], 0) for c in ("seen", "base", "adds"))
    others = model.table.where(F.col("n") < model.least)
    known = KeyMap(others)
    identity = [StructField("place", LongType()), docs.schema["doc_id"]]
    schema = StructType(identity + StructType.fromDDL("key long, times long, n_tokens long, n_known long, base double, score double").fields)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums for each text, and a row for each of its other words and runs, whose worth is still to be joined."""
        for batch in batches:
            for rows, texts in slices(batch):
                rows, (hashes, starts) = rows.select(["place", "doc_id"]), words_and_ends(texts)
                keys, place = run_keys(hashes, starts, longest + 1)
                size = np.diff(starts, append=len(hashes))
                text = np.repeat(np.arange(len(size)), size)
                n_known, sums, asked = np.zeros(len(size)), np.outer([1, 1], size * unseen), []
                for length, key in enumerate(keys):
                    at = np.flatnonzero(place >= length)
                    found = frequent.find(key[at])
                    for total, values in ((n_known, seen > 0), (sums[0], base), (sums[1], adds)):
                        if length == 0 or values is adds:
                            total += np.bincount(text[at], values[found], len(size))
                    at = at[found < 0]
                    asked.append((text[at], key[at]))
                # Rows of sums get a key each, so that none gathers many of them.
                key = mix(rows.column("place").to_numpy().astype(np.uint64))
                yield _batch(rows, key, np.zeros(len(size), np.int64), [size, n_known.astype(np.int64), *sums])
                of, key = (np.concatenate(x) for x in zip(*asked))
                some = np.flatnonzero(known.maybe(key))
                of, key = of[some], key[some]
                _, at, n = np.unique(key + of.astype(np.uint64) * _SALT, return_index=True, return_counts=True)
                nothing = np.zeros(len(n), np.int64)
                yield _batch(rows.take(pa.array(of[at])), key[at], n, [nothing, nothing, nothing.astype(float), nothing.astype(float)])

    def _batch(rows: pa.RecordBatch, key: np.ndarray, n: np.ndarray, sums: list[np.ndarray]) -> pa.RecordBatch:
        columns = [rows.column("place"), rows.column("doc_id"), *map(pa.array, (key.view(np.int64), n, *sums))]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    times = F.col("times")
    scores = []
    for share in range(SHARES):
        some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)) == share)
        asked = some.select(F.monotonically_increasing_id().alias("place"), "doc_id", "text").mapInArrow(ask, schema)
        sums = asked.join(others.select("key", "seen", "adds"), "key", "left").groupBy("place", "doc_id").agg(
            F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.when(F.col("seen") > 0, times).otherwise(0)).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"), F.sum(F.col("base") + F.coalesce(times * _base("seen"), F.lit(0.0))).alias("base_score"),
            F.sum(F.col("score") + F.coalesce(times * F.col("adds"), F.lit(0.0))).alias("score"))
        scores.append(steps.store(sums.drop("place"), f"scores-{share}"))
    steps.drop("suffix-tree")
    return reduce(DataFrame.union, scores)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model of four fifths of them.

    A document is held out from learning if the CRC-32 of its id as text leaves 1 when divided by 5.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
