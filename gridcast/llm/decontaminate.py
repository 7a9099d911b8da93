"""Documents that contain test items of a benchmark, word for word or slightly changed.

Every window of a text that is as long as an item is a candidate. The CGK walk reads a
window's words in order and repeats some of them as random bits say; the same bits for
every window turn a small edit distance into a small Hamming distance. Keys made of a few
sampled steps therefore often agree for a changed copy, and several walks find nearly all.
Windows that hold too few of the items' pairs of neighbouring words are left out first.
An exact edit distance then decides. Items of a few words count only where they stand unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.words import ALPHANUMERIC, Texts, Words, describe_texts, mix
from gridcast.sources.tables import read_table

MOST_EDITED = 0.2  # of an item's words
LEAST_WORDS = 8  # in an item that may be changed; shorter ones must stand word for word
SAMPLED = 2
WALKS = 16
EARLY_WORDS = 50  # steps are sampled within so many, as the walks of long changed copies drift apart
BLOCK_BYTES = 8 << 20  # item text that one pass over the documents looks for
_FILTER_BITS = 22


def _limit(n: np.ndarray | int) -> np.ndarray | int:
    return (n * 20) // 100


@dataclass
class _LengthClass:
    """Items of about one length, with the keys of their first ``window`` words for each walk."""

    items: np.ndarray
    window: int
    least_pairs: int  # telling pairs of neighbouring words that a copy's window has
    steps: np.ndarray
    keys: list[tuple[np.ndarray, np.ndarray]]


class ItemIndex:
    """Finds items in texts. Built once from a block of items and sent to every task."""

    def __init__(self, items: list[str | None], seed: int = 11) -> None:
        words = Texts.of([(t or "").lower().encode() for t in items]).words(ALPHANUMERIC, split=True)
        self.hash, self.first, self.size = words.hash, words.first[:-1], words.counts
        # Pairs of neighbouring words that few items have tell more than common ones.
        pairs, whole = words.grams(2)
        names, number = np.unique(pairs, return_inverse=True)
        in_items = np.unique(np.column_stack([words.text, number])[whole], axis=0)[:, 1]
        telling = whole & (np.bincount(in_items, minlength=len(names))[number] <= 2)
        self.vocabulary = np.unique(pairs[telling])
        upto = np.concatenate([[0], np.cumsum(telling)])
        self.least_pairs = upto[self.first + self.size] - upto[self.first] - 2 * _limit(self.size)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.vocabulary >> np.uint64(64 - _FILTER_BITS)] = True
        rng = np.random.default_rng(seed)
        self.coins = rng.integers(1, 1 << 63, (WALKS, 2 * max(self.size, default=1) + 2), dtype=np.uint64) | np.uint64(1)
        self.short = {}  # by words: hashes of short items, and which they are
        for n in np.unique(self.size[(self.size > 0) & (self.size < LEAST_WORDS)]).tolist():
            at = np.flatnonzero(self.size == n)
            keys = words.grams(n)[0][self.first[at]]
            order = np.argsort(keys, kind="stable")
            self.short[n] = keys[order], at[order]
        self.classes = []
        low = LEAST_WORDS
        while len(self.size) and low <= self.size.max():
            high = max(low + 1, low * 5 // 4)
            at = np.flatnonzero((self.size >= low) & (self.size < high))
            if len(at):
                steps = np.sort(np.argsort(rng.random((WALKS, 2 * min(low, EARLY_WORDS))), axis=1)[:, :SAMPLED], axis=1)
                # An edit breaks two pairs at most, so a window with fewer than this can't match.
                least = upto[self.first[at] + low - 1] - upto[self.first[at]] - 2 * _limit(self.size[at])
                one = _LengthClass(at, low, int(least.min()), steps, [])
                for w in range(WALKS):
                    keys = self._walk(self.hash, self.first[at], one, w)
                    order = np.argsort(keys, kind="stable")
                    one.keys.append((keys[order], at[order]))
                self.classes.append(one)
            low = high

    def _walk(self, hashes: np.ndarray, start: np.ndarray, c: _LengthClass, walk: int) -> np.ndarray:
        at, key = start.copy(), np.zeros(len(start), np.uint64)
        end = start + c.window
        sampled = set(c.steps[walk].tolist())
        for step in range(int(c.steps[walk][-1]) + 1):
            word = np.where(at < end, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))
            if step in sampled:
                key = mix(key * np.uint64(31) + word)
            at += ((word * self.coins[walk, step]) >> np.uint64(63)).astype(np.int64)
        return key

    def _find_short(self, words: Words) -> np.ndarray:
        """Text, item and first place of each short item in each text."""
        found = [np.zeros((0, 3), np.int64)]
        for n, (keys, items) in self.short.items():
            grams, whole = words.grams(n)
            lo = np.searchsorted(keys, grams)
            at = np.flatnonzero(whole & (keys[np.minimum(lo, len(keys) - 1)] == grams))
            # One place of each run in each text is enough, and equal items are next to each other.
            _, one = np.unique(np.column_stack([words.text[at], lo[at]]), axis=0, return_index=True)
            at = at[one]
            count = np.searchsorted(keys, grams[at], "right") - lo[at]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = np.repeat(at, count)
            found.append(np.column_stack([words.text[at], items[lo[at] + nth], at]))
        return np.concatenate(found)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, item, first word in the text and edits of the best place of each item in each text."""
        grams, whole = words.grams(2)
        known = self.maybe[grams >> np.uint64(64 - _FILTER_BITS)] & whole
        some = np.flatnonzero(known)
        known[some] = np.isin(grams[some], self.vocabulary)
        shared = np.concatenate([[0], np.cumsum(known, dtype=np.int32)])
        last = words.first[1:][words.text]  # end of the text that a word stands in
        pairs = []
        for c in self.classes:
            stop = np.minimum(np.arange(c.window - 1, len(last) + c.window - 1), last)
            start = np.flatnonzero(shared[stop] - shared[:-1] >= c.least_pairs)
            for w in range(WALKS if len(start) else 0):
                keys, items = c.keys[w]
                found = self._walk(words.hash, start, c, w)
                lo, hi = np.searchsorted(keys, found), np.searchsorted(keys, found, "right")
                hit = np.repeat(np.arange(len(start)), hi - lo)
                nth = np.arange(len(hit)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo)
                at, item = start[hit], items[lo[hit] + nth]
                full = shared[np.minimum(at + self.size[item] + _limit(self.size[item]), last[at])] - shared[at] >= self.least_pairs[item]
                pairs.append(np.column_stack([at[full], item[full]]))
        pairs = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)
        edits = np.concatenate([self._edits(words.hash, last, *pairs[k : k + 1024].T) for k in range(0, len(pairs), 1024)] or [np.zeros(0, np.int64)])
        near = edits <= _limit(self.size[pairs[:, 1]])
        pairs, edits = pairs[near], edits[near]
        text = np.searchsorted(words.first, pairs[:, 0], "right") - 1
        order = np.lexsort((pairs[:, 0], edits, pairs[:, 1], text))
        text, item, start, edits = text[order], pairs[order, 1], pairs[order, 0] - words.first[text[order]], edits[order]
        best = np.ones(len(text), bool)
        best[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
        short = self._find_short(words)
        text, item = np.concatenate([text[best], short[:, 0]]), np.concatenate([item[best], short[:, 1]])
        start = np.concatenate([start[best], short[:, 2] - words.first[short[:, 0]]])
        edits = np.concatenate([edits[best], np.zeros(len(short), np.int64)])
        order = np.lexsort((item, text))
        return text[order], item[order], start[order], edits[order]

    def _edits(self, hashes: np.ndarray, last: np.ndarray, start: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Edit distance in words between an item and the text from ``start`` on, to the best end."""
        n = self.size[item]
        width = int((n + _limit(n)).max())
        at = start[:, None] + np.arange(width)
        text = np.where(at < last[start][:, None], hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))
        across = np.arange(width + 1, dtype=np.int16 if width < 30_000 else np.int64)
        row = np.broadcast_to(across, (len(start), width + 1)).copy()
        out = np.zeros(len(start), np.int64)
        for i in range(int(n.max())):
            word = self.hash[np.minimum(self.first[item] + i, len(self.hash) - 1)]
            new = row + across.dtype.type(1)
            new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (text != word[:, None]))
            row = np.minimum.accumulate(new - across, axis=1) + across
            done = n == i + 1
            out[done] = row[done].min(axis=1)
        return out


def _item_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """The items in blocks of bounded size, each small enough for every task to hold."""
    rows = benchmark.select("item_id", "text").where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + total // BLOCK_BYTES
    for block in range(n):
        yield rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).toArrow()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: the items that each text contains.

    Each leak has the ``item_id``, the ``start`` in words, the item's ``n_words`` and the word
    ``edits`` between the two, at most a fifth of the item's words. Case and punctuation don't
    count. Items under LEAST_WORDS words must stand unchanged, wherever that is; equal items are
    all reported. Each character of a script without spaces between words counts as a word. Null and empty texts have no leaks, and without items no text has any. All
    texts are searched whole. A large benchmark is looked for in blocks, one pass for each.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    leak = f"array<struct<item_id: {kind}, start: int, n_words: int, edits: int>>"
    found = docs
    parts = []
    for i, block in enumerate(_item_blocks(benchmark)):
        index, ids = ItemIndex(block.column("text").to_pylist()), block.column("item_id").combine_chunks()

        def search(texts: Texts, index: ItemIndex = index, ids: pa.Array = ids) -> list[pa.Array]:
            text, item, start, edits = index.find(texts.words(ALPHANUMERIC, split=True))
            rows = pa.StructArray.from_arrays(
                [ids.take(pa.array(item)), *(pa.array(x.astype(np.int32)) for x in (start, index.size[item], edits))],
                names=["item_id", "start", "n_words", "edits"])
            return [pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(texts.start) + 1)).astype(np.int32), rows)]

        parts.append(f"_leaks{i}")
        found = describe_texts(found.withColumn("_text", F.col("text")), search, f"_leaks{i} {leak}", lower=True).withColumnRenamed("_text", "text")
    return found.withColumn("leaks", F.concat(*parts) if len(parts) > 1 else F.col(parts[0])).drop(*parts)


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and benchmark item in it; other documents have none."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
