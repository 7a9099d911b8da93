"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A batch of texts is laid end to end with line feeds between, so a word is a pair of
byte positions and every per-word value is one array. Words are compared by a 64-bit
hash; two different words share one with a chance of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes that stand in words: everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that stand in words: ASCII digits and letters, and all of non-ASCII text.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Every byte but the line feed, so that "words" are non-empty lines.
NOT_NEWLINE = np.ones(256, bool)
NOT_NEWLINE[0x0A] = False

#: First two bytes of characters of scripts that put no spaces between words: Thai and Lao, Burmese, Khmer, kana, Chinese.
UNSPACED = np.zeros(1 << 16, bool)
for _low, _high in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE383), (0xE390, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0B3)):
    UNSPACED[_low : _high + 1] = True

#: Second bytes of no-break spaces, opening marks of Spanish, section and paragraph signs and angle quotes.
LATIN_MARK = np.zeros(256, bool)
LATIN_MARK[[0xA0, 0xA1, 0xA7, 0xAB, 0xB6, 0xBB, 0xBF]] = True

SLICE_BYTES = 1 << 21  # texts handled at once; keeps working arrays near the CPU caches
HASH_BYTES = 1 << 19

_rng = np.random.default_rng(20240229)
EXACT = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[0x41:0x5B] = EXACT[0x61:0x7B]
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Texts:
    """Texts laid end to end; text i is ``data[start[i]:end[i]]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes | None]) -> Texts:
        parts = [t or b"" for t in texts]
        size = np.fromiter(map(len, parts), np.int64, len(parts))
        start = np.cumsum(size + 1) - size
        return cls(np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8), start, start + size)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Marked bytes of each text."""
        at = np.flatnonzero(mask)
        return np.searchsorted(at, self.end) - np.searchsorted(at, self.start)

    def words(self, in_word: np.ndarray = NOT_SPACE, codes: np.ndarray = EXACT, split: bool = False) -> Words:
        """Runs of bytes that ``in_word`` marks.

        With ``split``, punctuation beyond ASCII ends a word too, and each character of an
        unspaced script is one.
        """
        inside = in_word[self.data].view(np.int8)
        cuts = np.zeros(0, np.int64)
        if split:
            latin = np.flatnonzero(self.data == 0xC2)
            latin = latin[LATIN_MARK[self.data[latin + 1]]]
            inside[latin] = inside[latin + 1] = 0
        if split and len(high := np.flatnonzero(self.data >= 0xE0)):
            two = self.data[high].astype(np.int64) << 8 | self.data[high + 1]
            third = self.data[np.minimum(high + 2, len(self.data) - 1)]
            # Curly quotes, dashes and wide spaces, but not the marks that join letters.
            general = high[((two == 0xE280) & (third != 0x8C) & (third != 0x8D)) | ((two == 0xE281) & (third < 0xB0))]
            inside[(general[:, None] + np.arange(3)).ravel()] = 0
            # Ideographic and full-width punctuation stands between words.
            marks = high[((two == 0xE380) & ((third < 0x85) | (third > 0x87))) | ((two == 0xEFBC) & ((third < 0x90) | ((third > 0x99) & (third < 0xA1)) | (third > 0xBA)))
                         | ((two == 0xEFBD) & ((third == 0x80) | ((third > 0x9A) & (third < 0xA6))))]
            inside[(marks[:, None] + np.arange(3)).ravel()] = 0
            at = high[UNSPACED[two] | ((two == 0xE380) & (third >= 0x85) & (third <= 0x87))]
            cuts = np.unique(np.concatenate([at, at + np.where(self.data[at] >= 0xF0, 4, 3)]))
            cuts = cuts[(inside[cuts] == 1) & (inside[cuts - 1] == 1)]
        edges = np.flatnonzero(np.diff(inside))
        start, end = edges[::2] + 1, edges[1::2] + 1
        if len(cuts):
            start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
        return Words(start, end, self._hashes(start, end, codes), np.searchsorted(start, np.append(self.start, len(self.data))))

    def _hashes(self, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
        out = np.empty(len(start), np.uint64)
        i = 0
        up = back = np.ones(1, np.uint64)
        while i < len(start):
            lo = start[i]
            j = max(i + 1, int(np.searchsorted(end, lo + HASH_BYTES, "right")))
            n = end[j - 1] - lo
            if n >= len(up):
                up, back = _powers(_BASE, max(n, HASH_BYTES) + 1), _powers(_BACK, max(n, HASH_BYTES) + 1)
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(codes[self.data[lo : lo + n]] * up[:n], out=sums[1:])
            out[i:j] = (sums[end[i:j] - lo] - sums[start[i:j] - lo]) * back[start[i:j] - lo]
            i = j
        return mix(out)


@dataclass
class Words:
    """Byte range and hash of each word; those of text i are ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the n words from each word on, and whether they all stand in its text."""
        size = len(self.hash)
        out = np.zeros(size, np.uint64)
        whole = np.zeros(size, bool)
        if size >= n:
            # Runs of twice the length come from two that follow each other.
            h, part, done, length = None, self.hash, 0, 1
            while True:
                if n & length:
                    h = part if h is None else h[: size - done - length + 1] * np.uint64(pow(_BASE, length, 1 << 64)) + part[done : size - length + 1]
                    done += length
                if done == n:
                    break
                part = part[: size - 2 * length + 1] * np.uint64(pow(_BASE, length, 1 << 64)) + part[length:]
                length *= 2
            out[: size - n + 1] = mix(h)
            text = self.text
            whole[: size - n + 1] = text[: size - n + 1] == text[n - 1 :]
        return out, whole


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def slices(batch: pa.RecordBatch, lower: bool = False) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Runs of a batch's rows with their texts, or those in lower case, each about SLICE_BYTES long."""
    text = batch.column("text")
    raw = (pc.utf8_lower(text) if lower else text).cast(pa.large_binary())
    total = np.cumsum(pc.fill_null(pc.binary_length(raw), 0).to_numpy(zero_copy_only=False))
    i = 0
    while i < len(raw):
        before = total[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
        yield batch.slice(i, j - i), Texts.of(raw.slice(i, j - i).to_pylist())
        i = j


def describe_texts(docs: DataFrame, compute: Callable[[Texts], list], added: str, lower: bool = False) -> DataFrame:
    """``docs`` with its ``text`` replaced by what ``compute`` makes of the texts.

    ``compute`` gets runs of whole texts and returns one array per column of
    ``added`` (a schema string), in row order; columns of ``docs`` with such a name are
    replaced. A null text reads as empty. With ``lower`` it sees the texts in lower case.
    """
    new = StructType.fromDDL(added).fields
    replaced = {"text", *(f.name for f in new)}
    kept = [f for f in docs.schema.fields if f.name not in replaced]
    schema = StructType(kept + new)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, lower):
                columns = [rows.column(c) for c in names] + [pa.array(x) for x in compute(texts)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def lists(values: np.ndarray) -> pa.Array:
    """A list column from the rows of a matrix."""
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, values.ravel())
