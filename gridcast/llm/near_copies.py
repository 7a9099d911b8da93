"""Near copies of documents, found by SimHash fingerprints that differ in few bits.

A text's fingerprint takes the majority of each bit over the hashes of its word shingles.
Fingerprints form a binary trie; joining the trie with itself walks pairs of nodes down
together, adds up the bits in which they differ, and drops a pair once they are too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.stored import stored
from gridcast.llm.words import Texts, describe_texts
from gridcast.sources.tables import read_table

BITS = 64
HASH_SEED = 42


def fingerprints(texts: Texts, shingle: int) -> np.ndarray:
    """SimHash of each text over its shingles of lower-case words, repeats included.

    A text with fewer words is one shingle, and one without words gets 0.
    """
    out = np.zeros(len(texts.start), np.uint64)
    raw = texts.data.tobytes()
    for i, (s, e) in enumerate(zip(texts.start.tolist(), texts.end.tolist(), strict=True)):
        words = raw[s:e].lower().split()
        if not words:
            continue
        plain = b" ".join(words)
        end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        n = max(1, len(words) - shingle + 1)
        begin = np.concatenate([[0], end[: n - 1] + 1]).tolist()
        hashes = np.fromiter((xxhash.xxh64_intdigest(plain[a:b], HASH_SEED) for a, b in zip(begin, end[-n:].tolist(), strict=True)), np.uint64, n)
        ones = np.zeros(BITS, np.int64)
        for k in range(0, n, 8192):
            ones += np.unpackbits(hashes[k : k + 8192].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > n).view(">u8")[0]
    return out


def _forest(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; ``root`` keeps the smallest member of each set."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def trie_links(prints: np.ndarray, group: np.ndarray, left: np.ndarray, max_bits: int, most_pairs: int = 1 << 20) -> np.ndarray:
    """Root of every fingerprint's set after linking all pairs of a group within ``max_bits``.

    Rows are sorted by group, then fingerprint, so a trie node is a range of rows. Only pairs
    with a member marked ``left`` are asked for. Node pairs are taken depth first, at most
    about ``most_pairs`` at once, so memory stays bounded however many pairs there are.
    """
    root = np.arange(len(prints))
    lefts = np.concatenate([[0], np.cumsum(left)])
    at = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
    end = np.append(at[1:], len(group))
    some = end - at > 1
    zero = np.zeros(int(some.sum()), np.int64)
    todo = [(at[some], end[some], at[some], end[some], zero, zero)]  # both nodes' ranges, depth, differing bits
    while todo:
        a0, a1, b0, b1, depth, bits = todo.pop()
        if len(a0) > most_pairs:
            half = len(a0) // 2
            todo += [tuple(x[:half] for x in (a0, a1, b0, b1, depth, bits)), tuple(x[half:] for x in (a0, a1, b0, b1, depth, bits))]
            continue
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaf.any():
            x, y = a0[leaf], b0[leaf]
            near = np.bitwise_count(prints[x] ^ prints[y]) <= max_bits
            _forest(len(root), x[near], y[near], root)
        a0, a1, b0, b1, depth, bits = (x[~leaf] for x in (a0, a1, b0, b1, depth, bits))
        if not len(a0):
            continue
        # The first row of each node whose next bit is 1; rows of a node are sorted.
        shift = (BITS - 1 - depth).astype(np.uint64)
        cut_a, cut_b = (_first_one(prints, lo, hi, shift) for lo, hi in ((a0, a1), (b0, b1)))
        same = a0 == b0
        parts = [(a0, cut_a, b0, cut_b, 0, None), (cut_a, a1, cut_b, b1, 0, None), (a0, cut_a, cut_b, b1, 1, None), (cut_a, a1, b0, cut_b, 1, ~same)]
        grown = []
        for p0, p1, q0, q1, more, ask in parts:
            keep = (p1 > p0) & (q1 > q0) & (bits + more <= max_bits) & ((lefts[p1] > lefts[p0]) | (lefts[q1] > lefts[q0]))
            keep &= ~((p0 == q0) & (p1 - p0 == 1))
            if ask is not None:
                keep &= ask
            grown.append((p0[keep], p1[keep], q0[keep], q1[keep], depth[keep] + 1, bits[keep] + more))
        todo.append(tuple(np.concatenate(x) for x in zip(*grown, strict=True)))
    return root


def _first_one(prints: np.ndarray, lo: np.ndarray, hi: np.ndarray, shift: np.ndarray) -> np.ndarray:
    lo, hi = lo.copy(), hi.copy()
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        one = ((prints[np.minimum(mid, len(prints) - 1)] >> shift) & np.uint64(1)).astype(bool)
        hi = np.where(open_ & one, mid, hi)
        lo = np.where(open_ & ~one, mid + 1, lo)
    return lo


def fingerprint_links(prints: DataFrame, max_bits: int = 3, group_rows: int = 50_000) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints of ``prints`` (``fp`` long) within ``max_bits``.

    The bits are cut into ``max_bits + 1`` blocks. Two fingerprints that differ in at most
    ``max_bits`` bits agree in a block, so each trie is split at the values of one block and
    every part is joined on its own. A part with more than ``group_rows`` members is dealt to
    several tasks, each of which joins a share of the members with all of them. Tasks return
    links enough to connect what they found, not every pair.
    """
    blocks = max_bits + 1
    width = -(-BITS // blocks)
    mask = (1 << width) - 1
    cut = F.explode(F.array(*[F.struct(F.lit(b).alias("block"), F.shiftrightunsigned("fp", b * width).bitwiseAND(F.lit(mask)).alias("value"))
                              for b in range(blocks)]))
    keyed = prints.select("fp").distinct().select("fp", cut.alias("k")).select("fp", "k.*")
    large = keyed.groupBy("block", "value").count().where(F.col("count") > group_rows)
    share = F.ceil(F.coalesce("count", F.lit(1)) / group_rows).cast("int")
    dealt = (keyed.join(large, ["block", "value"], "left").withColumn("shares", share)
             .withColumn("own", F.pmod(F.xxhash64("fp"), "shares")).withColumn("share", F.explode(F.expr("sequence(0, shares - 1)")))
             .select("fp", F.xxhash64("block", "value", "share").alias("part"), (F.col("own") == F.col("share")).alias("mine")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if rows is None:
            return
        part, fp = (rows.column(c).to_numpy() for c in ("part", "fp"))
        fp = fp.view(np.uint64)
        order = np.lexsort((fp, part))
        part, fp, mine = part[order], fp[order], rows.column("mine").to_numpy()[order].astype(np.int64)
        root = trie_links(fp, part, mine, max_bits)
        moved = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(fp[moved].view(np.int64)), pa.array(fp[root[moved]].view(np.int64))], names=["a", "b"])

    return dealt.repartition("part").mapInArrow(join, "a long, b long")


def near_copy_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` (the fingerprint as a long) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that chains of links reach, the row's own
    included; it is null only where no row of a group has an id. Texts that are null or
    without words share fingerprint 0 and link like any others.
    """
    prints = stored(describe_texts(docs.select("doc_id", "text"), lambda t: [fingerprints(t, shingle).view(np.int64)], "fp long"), "fingerprints")
    parts = connected_components(fingerprint_links(prints, max_bits)).select(F.col("node").alias("fp"), "component")
    own = prints.groupBy("fp").agg(F.min("doc_id").alias("least")).join(parts, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    # Stored, these sums leave the joins free to split a large group over tasks.
    first = stored(own.groupBy("component").agg(F.min("least").alias("component_id")), "first-copies")
    groups = stored(own.join(first, "component").select("fp", "component_id"), "copy-groups")
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near copies, with its columns as they are.

    The row with the smallest ``doc_id`` stays, one with an id before one without. Equal rows
    count as copies too, and so do all texts without words. Rows of the same fingerprint are
    reduced first, before the shuffle and after it, so that a large group costs no more than
    one row for each task.
    """
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    marked = describe_texts(packed, lambda t: [fingerprints(t, shingle).view(np.int64), (t.end - t.start).astype(np.int64)], "fp long, size long")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "size")
    rows = stored(marked.groupBy("fp").agg(F.min(rank).alias("rank"), F.min_by("row", rank).alias("row")), "distinct-fingerprints")
    parts = connected_components(fingerprint_links(rows, max_bits)).select(F.col("node").alias("fp"), "component")
    linked = rows.select("fp", "rank").join(parts, "fp")
    best = linked.groupBy("component").agg(F.min(F.struct("rank", "fp")).alias("best")).select("component", "best.fp")
    copies = linked.select("fp").join(best.select("fp"), "fp", "left_anti")
    return rows.join(copies, "fp", "left_anti").select("row.*")


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = near_copy_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
