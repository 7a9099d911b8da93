"""A manifest that proves each row of a dataset: Merkle trees with a proof for every leaf.

Rows are grouped into trees, and the trees' roots into one more tree. Runs of ``fanout``
digests become their parent until one remains. The leaves of a tree are cut into aligned
blocks, each hashed on its own. The blocks then swap digests in a butterfly: in every round,
``fanout`` blocks whose subtrees stand side by side see each other's root and each hashes the
common parent for itself. After the last round every block knows the siblings above it, so
no pass back down the tree is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators.common import with_global_position
from gridcast.sources.tables import read_table, stored

BLOCK_LEAVES = 1024
_STEP = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def _joined(nodes: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(nodes, (start + 1).cast("int"), size.cast("int")), "")


def _steps(levels: Column, height: Column, nth: Column, fanout: int) -> Column:
    """What stands beside the ``nth`` leaf and each of its ancestors in a block's levels."""
    def step(nodes: Column, level: Column) -> Column:
        own = F.floor(nth / F.pow(F.lit(float(fanout)), level))
        first = own - own % fanout
        return F.struct(_joined(nodes, first, own - first).alias("left"), _joined(nodes, own + 1, first + fanout - own - 1).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), height), step)


def _levels(leaves: Column, height: Column, fanout: int) -> Column:
    """All levels of a block's tree, leaves first."""
    def parents(nodes: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fanout).cast("int"))
        return F.transform(runs, lambda run: F.sha2(_joined(nodes, run * fanout, F.lit(fanout)), 256))

    return F.aggregate(F.array_repeat(F.lit(0), height), F.array(leaves), lambda levels, _: F.array_append(levels, parents(F.element_at(levels, -1))))


def _height(n: Column, fanout: int) -> Column:
    """Levels above ``n`` nodes until one remains."""
    powers = [fanout ** k for k in range(63) if fanout ** k < 1 << 62]
    return F.size(F.filter(F.array(*[F.lit(p).cast("long") for p in powers]), lambda p: p < n))


def butterfly(nodes: DataFrame, fanout: int) -> DataFrame:
    """``root`` and ``steps`` up to it for every node: columns ``tree``, ``at`` (from 0), ``n``, ``digest``.

    A tree's ``n`` nodes are filled up with empty ones to a power of ``fanout``, so that in
    every round each node has its partners, one in each subtree beside its own. Groups never
    hold more than ``fanout`` rows, and the plan grows by one exchange a round.
    """
    rounds = nodes.agg(F.max(_height(F.col("n"), fanout))).first()[0] or 0
    full = F.pow(F.lit(float(fanout)), _height(F.col("n"), fanout)).cast("long")
    empty = nodes.where((F.col("at") == 0) & (F.col("n") < full)).select(
        "tree", F.explode(F.sequence(F.col("n"), full - 1)).alias("at"), "n", F.lit(None).cast("string").alias("digest"))
    swapped = nodes.select("tree", "at", "n", "digest").unionByName(empty).withColumn("steps", F.array().cast(_STEP))
    for r in range(rounds):
        size = fanout ** r
        group = Window.partitionBy("tree", F.floor(F.col("at") / (size * fanout)), F.col("at") % size)
        swapped = swapped.withColumn("group", F.array_sort(F.collect_list(F.struct("at", "digest")).over(group)))
        own = F.col("at")
        beside = lambda side: F.array_join(F.transform(F.filter("group", side), lambda m: m["digest"]), "")
        swapped = swapped.select("tree", "at", "n", "digest", "steps", beside(lambda m: m["at"] < own).alias("left"), beside(lambda m: m["at"] > own).alias("right"))
        parent = F.concat("left", F.coalesce("digest", F.lit("")), "right")
        unfinished = F.col("n") > size
        swapped = swapped.select(
            "tree", "at", "n", F.when(unfinished & (parent != ""), F.sha2(parent, 256)).otherwise(F.col("digest")).alias("digest"),
            F.when(unfinished, F.array_append("steps", F.struct("left", "right"))).otherwise(F.col("steps")).alias("steps"))
    return swapped.where("at < n").select("tree", "at", F.col("digest").alias("root"), "steps")


def build_manifest(leaves: DataFrame, tree: str, order: list[str], fanout: int = 2) -> DataFrame:
    """Every row of ``leaves`` with its tree's ``subroot``, the ``root`` of all and its ``proof``.

    ``leaves`` has a digest in ``leaf``. Rows with an equal ``tree`` value (nulls together)
    form a tree, in ascending order of ``order``, then of ``leaf``; trees are ordered by that
    value, nulls first. ``proof`` lists, from the leaf up, the digests ``left`` and ``right`` of
    each ancestor in its run, so ``fold(leaf, proof)`` is the root of an unchanged row. Repeated
    rows are leaves of their own. Other columns pass through, but those named ``subroot``,
    ``root`` or ``proof`` are replaced. No rows give an empty manifest.
    """
    if fanout < 2:
        raise ValueError("a parent needs at least two children")
    block_height = max(h for h in range(1, 11) if fanout ** h <= max(fanout, BLOCK_LEAVES))
    block = fanout ** block_height

    row = F.struct(*[c for c in leaves.columns if c not in ("subroot", "root", "proof")]).alias("row")
    keys = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    placed = with_global_position(leaves.select(F.col(tree).alias("value"), *keys, "leaf", row),
                                  ["value", *[f"o{i}" for i in range(len(order))], "leaf"], "place")
    found = placed.groupBy("value").agg(F.min("place").alias("begin"), F.count(F.lit(1)).alias("leaves"))
    trees = stored(with_global_position(found, ["value"], "tree"), "manifest-trees")
    n_trees = trees.count()

    nth = F.col("place") - F.col("begin")
    dealt = placed.join(trees.withColumnRenamed("value", "known"), F.col("value").eqNullSafe(F.col("known"))).select(
        "tree", "leaves", F.floor(nth / block).alias("at"), F.struct((nth % block).alias("nth"), "leaf", "row").alias("member"))
    members = dealt.groupBy("tree", "at").agg(
        F.array_sort(F.collect_list("member"), lambda a, b: (a["nth"] - b["nth"]).cast("int")).alias("members"), F.first("leaves").alias("leaves"))
    height = F.least(F.lit(block_height), _height(F.col("leaves"), fanout))
    blocks = stored(members.select("tree", "at", "leaves", "members", height.alias("height")), "manifest-blocks")

    levelled = blocks.withColumn("levels", _levels(F.transform("members", lambda m: m["leaf"]), F.col("height"), fanout))
    n_blocks = F.ceil(F.col("leaves") / block).alias("n")
    tops = stored(levelled.select("tree", "at", n_blocks, F.element_at("levels", -1)[0].alias("digest")), "manifest-tops")
    upper = stored(butterfly(tops, fanout), "manifest-upper")
    subroots = upper.where("at = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("at"), F.lit(n_trees).cast("long").alias("n"), F.col("root").alias("digest"))
    last = butterfly(subroots, fanout).select(F.col("at").alias("tree"), F.col("root").alias("top"), F.col("steps").alias("last"))
    above = stored(upper.join(last, "tree").select("tree", "at", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("steps", "last").alias("above")), "manifest-proofs")

    inside = F.transform("members", lambda m: F.struct(m["row"].alias("row"), _steps(F.col("levels"), F.col("height"), m["nth"], fanout).alias("steps")))
    proven = levelled.join(above, ["tree", "at"]).select("subroot", "root", "above", F.inline(inside))
    return proven.select("row.*", "subroot", "root", F.concat("steps", "above").alias("proof"))


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every stored document against a manifest by language, some after a change.

    Where 7 divides the CRC-32 of a document's id as text, one character more is claimed than
    the manifest knows, so its proof must fail unless the number is null.
    """
    docs = read_table(spark, tables_dir, "documents")
    leaf = lambda n_chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                         F.when(changed, leaf(F.col("n_chars").cast("long") + 1)).alias("changed_leaf"))
    proven = build_manifest(leaves, "lang", ["doc_id"])
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    checked = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                            fold(F.coalesce("changed_leaf", "leaf"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
