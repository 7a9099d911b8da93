"""Merkle manifests against a plain recursive implementation."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from gridcast.llm import manifest
from gridcast.llm.manifest import build_manifest, fold, prove_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each node what stands left and right of it and of its ancestors."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            first = p - p % fanout
            steps[i].append(("".join(nodes[first:p]), "".join(nodes[p + 1 : first + fanout])))
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
        at = [p // fanout for p in at]
    return nodes[0], steps


def plain_manifest(rows: list[tuple], fanout: int) -> list[tuple]:
    """(tree, key, leaf, subroot, root, proof) for rows of (tree, key, leaf)."""
    first = lambda v: (v is not None, v if isinstance(v, int) else (v or "").encode())
    trees = sorted({r[0] for r in rows}, key=first)
    members = {t: sorted((r for r in rows if r[0] == t), key=lambda r: (first(r[1]), r[2])) for t in trees}
    sub = {t: plain_tree([r[2] for r in members[t]], fanout) for t in trees}
    root, above = plain_tree([sub[t][0] for t in trees], fanout)
    return [(*r, sub[t][0], root, sub[t][1][i] + above[k]) for k, t in enumerate(trees) for i, r in enumerate(members[t])]


@pytest.mark.parametrize("fanout,block", [(2, 4), (3, 9), (5, 1)])
def test_equals_plain_trees(make, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    sizes = {"en": 61, "fr": 17, None: 5, "é": 1, "de": 2, "": 3}
    rows = [(t, i if i % 9 else None, sha(f"{t}{i // 2}")) for t, n in sizes.items() for i in range(n)]
    rows += [rows[0], rows[7], rows[7]]
    found = build_manifest(make.table(rows, "tree string, root int, leaf string").repartition(5).withColumn("k", F.col("root")), "tree", ["k"], fanout)
    assert found.columns == ["tree", "leaf", "k", "subroot", "root", "proof"]
    got = [(r.tree, r.k, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(plain_manifest(rows, fanout), key=repr)
    assert found.where(fold(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()


def test_registered_job(make, tmp):
    rows = [(i, make.text(i % 30), make.random.choice(["en", "en", "fr", None]), "web", i) for i in range(150)]
    rows += [(200, None, None, None, None), (201, "", "fr", "", None), (202, "naïve " * 20000, "es", "web", 2**31 - 1)]
    make.table(rows, SCHEMA).write.parquet(f"{tmp}/documents.parquet")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, text, lang, source, n: sha("".join(map(field, (i, source, lang, n, text))))
    want = set()
    own = {r[0]: r for r in rows}
    for _, i, digest, subroot, root, proof in plain_manifest([(r[2], r[0], leaf(*r)) for r in rows], 2):
        *same, n = own[i]
        folded = leaf(*same, n if n is None or zlib.crc32(str(i).encode()) % 7 else n + 1)
        for left, right in proof:
            folded = sha(left + folded + right)
        want.add((i, digest, subroot, root, sha("".join(l + r for l, r in proof)), folded, folded == root))
    assert {tuple(r) for r in prove_documents(make.spark, tmp).collect()} == want
    assert {w[-1] for w in want} == {True, False}


@pytest.mark.parametrize("rows", [[], [(1, "only", "en", "web", 4)]])
def test_none_or_one_row(make, tmp, rows):
    make.table(rows, SCHEMA).write.parquet(f"{tmp}/documents.parquet")
    found = prove_documents(make.spark, tmp).collect()
    assert [(r.leaf, r.proof_sha256) for r in found] == [(r.root, sha("")) for r in found] and len(found) == len(rows)
