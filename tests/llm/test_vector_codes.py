"""Vector codes against a plain implementation that compares every part with every entry."""

import hashlib
import math

from gridcast.llm.vector_codes import codebook_digest, compress_embeddings, encode_vectors, fit_codebooks

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts, entries, rounds):
    """Codebooks and {vec_id: (code, error)} by nested loops over Python integers."""
    ints = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(ints.values()))) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(ints[i], p) for i in sorted(ints)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest(v, p):
        return min((distance(cut(v, p), e), j) for j, e in enumerate(books[p]))

    for _ in range(rounds):
        near = {i: [nearest(v, p)[1] for p in range(parts)] for i, v in ints.items()}
        for p in range(parts):
            members = {}
            for i, v in ints.items():
                members.setdefault(near[i][p], []).append(cut(v, p))
            for j, m in members.items():
                books[p][j] = [sum(c) // len(m) for c in zip(*m)]
    best = {i: [nearest(v, p) for p in range(parts)] for i, v in ints.items()}
    return books, {i: (bytes(j for _, j in b), sum(d for d, _ in b)) for i, b in best.items()}


def odd_rows(make, n=400):
    """Made-up vectors around a few centres, with repeats, gaps and values that aren't numbers."""
    r = make.random
    centres = [[r.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i * 3, [round(c + r.gauss(0, 0.1), 2) for c in r.choice(centres)], r.choice([1, 1, 1, 2, None])) for i in range(n)]
    rows += [(9001 + i, rows[5][1], 1) for i in range(50)]
    return rows + [(1, None, 1), (2, [None] * 8, 1), (4, [float("nan")] + [0.0] * 7, 2), (5, [float("-inf")] + [0.0] * 7, None)]


def as_stored(make, rows):
    """The rows as single-precision numbers, the way a table keeps them."""
    table = make.table(rows, SCHEMA)
    return table, [tuple(r) for r in table.collect()]


def test_equals_plain_codes(make):
    table, rows = as_stored(make, odd_rows(make))
    want_books, want = plain_codes(rows, parts=4, entries=16, rounds=4)
    books = fit_codebooks(table.repartition(3), entries=16)
    assert books.tolist() == want_books
    assert {r.vec_id: (bytes(r.code), r.error) for r in encode_vectors(table, books).collect()} == want


def test_registered_job(make, tmp):
    table, rows = as_stored(make, odd_rows(make, 330))
    table.write.parquet(f"{tmp}/embeddings.parquet")
    books, want = plain_codes(rows, parts=4, entries=256, rounds=4)
    label = {i: l for i, _, l in rows}
    lost = {}
    for i, (_, e) in want.items():
        lost[label[i]] = lost.get(label[i], 0) + e
    digest = hashlib.sha256(",".join(str(x) for p in books for e in p for x in e).encode()).hexdigest()
    found = compress_embeddings(make.spark, tmp)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {tuple(r) for r in found.collect()} == {(i, c.hex(), e, lost[label[i]], digest) for i, (c, e) in want.items()}


def test_odd_tables(make, tmp):
    # No vectors at all.
    make.table([(1, None, 1)], SCHEMA).write.parquet(f"{tmp}/embeddings.parquet")
    assert compress_embeddings(make.spark, tmp).count() == 0
    # Equal ids and vectors, another length, a null id, and columns with the result's names.
    rows = [(1, [0.5] * 4, "a", 7), (1, [0.5] * 4, "a", 7), (2, [1.0] * 8, "b", 8), (None, [-0.5] * 4, "c", 9)]
    table = make.table(rows, "vec_id long, embedding array<double>, code string, other int")
    books = fit_codebooks(table)
    assert books[0].tolist() == [[512], [512], [-512]] and len(codebook_digest(books)) == 64
    found = encode_vectors(table, books)
    assert found.columns == ["vec_id", "other", "code", "error"]
    assert sorted((r.other, r.code and bytes(r.code), r.error) for r in found.collect()) == [
        (7, bytes(4), 0), (7, bytes(4), 0), (8, None, None), (9, bytes([2] * 4), 0)]
