"""Near copies, shared passages and benchmark items in documents."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.decontaminate import find_leaks
from gridcast.llm.near_copies import drop_near_copies, fingerprint_links, near_copy_groups


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes: set[int], near) -> dict[int, int]:
    """Smallest reachable node of each, by brute force."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if found[a] < found[b] and near(a, b):
                    found[b], changed = found[a], True
    return found


def test_groups_of_near_copies_equal_brute_force(make):
    texts = [None, "", " ", "One", "ÉCOLE école", "one"]
    for _ in range(30):
        words = make.words(make.random.randint(3, 150))
        texts += [" ".join(words), " ".join(words[:-1] + ["end"]), " ".join(words).upper()]
    rows = near_copy_groups(make.docs(texts)).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fp % (1 << 64) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == groups(set(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)


def test_links_of_dense_fingerprints(make):
    """Many values of few bits, in one block and over the size at which a part is dealt out."""
    values = {sum(1 << b for b in make.random.sample(range(64), make.random.randint(0, 6))) for _ in range(300)}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame = make.table([(signed(v),) for v in values], "fp long")
    links = fingerprint_links(frame, 3, group_rows=20)
    found = {r.node % (1 << 64): r.component for r in connected_components(links).collect()}
    want = groups(values, lambda a, b: (a ^ b).bit_count() <= 3)
    parts = lambda of: {frozenset(v for v in values if of(v) == c) for c in map(of, values)}
    assert parts(lambda v: found.get(v, signed(v))) == parts(want.get)


def test_one_row_of_each_group_stays(make):
    a, b = make.text(100), make.text(100)
    rows = [(5, a, 1), (3, a.upper(), 2), (3, a.upper(), 2), (None, a, 3), (None, b, 4), (7, None, 5), (6, "", 6), (None, None, 7)]
    docs = make.table(rows, "doc_id long, text string, fp int")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[2]) == [(3, a.upper(), 2), (None, b, 4), (6, "", 6)]
    assert drop_near_copies(docs.limit(0)).count() == 0


def edits(a: list[str], b: list[str]) -> int:
    """Least word edits between a and any part of b that starts at its beginning."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def test_leaks_of_changed_items(make):
    items = [make.words(make.random.randint(10, 60)) for _ in range(40)]
    benchmark = make.table([(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, ""), (92, "too short")], "item_id long, text string")
    texts, want = [], {}
    for i, item in enumerate(items):
        copy = list(item)
        for at in make.random.sample(range(len(copy)), len(copy) // 10):
            copy[at] = "changed"
        before = make.words(make.random.randint(0, 50))
        texts.append(" ".join(before + copy + make.words(20)).upper().replace(" ", ", ", 3))
        want[i] = edits(item, copy)
    clean = [make.text(300) for _ in range(40)] + [None, "", "too short"]
    rows = {r.doc_id: r.leaks for r in find_leaks(make.docs(texts + clean), benchmark).collect()}
    assert len(rows) == len(texts) + len(clean)
    assert [(i, leak.item_id, leak.edits) for i in range(len(texts), len(rows)) for leak in rows[i] or []] == [(len(rows) - 1, 92, 0)]
    found = {i: rows[i][0] for i in want if rows[i]}
    assert len(found) >= 0.95 * len(want)
    assert all(leak.item_id == i and leak.edits <= want[i] for i, leak in found.items())


def test_leaks_of_short_and_unspaced_items(make):
    # Made-up questions; the Chinese one has one changed character in the text.
    items = ["Who wrote Faust?", "who wrote faust", "Paris", "水在标准大气压下的沸点是多少摄氏度？请选择正确答案。", "น้ำเดือดที่อุณหภูมิเท่าไร"]
    benchmark = make.table(list(enumerate(items)), "item_id long, text string")
    texts = ["Tell me: who wrote Faust? Who wrote Faust!", "who wrote the Faust", "in paris, paris", "问题：水在标准大气压下的沸点为多少摄氏度，请选择正确答案", "ถามว่าน้ำเดือดที่อุณหภูมิเท่าไรครับ", "水是生命之源", None]
    rows = {r.doc_id: [(x.item_id, x.start, x.edits) for x in r.leaks] for r in find_leaks(make.docs(texts), benchmark).collect()}
    assert rows == {0: [(0, 2, 0), (1, 2, 0)], 1: [], 2: [(2, 1, 0)], 3: [(3, 2, 1)], 4: [(4, 6, 0)], 5: [], 6: []}


def test_leaks_of_odd_tables(make):
    docs = make.table([(1, make.text(50), "x"), (1, None, None)], "doc_id long, text string, leaks string")
    none = make.table([], "item_id long, text string")
    assert [r.leaks for r in find_leaks(docs, none).collect()] == [[], []]
    item = docs.where("text is not null").select(F.lit(1).cast("long").alias("item_id"), "text")
    assert sorted(len(r.leaks) for r in find_leaks(docs, item.union(item)).collect()) == [0, 2]
    assert find_leaks(docs.limit(0), item).count() == 0


def test_punctuation_beyond_ascii_ends_words(make):
    items = make.table([(1, "Paris"), (2, "naïve café owner"), (3, "co\u200cop")], "item_id int, text string")
    docs = make.docs(["they love \u201cParis\u201d now", "a «naïve\u2014café\u00a0owner»…", "¿paris?", "parisian naïvecafé owner", "co\u200cop", "co op"])
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in find_leaks(docs, items).collect()} == {0: [1], 1: [2], 2: [1], 3: [], 4: [3], 5: []}


@pytest.mark.parametrize("n", [20, 60, 100, 200])
def test_recall_of_items_with_a_fifth_of_their_words_edited(make, n):
    items = [make.words(n) for _ in range(150)]

    def edited(words):
        words = list(words)
        for i in sorted(make.random.sample(range(n), n // 5), reverse=True):
            words[i : i + 1] = make.random.choice([[make.text(1)], [], [words[i], make.text(1)]])
        return words

    docs = make.docs([" ".join(make.words(80) + edited(w) + make.words(80)) for w in items])
    found = find_leaks(docs, make.table([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    assert sum(any(x.item_id == r.doc_id for x in r.leaks) for r in found.collect()) >= 0.9 * len(items)
