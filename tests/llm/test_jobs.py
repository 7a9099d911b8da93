"""The jobs over stored tables against plain Python, on tables with nulls, repeated rows and odd texts."""

import re
import zlib
from collections import Counter, defaultdict

import pytest

from gridcast.llm import language, licenses, near_copies, quality_model, quality_rules, shards
from gridcast.sources.tables import read_table
from tests.conftest import tables

ODD = tables("odd")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PHRASES = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}


@pytest.fixture(scope="module")
def texts(spark):
    """(doc_id, text) of every stored document, the text empty where it is null."""
    return [(r.doc_id, r.text or "") for r in read_table(spark, ODD, "documents").select("doc_id", "text").collect()]


def crc(doc_id) -> int:
    return zlib.crc32(str(doc_id).encode())


def counted(rows) -> Counter:
    return Counter(map(tuple, rows))


def test_quality_scores(spark, texts):
    rows = quality_model.score_documents(spark, ODD).collect()
    assert counted((r.doc_id, r.held_out) for r in rows) == counted((i, crc(i) % 5 == 0) for i, _ in texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    quality = {r.doc_id: r.quality for r in read_table(spark, ODD, "labels").collect()}
    held = [r for r in rows if r.held_out and quality.get(r.doc_id) in (0, 1)]
    assert sum(r.predicted == quality[r.doc_id] for r in held) >= 0.9 * len(held) > 0


def test_shards(spark, texts):
    rows = shards.shard_documents(spark, ODD).collect()
    assert counted((r.doc_id, r["size"], r.text_crc32) for r in rows) == counted((i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert (r.law, r.grown_shard) == ("rows", None)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_licence_report(spark, texts):
    def plain(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        found = [(i, label) for label, p in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in found]
        return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))

    rows = licenses.licence_report(spark, ODD).collect()
    assert counted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows) == counted((i, *plain(t)) for i, t in texts)
    assert all(set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} and 0 <= r.score <= 1 for r in rows)


def test_quality_rules(spark, texts):
    def plain(text):
        words, lines = WORD.findall(text), text.split("\n")
        seen, again = set(), 0
        for line in filter(WORD.search, lines):
            again += line in seen
            seen.add(line)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered), failed

    rows = quality_rules.judge_documents(spark, ODD).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert counted((r.doc_id, *(r[n] for n in names)) for r in rows) == counted((i, *plain(t)) for i, t in texts)
    assert not any(r.kept and r.base_failed for r in rows) and any(r.kept for r in rows)


def test_languages(spark, texts):
    lang = {r.doc_id: r.lang for r in read_table(spark, ODD, "documents").collect()}
    rows = language.predict_languages(spark, ODD).collect()
    assert counted((r.doc_id, r.held_out) for r in rows) == counted((i, crc(i) % 3 == 1) for i, _ in texts)
    letters = {i for i, t in texts if any(c.isalpha() for c in t)}
    assert all((r.lang_pred == "und") == (r.doc_id not in letters) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and lang[r.doc_id] and r.doc_id in letters]
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) >= 0.95 * len(held) > 0


def test_near_copy_components(spark, texts):
    rows = near_copies.near_copy_components(spark, ODD).collect()
    assert counted((r.doc_id,) for r in rows) == counted((i,) for i, _ in texts)
    bits = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in rows) and all(bits[i] == 0 for i, t in texts if not WORD.search(t))
    root = {i: i for i in bits}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(bits)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if (bits[i] ^ bits[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    assert {r.doc_id: r.component_id for r in rows} == {i: find(i) for i in ids}
