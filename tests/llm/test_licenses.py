"""Licence names and notices in documents."""

import re

from gridcast.llm.licenses import NOTICES, PHRASES, scan_licences


def plain_places(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for name, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
    return len(words), sorted(places)


def test_names_equal_a_plain_search(make):
    few = ["GNU", "general", "public", "License", "apache", "cc", "BY", "mit", "é", "x"]
    texts = [make.random.choice([" ", "-", "\n"]).join(make.random.choices(few, k=make.random.randint(0, 80))) for _ in range(200)]
    texts += [None, "", "cc by cc by", "mit license " * 20_000]
    rows = {r.doc_id: (r.n_words, sorted((p.start, p.label) for p in r.phrases)) for r in scan_licences(make.docs(texts)).collect()}
    assert all(rows[i] == plain_places(t) for i, t in enumerate(texts[:-1]))
    assert rows[len(texts) - 1][0] == 40_000 and len(rows[len(texts) - 1][1]) == 20_000


def test_notices_are_found_whole_and_changed(make):
    words = NOTICES["bsd"].split()
    changed = " ".join(w if i % 11 else "something" for i, w in enumerate(words))
    texts = [make.text(20) + " " + NOTICES["isc"] + " " + make.text(9), changed, " ".join(words[:12]), make.text(100)]
    found = [[n.label for n in r.notices] for r in scan_licences(make.docs(texts)).orderBy("doc_id").collect()]
    assert found == [["isc"], ["bsd"], [], []]
    assert scan_licences(make.docs(texts).limit(0)).count() == 0


def test_fragments_after_a_notice_do_not_hide_it(make):
    whole = NOTICES["mit"]
    part = " ".join(whole.split()[:8])
    n = len(re.findall(r"\w+", whole))
    texts = [" ".join([whole, *(make.text(8) + " " + part for _ in range(4))]), whole + " " + make.text(3) + " " + whole]
    found = [[(x.label, x.start, x.end, x.covered) for x in r.notices] for r in scan_licences(make.docs(texts)).orderBy("doc_id").collect()]
    assert found == [[("mit", 0, n - 1, 1.0)], [("mit", 0, n - 1, 1.0), ("mit", n + 3, 2 * n + 2, 1.0)]]
