"""Quality scores and quality rules."""

import re

import numpy as np
from pyspark.sql import functions as F

from gridcast.llm.quality_model import isotonic, quality_scores
from gridcast.llm.quality_rules import apply_quality_rules


def test_isotonic_fit_is_the_best_monotone_one():
    rng = np.random.default_rng(0)
    y, w = rng.random(30), rng.integers(1, 5, 30)
    x, fitted = isotonic(np.arange(30), y * w, w)
    # The min-max formula gives the same fit.
    mean = lambda a, b: (y * w)[a:b].sum() / w[a:b].sum()
    want = [max(min(mean(a, b) for b in range(i + 1, 31)) for a in range(i + 1)) for i in range(30)]
    assert np.allclose(np.interp(np.arange(30), x, fitted), want)


def test_scores_tell_held_out_rows_apart(make):
    good = [make.text(80).capitalize() + "." for _ in range(150)]
    bad = [" ".join(["$$$ BUY!! ###"] * make.random.randint(5, 30)) for _ in range(150)]
    docs = make.docs(good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 150).cast("int").alias("quality"))
    rows = quality_scores(docs, labels, F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == 300 and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id % 3 == 0]
    assert sum(r.predicted == (r.doc_id < 150) for r in held_out) >= 0.95 * len(held_out)


def test_scores_of_odd_rows(make):
    docs = make.table([(1, None), (1, None), (2, ""), (None, "x"), (3, "long " * 100_000)])
    assert [r.score for r in quality_scores(docs, make.table([], "doc_id long, quality int")).collect()] == [0.5] * 5
    labels = make.table([(1, 0), (3, 1), (2, None), (None, 1)], "doc_id long, quality int")
    rows = quality_scores(docs, labels).collect()
    assert len(rows) == 5 and len({r.score for r in rows if r.doc_id in (1, 2)}) == 1
    assert quality_scores(docs.limit(0), labels).count() == 0


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, seen, twice = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            twice += line in seen
            seen.add(line)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), twice, len(repeated)


def test_rule_counts_equal_a_plain_count(make):
    few = ["ä", "b", "c#", "日本", "e f"]
    texts = ["".join(make.random.choice(few) + make.random.choice(" \n\t") for _ in range(make.random.randint(0, 60))) for _ in range(60)]
    texts += [None, "", "\n\n", "a\na\n a\na", "x " * 5000]
    rows = apply_quality_rules(make.docs(texts), make.table([(0,)], "doc_id long")).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert {i: plain_counts(t) for i, t in enumerate(texts) if i != len(texts) - 1} == {i: g for i, g in got.items() if i != len(texts) - 1}
    assert got[len(texts) - 1] == (5000, 5000, 0, 0, 5000)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in rows)


def test_rules_prefer_what_trusted_texts_look_like(make):
    other = ["".join(make.random.choices("uvwxyz ", k=600)) for _ in range(40)]
    docs = make.docs([make.text(100) for _ in range(40)] + other)
    rows = apply_quality_rules(docs, make.table([(i,) for i in range(20)], "doc_id long")).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(40))
    assert apply_quality_rules(docs.limit(0), make.table([], "doc_id long")).count() == 0
