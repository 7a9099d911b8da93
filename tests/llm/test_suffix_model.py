"""The suffix model against a plain one over Python dictionaries, and on texts it hasn't seen."""

import math
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest

from gridcast.llm.stored import FREE_SHUFFLES
from gridcast.llm.suffix_model import DISCOUNT, score_documents, score_texts
from gridcast.sources.tables import shared_dir

END = None


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [END]


def plain_scores(texts, learned, longest, least_gain, least=2):
    """{text: (tokens, known, base, score)} by a tree of runs counted twice or more."""
    runs = [Counter() for _ in range(longest + 2)]
    for t in learned:
        w = plain_words(t)
        for n in range(1, longest + 2):
            runs[n].update(tuple(w[i : i + n]) for i in range(len(w) - n + 1))
    total, distinct = sum(runs[1].values()), len(runs[1])
    single = lambda w: (runs[1][(w,)] + 0.5) / (total + 0.5 * (distinct + 1))
    after = {}
    for n in range(2, longest + 2):
        for run, c in runs[n].items():
            # Only frequent words make longer runs, as a run is no more frequent than its words.
            if c >= least:
                after.setdefault(run[:-1], {})[run[-1]] = c

    def p(context, w):
        if not context:
            return single(w)
        counts, size = after.get(context, {}), runs[len(context)][context]
        rest = 1 - sum(c - DISCOUNT for c in counts.values()) / size
        return (counts[w] - DISCOUNT if w in counts else 0) / size + rest * p(context[1:], w)

    states = set()
    for context, counts in after.items():
        size = runs[len(context)][context]
        rest = 1 - sum(c - DISCOUNT for c in counts.values()) / size
        gain = sum(c * math.log(p(context, w) / p(context[1:], w)) for w, c in counts.items()) + (size - sum(counts.values())) * math.log(rest)
        if gain >= least_gain:
            states |= {context[i:] for i in range(len(context))}

    def score(t):
        w = plain_words(t)
        longest_state = lambda i: next((tuple(w[j:i]) for j in range(max(0, i - longest), i) if tuple(w[j:i]) in states), ())
        return (len(w), sum((x,) in runs[1] for x in w), sum(math.log10(single(x)) for x in w), sum(math.log10(p(longest_state(i), x)) for i, x in enumerate(w)))

    return {t: score(t) for t in texts}, total, states


def phrases(make, n):
    """Made-up texts in which some runs of words come back, among words that are rare."""
    few = make.words(6)
    known = [" ".join(make.random.choices(few, k=k)) for k in (4, 5, 6, 8, 9)]
    return [" ".join(make.random.choice([make.random.choice(known), make.random.choice(few), make.text(1)]) for _ in range(make.random.randint(0, 30))) for _ in range(n)]


@pytest.mark.parametrize("longest,least_gain", [(3, 5.0), (2, 0.5), (1, 3.0)])
def test_equals_plain_tree(make, longest, least_gain):
    texts = phrases(make, 120) + [None, "", " \n", "Été ÉTÉ THE the", "new " * 3000]
    want, total, states = plain_scores(texts, texts[20:], longest, least_gain)
    assert {len(s) for s in states} == set(range(1, longest + 1))
    found = score_texts(make.docs(texts).repartition(3), "doc_id >= 20", longest=longest, least_gain=least_gain).collect()
    assert len(found) == len(texts)
    for r in found:
        tokens, known, base, score = want[texts[r.doc_id]]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (tokens, known, total)
        assert (r.base_score, r.score) == pytest.approx((base, score), rel=1e-9)


def test_runs_of_any_share_become_states(make):
    """Words and runs that make up less than a tenth of the text count as much as frequent ones."""
    texts = phrases(make, 80)
    want, _, states = plain_scores(texts, texts, 3, 5.0)
    assert {len(s) for s in states} == {1, 2, 3}
    for r in score_texts(make.docs(texts), least_share=0.1).collect():
        assert (r.base_score, r.score) == pytest.approx(want[texts[r.doc_id]][2:], rel=1e-9)


def test_held_out_texts_are_more_probable_than_by_words_alone(make, tmp):
    make.docs(phrases(make, 400)).write.parquet(f"{tmp}/documents.parquet")
    found = score_documents(make.spark, tmp).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1) for r in found)
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held) and held


def test_odd_rows(make):
    # Equal rows, null ids, and columns with the result's names.
    table = make.table([(1, "a b", 5, 6), (1, "a b", 5, 6), (None, "a b", 5, 6), (None, None, None, None)], "doc_id int, text string, place int, score int")
    found = score_texts(table)
    assert found.columns == ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in found.collect()) == [(0, 1, 1, 10), (0, 3, 3, 10), (1, 3, 3, 10), (1, 3, 3, 10)]
    assert score_texts(table.where("false")).count() == 0
    assert {(r.n_known, r.score) for r in score_texts(table, "false").collect()} == {(0, 0.0)}  # nothing learned


def test_only_scores_stay_on_disk(make):
    """The model is many times larger than the scores, so its tables and shuffles go with it."""
    rows_in = lambda folder: make.spark.read.parquet(str(folder)).count()
    folders = lambda: set(Path(shared_dir(make.spark).removeprefix("file:"), "gridcast").glob("*"))
    before, setting = folders(), make.spark.conf.get(FREE_SHUFFLES)
    found = score_texts(make.docs(phrases(make, 200)))
    left = {f.name.rsplit("-", 1)[0]: rows_in(f) for f in folders() - before}
    assert sum(left.values()) == found.count() == 200
    assert {name for name, rows in left.items() if rows} <= {name for name in left if name.startswith("scores")}
    assert make.spark.conf.get(FREE_SHUFFLES) == setting
