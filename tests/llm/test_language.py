"""Languages of words and documents."""

import numpy as np

from gridcast.llm.language import UNKNOWN, chain, identify_languages, learn_languages

SOUNDS = {"aa": "kat", "bb": "sol", "cc": "num"}


def speak(make, lang: str, n: int) -> str:
    """Made-up words that are typical of one invented language."""
    return " ".join(SOUNDS[lang] + "".join(make.random.choices("aeiou", k=3)) for _ in range(n))


def test_messages_equal_sums_over_all_paths():
    rng = np.random.default_rng(0)
    evidence, step = rng.random((5, 2)) + 0.1, rng.random((2, 2)) + 0.1
    forward, backward = chain(evidence, np.array([0, 5]), step)
    got = forward * backward
    want = np.zeros((5, 2))
    for path in np.ndindex(*[2] * 5):
        weight = step[:, path[0]].sum() * evidence[0, path[0]]
        for i in range(1, 5):
            weight *= step[path[i - 1], path[i]] * evidence[i, path[i]]
        for i, s in enumerate(path):
            want[i, s] += weight
    assert np.allclose(got / got.sum(axis=1, keepdims=True), want / want.sum(axis=1, keepdims=True))


def test_unseen_and_mixed_texts(make):
    rows = [(i, speak(make, lang, 60), lang) for i, lang in enumerate(list(SOUNDS) * 40)]
    model = learn_languages(make.table(rows, "doc_id long, text string, lang string"))
    langs = list(SOUNDS) * 20
    found = identify_languages(make.docs([speak(make, x, 30) for x in langs]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == langs
    mixed = identify_languages(make.docs([speak(make, "aa", 30) + " " + speak(make, "bb", 50)]), model).first()
    assert mixed.lang_pred == "bb" and [r.lang for r in mixed.runs] == ["aa", "bb"] and abs(mixed.runs[0].words - 30) <= 2


def test_odd_rows(make):
    rows = [(i, speak(make, lang, 30), lang) for i, lang in enumerate(list(SOUNDS) * 5)]
    model = learn_languages(make.table([*rows, (None, None, None), (9, "x", None)], "doc_id long, text string, lang string"))
    docs = make.table([(1, None, "a"), (1, None, "a"), (2, "", None), (3, "12 +-", "b"), (None, speak(make, "cc", 50_000), "c")],
                      "doc_id long, text string, runs string")
    found = identify_languages(docs, model).collect()
    assert sorted(r.lang_pred for r in found) == ["cc"] + [UNKNOWN] * 4
    assert all(r.share == 0 for r in found if r.lang_pred == UNKNOWN)
    nothing = learn_languages(make.table([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {UNKNOWN}
    assert identify_languages(docs.limit(0), model).count() == 0
