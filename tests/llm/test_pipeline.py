"""The corpus pipeline over small made-up tables."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write(make, folder: str, rows: list[tuple], items: list[tuple]) -> None:
    make.table(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    make.table(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_take_effect(make, tmp):
    item, copied = make.text(30), make.text(120)
    texts = [make.text(100) for _ in range(60)]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    rows += [(100, f"{make.text(20)} {item} {make.text(20)}", "en", None, 1), (101, copied, "en", "web", 1), (102, copied + " end", None, "web", 1),
             (103, None, None, None, None), (104, "123 456", "en", "web", 7), (103, None, None, None, None)]
    phrase = " ".join(texts[3].split()[:3])  # an item too short to tell a copy
    write(make, tmp, rows, [(1, item), (2, phrase)])
    result = corpus_pipeline.run(make.spark, tmp)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    assert {r.doc_id for r in result.collect()} == {*range(60), 101}


def test_no_rows(make, tmp):
    write(make, tmp, [], [])
    assert corpus_pipeline.run(make.spark, tmp).count() == 0
