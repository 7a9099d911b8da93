"""Mixing domains to target shares, and dealing rows to shards."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridcast.llm.mixing import fit_mixture, learn_domains, mix, mixing_rates
from gridcast.llm.shards import shuffle_into_shards, write_shards
from gridcast.llm.stored import stored

DOMAINS = {"law": ["court", "judge", "clause"], "sea": ["wave", "ship", "tide"]}


def corpus(make, sizes: dict[str, int]):
    rows = []
    for domain, n in sizes.items():
        for _ in range(n):
            rows.append((len(rows), " ".join(make.random.choices(DOMAINS[domain] + ["the", "of"], k=make.random.randint(20, 60))), domain))
    return make.table(rows, "doc_id long, text string, domain string")


def test_rates_meet_the_target_shares(make):
    docs = corpus(make, {"law": 300, "sea": 100})
    rows = mixing_rates(docs, docs, {"law": 0.4, "sea": 0.6}).collect()
    assert {r.doc_id: r.domain for r in rows} == {r.doc_id: r.domain for r in docs.collect()}
    total = sum(r.rate * r.n_tokens for r in rows)
    assert sum(r.rate * r.n_tokens * r.chances["sea"] for r in rows) / total == pytest.approx(0.6, abs=0.01)
    assert total == pytest.approx(sum(r.n_tokens for r in rows), rel=0.01)
    copies = sum(r.copies * r.n_tokens for r in rows if r.domain == "sea") / sum(r.copies * r.n_tokens for r in rows)
    assert copies == pytest.approx(0.6, abs=0.08)


def test_mixing_repeats_and_loses_none(make):
    docs = corpus(make, {"law": 100, "sea": 30}).withColumn("row", F.lit("kept"))
    mixed = mix(docs, docs, least=1.0)
    counts = Counter(r.domain for r in mixed.collect())
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == 130
    assert counts["law"] < 115 and counts["sea"] > 35


def test_mixing_odd_rows(make):
    docs = make.table([(None, None, None), (1, "", "law"), (1, "", "law"), (2, "court " * 50_000, "law"), (3, "12", "sea")],
                      "doc_id long, text string, domain string")
    assert mixing_rates(docs, docs).count() == 5
    assert mix(docs, docs, least=1.0).count() >= 5
    assert [(r.rate, r.copies, r.domain) for r in mixing_rates(docs, docs.limit(0)).collect()] == [(1.0, 1, None)] * 5
    assert mixing_rates(docs.limit(0), docs).count() == 0
    assert mix(docs.limit(0), docs.limit(0)).count() == 0


def test_repeated_words_count_each_time(make):
    docs = corpus(make, {"law": 60, "sea": 60})
    rows = mixing_rates(make.docs(["court court court wave", "wave, wave", "", None, "COURT"]), docs).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {0: 4, 1: 2, 2: 0, 3: 0, 4: 1}
    assert {r.doc_id: r.domain for r in rows if r.n_tokens} == {0: "law", 1: "sea", 4: "law"}


def test_targets_out_of_reach_are_reported(make):
    docs = corpus(make, {"law": 60, "sea": 60})
    with pytest.raises(ValueError, match="'air'"):
        mixing_rates(docs, docs, {"law": 0.5, "air": 0.5})
    model = learn_domains(docs)
    only_law = model.with_chances(docs.where("domain = 'law'")).drop("text")
    with pytest.warns(UserWarning, match="targets not reached: .*'sea'"):
        fit_mixture(only_law, model, {"law": 0.1, "sea": 0.9}, most_steps=3)


def test_shards_hold_every_row_once(make):
    rows = [(i % 150 or None, make.text(i % 7) if i % 5 else None, "x", i) for i in range(1003)]
    docs = stored(make.table(rows, "doc_id long, text string, shard string, n int").repartition(3), "rows")
    dealt = shuffle_into_shards(docs, 16, bucket_bytes=2000).collect()
    assert sorted(r.n for r in dealt) == list(range(1003))
    assert sorted((r.n, r.doc_id, r.text) for r in dealt if r.text) == sorted((n, d, t) for d, t, _, n in rows if t)
    sizes = Counter(r.shard for r in dealt)
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in dealt if r.shard == shard) == list(range(size))
    assert [r.n for r in sorted(dealt, key=lambda r: (r.slot, r.shard))] != sorted(r.n for r in dealt)
    again = shuffle_into_shards(docs, 16, bucket_bytes=2000).collect()
    assert {(r.n, r.shard, r.slot) for r in again} == {(r.n, r.shard, r.slot) for r in dealt}
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_written_shards(make, tmp):
    write_shards(make.docs(["a", "b", None]), f"{tmp}/shards", 2)
    assert sorted(r["count"] for r in make.spark.read.parquet(f"{tmp}/shards").groupBy("shard").count().collect()) == [1, 2]
