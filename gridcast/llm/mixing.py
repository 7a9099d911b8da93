"""Repeat or thin out documents so that domains reach target shares of all tokens.

A naive Bayes classifier, learned from a table of labelled texts, gives every document a
chance for each domain. A document's rate says how often it should occur on average; rates
are fitted by least squares so that the expected tokens of each domain meet their target.
Projected gradient steps need one small sum over the documents each.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass, field
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.stored import stored
from gridcast.sources.tables import read_table


def _plain(text: str = "text") -> Column:
    """Words in lower case, each with a space before and one after it of its own."""
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+", "  "))
    return F.concat_ws("", F.lit(" "), words, F.when(words != "", " "))


def _occurrences(plain: str, term: str) -> Column:
    return (F.octet_length(plain) - F.octet_length(F.replace(F.col(plain), F.lit(term), F.lit("")))) / len(term.encode())


@dataclass
class DomainModel:
    """Telling words and, for each domain, its share of documents and how often each word occurs in it."""

    domains: list[str]
    terms: list[str]
    prior: list[float]
    rates: list[list[float]]

    def with_chances(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``_tokens`` and a chance column ``_p0``, ``_p1``, ... for each domain."""
        counted = docs.withColumn("_plain", _plain()).withColumns(
            {"_tokens": F.floor(_occurrences("_plain", " ") / 2)} | {f"_t{i}": _occurrences("_plain", f" {w} ") for i, w in enumerate(self.terms)})
        found = reduce(add, [F.col(f"_t{i}") for i in range(len(self.terms))], F.lit(0.0))
        scores = {}
        for d, (prior, rates) in enumerate(zip(self.prior, self.rates, strict=True)):
            words = [F.col(f"_t{i}") * math.log(r) for i, r in enumerate(rates)]
            scores[f"_s{d}"] = reduce(add, words, F.lit(math.log(prior))) + F.greatest(F.col("_tokens") - F.col("_found"), F.lit(0.0)) * math.log(1 - sum(rates))
        names = list(scores)
        scored = counted.withColumn("_found", found).withColumns(scores)
        top = F.greatest(*names) if len(names) > 1 else F.col(names[0])
        scored = scored.withColumn("_top", top).withColumns({f"_e{d}": F.exp(F.col(s) - F.col("_top")) for d, s in enumerate(names)})
        total = reduce(add, [F.col(f"_e{d}") for d in range(len(names))])
        return scored.select(*docs.columns, "_tokens", *[(F.col(f"_e{d}") / total).alias(f"_p{d}") for d in range(len(names))])


def learn_domains(labelled: DataFrame, per_domain: int = 200, terms: int = 8) -> DomainModel:
    """Learn from ``text`` and ``domain`` of about ``per_domain`` rows of each domain, chosen by a hash.

    Keeps the ``terms`` words of each domain that tell it best from the others.
    """
    known = labelled.where("domain is not null and text is not null").select(F.col("domain").cast("string").alias("domain"), "text")
    counts = {r["domain"]: r["count"] for r in known.groupBy("domain").count().orderBy("domain").collect()}
    if not counts:
        return DomainModel([], [], [], [])
    share = F.create_map(*[F.lit(x) for c, n in counts.items() for x in (c, min(1.0, per_domain / n))])
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("domain")] * (1 << 20))
    words = stored(sample.select("domain", F.explode(F.split(_plain(), " ")).alias("word")).where("word <> ''").groupBy("domain", "word").count(), "domain-words")
    size = {r["domain"]: r["n"] for r in words.groupBy("domain").agg(F.sum("count").alias("n")).collect()}
    total = F.create_map(*[F.lit(x) for c in counts for x in (c, float(size.get(c, 1)))])
    rate = F.col("count") / total[F.col("domain")]
    rated = words.withColumn("rate", rate).withColumn("all", F.sum("rate").over(Window.partitionBy("word")))
    gain = F.col("rate") * F.log(F.col("rate") / ((F.col("all") - F.col("rate")) / max(1, len(counts) - 1) + 1e-5))
    nth = F.row_number().over(Window.partitionBy("domain").orderBy(gain.desc(), "word"))
    best = sorted({r["word"] for r in rated.withColumn("nth", nth).where(F.col("nth") <= terms).select("word").collect()})
    seen = {(r["domain"], r["word"]): r["rate"] for r in rated.where(F.col("word").isin(best)).collect()}
    everything = sum(counts.values())
    rates = [[(seen.get((c, w), 0) + 1e-4) / (1 + 1e-4 * len(best)) * 0.999 for w in best] for c in counts]
    return DomainModel(list(counts), best, [n / everything for n in counts.values()], rates)


@dataclass
class Mixture:
    """Fitted rates: every step moves a document's rate by its domains' pulls, and not below ``least``."""

    model: DomainModel
    least: float
    steps: list[list[float]] = field(default_factory=list)
    reached: list[float] = field(default_factory=list)
    targets: list[float] = field(default_factory=list)

    def rate(self) -> Column:
        moved = F.lit(max(1.0, self.least))
        for pulls in self.steps:
            moved = F.greatest(F.lit(self.least), moved + reduce(add, [F.col(f"_p{d}") * u for d, u in enumerate(pulls)]))
        return moved


def fit_mixture(chances: DataFrame, model: DomainModel, shares: dict[str, float] | None = None, smoothing: float = 0.7,
                least: float = 0.0, most_steps: int = 25, tolerance: float = 1e-3) -> Mixture:
    """Fit rates to the rows of ``chances`` (from ``with_chances``).

    ``shares`` gives each domain's target share of all tokens; without it, targets follow the
    present shares raised to ``smoothing``, which lifts small domains. The total stays as it
    is, or with ``least`` over 0 grows until no domain's target is below that rate. A share for
    a domain that the model doesn't know is an error. Targets that ``most_steps`` steps don't
    reach are named in a warning; ``reached`` and ``targets`` of the result hold the tokens.
    """
    if unknown := sorted(set(shares or {}) - set(model.domains)):
        raise ValueError(f"no labelled text has the domain {', '.join(map(repr, unknown))}")
    mixture, k = Mixture(model, least), len(model.domains)
    expect = lambda: [x or 0.0 for x in chances.agg(*[F.sum(F.col("_tokens") * F.col(f"_p{d}") * mixture.rate()) for d in range(k)]).first()]
    now = chances.agg(*[F.sum(F.col("_tokens") * F.col(f"_p{d}")) for d in range(k)]).first() if k else []
    now = [x or 0.0 for x in now]
    if not sum(now):
        return mixture
    wanted = [shares.get(c, 0.0) for c in model.domains] if shares else [(x / sum(now)) ** smoothing for x in now]
    size = max([sum(now), *(least * x * sum(wanted) / w for x, w in zip(now, wanted, strict=True) if w)])
    mixture.targets = [w / sum(wanted) * size for w in wanted]
    for _ in range(most_steps):
        mixture.reached = expect()
        miss = [t - m for t, m in zip(mixture.targets, mixture.reached, strict=True)]
        if max(map(abs, miss)) <= tolerance * size:
            break
        mixture.steps.append([x / max(n, 1e-9) for x, n in zip(miss, now, strict=True)])
    else:
        mixture.reached = expect()
        missed = [f"{c!r} at {m / t:.1%}" for c, m, t in zip(model.domains, mixture.reached, mixture.targets, strict=True) if abs(t - m) > tolerance * size and t]
        if missed:
            warnings.warn(f"targets not reached: {', '.join(missed)}", stacklevel=2)
    return mixture


def _copies(rate: Column, seed: int) -> Column:
    """A whole number whose mean is the rate; a hash of the id decides, so it never changes."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def mixing_rates(docs: DataFrame, labelled: DataFrame, shares: dict[str, float] | None = None, seed: int = 3) -> DataFrame:
    """``doc_id, n_tokens, domain, chances, rate, copies`` for every row of ``docs``.

    Tokens are runs of letters. A text without any has none and its chances
    are the domains' shares of documents. Repeated rows get equal rates. Without labelled
    rows nothing is known to shift: every rate is 1 and the domain null.
    """
    model = learn_domains(labelled)
    if not model.domains:
        return docs.select("doc_id", _tokens_only(), F.lit(None).cast("string").alias("domain"),
                           F.create_map().cast("map<string,double>").alias("chances"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    chances = stored(model.with_chances(docs.select("doc_id", "text")).drop("text"), "domain-chances")
    rate = fit_mixture(chances, model, shares).rate()
    columns = [F.col(f"_p{d}") for d in range(len(model.domains))]
    names = F.array(*map(F.lit, model.domains))
    return chances.withColumn("rate", rate).select(
        "doc_id", F.col("_tokens").cast("long").alias("n_tokens"),
        F.element_at(names, F.array_position(F.array(*columns), F.array_max(F.array(*columns))).cast("int")).alias("domain"),
        F.map_from_arrays(names, F.array(*columns)).alias("chances"), "rate", _copies(F.col("rate"), seed).alias("copies"))


def _tokens_only() -> Column:
    return F.size(F.filter(F.split(_plain(), " "), lambda w: w != "")).cast("long").alias("n_tokens")


def mix(docs: DataFrame, labelled: DataFrame, shares: dict[str, float] | None = None, least: float = 0.0, seed: int = 3) -> DataFrame:
    """Rows of ``docs`` as often as their rates say; with ``least`` 1 none is lost.

    A null or empty text has no tokens and keeps the rate of its domains' chances. Repeated rows
    are repeated alike, and all columns pass through, whatever their names.
    Chances are stored beside their rows, so that texts are read once and nothing is joined.
    """
    model = learn_domains(labelled)
    if not model.domains:
        return docs
    packed = stored(model.with_chances(docs.select(F.struct("*").alias("row"), "doc_id", "text")).drop("text"), "domain-chances")
    mixture = fit_mixture(packed, model, shares, least=least)
    repeated = packed.withColumn("_rate", mixture.rate()).select("row", F.explode(F.array_repeat(F.lit(0), _copies(F.col("_rate"), seed))))
    return repeated.select("row.*")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that lift small languages: the domains are those that ``lang`` names."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing_rates(docs, docs.select("text", F.col("lang").alias("domain")))
