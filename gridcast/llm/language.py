"""Language of each word and document, by a linear-chain conditional random field.

A word's evidence is the sum of learned weights of its hashed byte n-grams (those at its
edges are its prefixes and suffixes) and of the word itself as a lexicon entry. Learned
transitions tie neighbouring words together, so that runs of another language inside a
text stand out. Forward-backward gives each word its chance for each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.words import ALPHANUMERIC, FOLDED, Texts, Words, describe_texts, lists
from gridcast.sources.tables import read_table

#: Bytes that stand in words here: ASCII letters and all of non-ASCII text.
LETTERS = ALPHANUMERIC.copy()
LETTERS[0x30:0x3A] = False
#: Letters in lower case; every other ASCII byte is a word's edge.
_PLAIN = np.where(LETTERS, np.arange(256), 0x20).astype(np.uint32)
_PLAIN[0x41:0x5B] += 0x20
GRAMS = (3, 4)
BUCKETS = 1 << 16
STEPS = 64  # words handled one after another; runs of so many are handled side by side
UNKNOWN = "und"


def _gram_buckets(texts: Texts, n: int) -> np.ndarray:
    plain = _PLAIN[texts.data]
    code = plain[: len(plain) - n + 1] + np.uint32(n)
    for k in range(1, n):
        code = code * np.uint32(0x01000193) ^ plain[k : len(plain) - n + 1 + k]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _word_buckets(words: Words) -> np.ndarray:
    return (words.hash >> np.uint64(48)).astype(np.int64)


def chain(evidence: np.ndarray, first: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of every word, each scaled to sum to 1.

    ``evidence`` (words x languages, positive) holds sequences ``first[i]:first[i + 1]``.
    Sequences are cut into runs of STEPS words. Products of each run's step matrices carry
    messages from run to run, after which all runs go through their words together.
    """
    n, k = len(evidence), evidence.shape[1]
    length = np.diff(first)
    runs = -(-length // STEPS)
    base = np.concatenate([[0], np.cumsum(runs)])
    total = int(base[-1])
    place = np.arange(n) - np.repeat(first[:-1] - base[:-1] * STEPS, length)
    step = np.ones((total * STEPS, k))
    real = np.zeros(total * STEPS, bool)
    step[place], real[place] = evidence, True
    step, real = step.reshape(total, STEPS, k), real.reshape(total, STEPS)
    scaled = lambda x: x / x.sum(axis=-1, keepdims=True)

    across = np.broadcast_to(np.eye(k), (total, k, k)).copy()
    for t in range(STEPS):
        moved = (across.reshape(-1, k) @ transition).reshape(total, k, k) * step[:, t, None, :]
        across = np.where(real[:, t, None, None], moved / moved.max(axis=(1, 2), keepdims=True), across)
    ahead, behind = np.full((total, k), 1 / k), np.full((total, k), 1 / k)
    for j in range(1, int(runs.max(initial=0))):
        at = base[:-1][runs > j] + j
        ahead[at] = scaled(np.einsum("rk,rkl->rl", ahead[at - 1], across[at - 1]))
        at = base[1:][runs > j] - j
        behind[at - 1] = scaled(np.einsum("rkl,rl->rk", across[at], behind[at]))
    forward, backward = np.empty_like(step), np.empty_like(step)
    for t in range(STEPS):
        ahead = forward[:, t] = scaled((ahead @ transition) * step[:, t])
    for t in reversed(range(STEPS)):
        backward[:, t] = behind
        behind = np.where(real[:, t, None], scaled((step[:, t] * behind) @ transition.T), behind)
    return forward.reshape(-1, k)[place], backward.reshape(-1, k)[place]


@dataclass
class LanguageModel:
    """Weights of n-grams and words for each language, and log transition weights."""

    languages: list[str]
    weight: np.ndarray
    transition: np.ndarray

    def evidence(self, texts: Texts, words: Words) -> np.ndarray:
        total = self.weight[BUCKETS + _word_buckets(words)].astype(float)
        for n in GRAMS:
            sums = np.zeros((len(texts.data) - n + 2, len(self.languages)))
            np.cumsum(self.weight[_gram_buckets(texts, n)], axis=0, out=sums[1:], dtype=float)
            total += sums[np.maximum(words.end + 2 - n, words.start - 1)] - sums[words.start - 1]
        return np.exp(np.clip(total - total.max(axis=1, keepdims=True), -60, 0))

    def word_chances(self, texts: Texts) -> tuple[Words, np.ndarray]:
        """Words of the texts and the chance of each language for each of them."""
        words = texts.words(LETTERS, FOLDED)
        forward, backward = chain(self.evidence(texts, words), words.first, np.exp(self.transition))
        both = forward * backward
        return words, both / both.sum(axis=1, keepdims=True)


def fit_language_model(texts: list[str], languages: list[str], n_words: int = 60_000, length: int = 48,
                       rounds: int = 25, rate: float = 0.3, seed: int = 5) -> LanguageModel:
    """Learn from texts of one language each, by gradient steps on the likelihood of their words.

    Sequences of ``length`` words are cut from the texts and half of them change to another
    text in the middle, which shows the model how often and where languages switch.
    """
    names = sorted(set(languages))
    k, rng = len(names), np.random.default_rng(seed)
    laid = Texts.of([t.encode() for t in texts])
    words = laid.words(LETTERS, FOLDED)
    label = np.array([names.index(x) for x in languages])[words.text]
    model = LanguageModel(names, np.zeros((2 * BUCKETS, k), np.float32), np.zeros((k, k)))
    if not len(label) or k < 2:
        return model
    part = length // 2
    # Every language gives equally many starts, so that a rare one is learned as well.
    usable = [np.flatnonzero(label == c) for c in range(k)]
    usable = [u for u in usable if len(u)]
    starts = np.concatenate([rng.choice(u, max(2, n_words // (part * len(usable)))) for u in usable])
    starts = np.minimum(rng.permutation(starts), max(0, len(label) - part))
    pieces = starts[: len(starts) // 2 * 2, None] + np.arange(min(part, len(label)))
    half = len(pieces) // 2
    pieces[1 : half : 2] = np.minimum(pieces[0 : half - half % 2 : 2] + part, len(label) - 1)[: len(pieces[1:half:2])]
    at = pieces.reshape(-1)
    first = np.arange(0, len(at) + 1, 2 * pieces.shape[1])
    truth = np.eye(k)[label[at]]

    # Buckets of each word's features, one after another; owner says whose they are.
    spans = [np.maximum(words.end[at] + 3 - n - words.start[at], 0) for n in GRAMS]
    owner = np.concatenate([np.repeat(np.arange(len(at)), s) for s in spans] + [np.arange(len(at))])
    where = [np.repeat(words.start[at] - 1 - (np.cumsum(s) - s), s) + np.arange(s.sum()) for s in spans]
    feature = np.concatenate([_gram_buckets(laid, n)[w] for n, w in zip(GRAMS, where, strict=True)] + [BUCKETS + _word_buckets(words)[at]])
    used, feature = np.unique(feature, return_inverse=True)
    weight, seen, moved = np.zeros((len(used), k)), np.full((len(used), k), 1e-6), np.full((k, k), 1e-6)
    inside = np.ones(len(at), bool)
    inside[first[1:] - 1] = False
    inside = np.flatnonzero(inside)
    for _ in range(rounds):
        total = np.column_stack([np.bincount(owner, weight[feature, c], len(at)) for c in range(k)])
        evidence = np.exp(np.clip(total - total.max(axis=1, keepdims=True), -60, 0))
        step = np.exp(model.transition)
        forward, backward = chain(evidence, first, step)
        chance = forward * backward
        miss = truth - chance / chance.sum(axis=1, keepdims=True)
        slope = np.column_stack([np.bincount(feature, miss[owner, c], len(used)) for c in range(k)]) - 0.05 * weight
        seen += slope**2
        weight += rate * slope / np.sqrt(seen)
        pair = forward[inside, :, None] * step * (evidence * backward)[inside + 1, None, :]
        slope = truth[inside].T @ truth[inside + 1] - (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        moved += slope**2
        model.transition += rate * slope / np.sqrt(moved)
    model.weight[used] = weight
    return model


def labelled_sample(docs: DataFrame, per_language: int) -> tuple[list[str], list[str]]:
    """Texts and languages of about ``per_language`` rows of each language, chosen by a hash of the id."""
    known = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for c, n in counts.items() for x in (c, min(1.0, per_language / n))])
    rows = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    found = rows.select("text", "lang").collect()
    return [r["text"] for r in found], [r["lang"] for r in found]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``text`` replaced by its language, for every row.

    Adds ``lang_pred`` (ties go to the first language by name), ``share`` (the expected share
    of words in it) and ``runs``, the text's stretches of words of one language in order. A
    text that is null or has no letter gets UNKNOWN and a share of 0, as all do when the
    model knows no language. Repeated rows get equal results.
    """
    k = len(model.languages)
    if not k:
        return docs.drop("text").withColumns({"lang_pred": F.lit(UNKNOWN), "share": F.lit(0.0), "runs": F.expr(
            "cast(array() as array<struct<words: int, lang: string>>)")})

    def describe(texts: Texts) -> list[pa.Array]:
        words, chance = model.word_chances(texts)
        text = words.text
        total = np.column_stack([np.bincount(text, chance[:, c], len(words.counts)) for c in range(k)])
        best = chance.argmax(axis=1)
        new = np.ones(len(best), bool)
        new[1:] = (best[1:] != best[:-1]) | (text[1:] != text[:-1])
        at = np.flatnonzero(new)
        runs = pa.StructArray.from_arrays([pa.array(np.diff(np.append(at, len(best))).astype(np.int32)),
                                           pa.array(model.languages).take(pa.array(best[at]))], names=["words", "lang"])
        offsets = np.searchsorted(at, words.first).astype(np.int32)
        return [lists(total / np.maximum(words.counts, 1)[:, None]), pa.ListArray.from_arrays(offsets, runs)]

    clear = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = describe_texts(docs.withColumn("_clear", clear), describe, "_shares array<double>, runs array<struct<words: int, lang: string>>")
    top = F.array_max("_shares")
    names = F.array(*map(F.lit, model.languages))
    return found.withColumns({
        "lang_pred": F.when(F.col("_clear"), F.element_at(names, F.array_position("_shares", top).cast("int"))).otherwise(UNKNOWN),
        "share": F.when(F.col("_clear"), F.least(top, F.lit(1.0))).otherwise(0.0)}).drop("_clear", "_shares")


def learn_languages(docs: DataFrame, per_language: int = 300) -> LanguageModel:
    """A model of the languages that ``docs`` names in ``lang``, from a bounded sample of rows."""
    texts, languages = labelled_sample(docs, per_language)
    return fit_language_model(texts, languages)


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from learning.

    A document is held out if the CRC-32 of its id as text leaves 1 when divided by 3.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("share").alias("score"))
