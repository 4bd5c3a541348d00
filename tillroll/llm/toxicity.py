"""Toxicity of texts by a weighted grammar of clauses.

A text is read in two steps of finite-state machines. The first one, an
Aho-Corasick automaton, finds insults, each with a weight, and threats. Only
clauses that hold one are read further: each word becomes a class (insult,
threat, target, negation, reporting verb or other), and acceptors over the
string of classes tell whether an insult is plain, aimed at somebody, negated
or reported, and whether a threat against somebody is meant, negated or
reported. The heaviest insult of each reading is a feature of the text.

Insults and the weight of each reading are learned from labelled texts.
Languages that build words from stems get stems: "idiot" is a word, "idiot*"
stands for all words that begin so.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

SAMPLE = 10_000  # labelled texts to learn from, at most
CLAUSE = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W\d_]+n['’]t\b|[^\W\d_]+")  # "aren't" is one word, "you're" two
#: Threats begin so, in any form: "killed", "tuerai".
THREATS = tuple("kill hurt destroy murder töte umbring umgebracht vernicht tuer détruir frapper matar destruir golpear".split())
CLASSES = {
    "T": "you your yours yourself u du dich dir dein deine ihr euch tu toi te ton ta vous votre tú usted ustedes tus vosotros".split(),
    "N": "not no never nicht kein keine nie niemals pas jamais aucun nunca jamás ningún".split(),
    "R": "said says say called calls wrote quoted sagte sagt nannte schrieb dit disait appelle écrit dijo dice llamó escribió".split(),
}
CLASS_OF = {word: kind for kind, words in CLASSES.items() for word in words}
#: Readings of a clause; of those of threats and those of insults, the first that accepts its classes counts. I: insult, H: threat.
READINGS = {
    "reported threat": re.compile(r"R.*(?:H.{0,4}T|T.{0,4}H)"),
    "negated threat": re.compile(r"N.{0,2}(?:H.{0,4}T|T.{0,4}H)|T.{0,2}N.{0,2}H"),
    "threat": re.compile(r"H.{0,4}T|T.{0,4}H"),
    "reported": re.compile(r"R.*I"),
    "negated": re.compile(r"N.{0,2}I"),
    "aimed": re.compile(r"T.{0,4}I|I.{0,4}T"),
    "plain": re.compile(r"I"),
}


def distinct_texts(texts: list[set[str]]) -> list[int]:
    """For each set of words the number of the first one that it largely repeats, or its own."""
    seen: dict[tuple[int, str, str], list[int]] = defaultdict(list)
    first = []
    for i, words in enumerate(texts):
        least = [min(words, key=lambda w: crc32(w.encode(), seed)) for seed in range(12)] if words else []
        keys = list(zip(range(6), least[::2], least[1::2]))  # two words at once, as single ones may be very common
        first.append(next((j for key in keys for j in seen[key] if 2 * len(words & texts[j]) >= len(words | texts[j])), i))
        if first[i] == i:
            for key in keys:
                seen[key].append(i)
    return first


def learn_terms(bad: list[set[str]], clean_words: Iterable[tuple[str, int]], n_clean: int, least: int = 3, stems: range = range(4, 9)) -> dict[str, float]:
    """Words and stems ("idiot*") that tell toxic texts, with their weights.

    `bad` has the lower-case words of each toxic text; `clean_words` tells how
    many of `n_clean` other texts have a word. A term must come in at least
    `least` toxic texts and hardly in others, and in so many that chance would
    hardly give one such term in all. Copies of a toxic text count once, else
    all their words would seem toxic. Of terms that come in the same texts,
    such as a word and its own stem, one is kept.
    """

    def terms(words: Iterable[str]) -> set[str]:
        return {*words, *(w[:n] + "*" for w in words for n in stems if len(w) >= n)}

    copies: dict[int, set[str]] = defaultdict(set)
    for i, words in zip(distinct_texts(bad), bad):
        copies[i] |= words
    counts = Counter(chain.from_iterable(map(terms, copies.values())))
    n_texts = Counter(min(n, 50) for n in counts.values())
    # most terms come in one text; only the others need to know in which
    texts_of: dict[str, set[int]] = {t: set() for t, n in counts.items() if n >= least}
    del counts
    for i, words in copies.items():
        for term in terms(words):
            if term in texts_of:
                texts_of[term].add(i)
    clean: Counter[str] = Counter()
    for word, n in clean_words:
        for term in terms([word]):
            if term in texts_of:
                clean[term] += n
    share = len(bad) / max(1, len(bad) + n_clean)
    # terms seen n times, clean ones included, times the chance that all n texts are toxic
    while least < 50 and sum(c for n, c in n_texts.items() if n >= least) * share ** (least - 1) > 0.1:
        least += 1
    odds = (n_clean + 1) / (len(bad) + 1)
    weights: dict[str, float] = {}
    explained: dict[str, set[int]] = defaultdict(set)
    for term in sorted(texts_of, key=lambda t: (-len(texts_of[t]), -len(t), t)):
        found, root = texts_of[term], term[: stems[0]]
        if len(found) >= least and clean[term] * 20 <= len(found) and not found <= explained[root]:
            weights[term] = math.log((len(found) + 0.5) / (clean[term] + 0.5) * odds)
            explained[root] |= found
    return weights


@dataclass
class Grammar:
    """Insults with weights, and the weight of each reading; the bias comes last."""

    insults: dict[str, float]
    readings: np.ndarray

    def __post_init__(self) -> None:
        self.finder = ahocorasick.Automaton()
        for word in THREATS:
            self.finder.add_word(word, (len(word), False))
        for term in self.insults:
            self.finder.add_word(term.rstrip("*"), (len(term.rstrip("*")), not term.endswith("*")))
        self.finder.make_automaton()
        self.stems = {len(t) - 1 for t in self.insults if t.endswith("*")}

    def __reduce__(self) -> tuple:
        return Grammar, (self.insults, self.readings)

    def weight(self, word: str) -> float:
        """The heaviest insult that the word is or begins with; 0 for none."""
        return max([self.insults.get(word, 0.0), *(self.insults.get(word[:n] + "*", 0.0) for n in self.stems)])

    def features(self, text: str | None) -> np.ndarray:
        """The heaviest insult of each reading (1 for a threat), then 1 for the bias."""
        found = np.zeros(len(READINGS) + 1)
        found[-1] = 1
        low, done = (text or "").lower(), 0
        for end, (size, whole) in self.finder.iter(low):
            start = end + 1 - size
            if start < done or (start and low[start - 1].isalpha()) or (whole and low[end + 1 : end + 2].isalpha()):
                continue
            stop = CLAUSE.search(low, end)
            done = stop.start() if stop else len(low)
            opened = max(low.rfind(c, 0, start) for c in ".!?;:\n") + 1
            classes, heaviest = [], 0.0
            for word in WORD.findall(low, opened, done):
                weight = self.weight(word)
                heaviest = max(heaviest, weight)
                classes.append("I" if weight else "H" if word.startswith(THREATS) else "N" if word.endswith(("n't", "n’t")) else CLASS_OF.get(word, "."))
            clause, read = "".join(classes), set()
            for i, (name, reading) in enumerate(READINGS.items()):
                threat = name.endswith("threat")
                if threat not in read and reading.search(clause):
                    found[i] = max(found[i], 1.0 if threat else heaviest)
                    read.add(threat)
        return found

    def score(self, text: str | None) -> float:
        """From 0 to 1; higher for texts that are more likely toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.readings, -30, 30))))


def fit_readings(features: np.ndarray, toxic: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, drawn to a prior.

    The prior holds where labels say nothing: insults and threats count, and
    count for less when they are negated or reported.
    """
    prior = np.array([1.0, 1.0, 3.0, 0.5, 0.5, 1.5, 1.0, -3.0])
    w, pull = prior.copy(), np.full(len(prior), ridge)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (p - toxic) + pull * (w - prior)
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + np.diag(pull), gradient)
        w = w - step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return w


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> Grammar:
    """A grammar from labelled texts.

    Of `labels` (id, label 0 or 1), at most `sample` rows are used, chosen by
    a hash of their id; rows without id or label are skipped. With no labelled
    text the grammar knows threats alone.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull()).groupBy(id_column).agg(F.max(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64(id_column), id_column).limit(sample).withColumnRenamed(id_column, "id")
    # no more than `sample` short rows
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("body")).join(F.broadcast(chosen), "id")
    texts = stored(texts.select("body", "label"), "toxicity")
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("body", F.lit(""))), F.lit(r"(\p{L}+)"), F.lit(1)))
    bad = texts.where("label != 0").select(words.alias("words")).toArrow().column("words")
    clean = texts.where("label = 0")
    counts = clean.select(F.explode(words).alias("word")).groupBy("word").count().toArrow()
    pairs = chain.from_iterable(zip(*(c.to_pylist() for c in part.columns)) for part in counts.to_batches(10_000))
    insults = learn_terms([set(map(sys.intern, row.as_py())) for row in bad], pairs, clean.count())
    grammar = Grammar(insults, np.zeros(len(READINGS) + 1))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([grammar.features(t).tolist() for t in batch.column(0).to_pylist()], pa.list_(pa.float64())), batch.column(1).cast(pa.float64())], ["x", "y"])

    table = texts.select("body", "label").mapInArrow(features, "x array<double>, y double").toArrow()
    if not len(table):
        return Grammar(insults, fit_readings(np.zeros((0, len(READINGS) + 1)), np.zeros(0)))
    return Grammar(insults, fit_readings(np.array(table.column("x").to_pylist()), table.column("y").to_numpy()))


def toxicity(docs: DataFrame, grammar: Grammar, text: str = "text") -> Column:
    """The score of each row of `docs`; null and empty texts score low."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)  # a few hundred terms

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t) for t in texts.to_pylist()], pa.float64())

    return score(text)
