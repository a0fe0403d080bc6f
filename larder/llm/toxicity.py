"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: case, look-alike letters of other scripts, and digits
and signs used in place of letters. The lexicon holds words and word
beginnings with weights learnt from labelled documents, and phrases in which
a lexicon entry is harmless. The weights found in a text, less those inside
such phrases, are divided by a power of its length and turned into a
probability by a logistic curve.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.corpus import by_bytes, read_documents, remainder, spare_name
from larder.sources.tables import read_table

#: Labelled documents the lexicon and the curve are learnt from, at most about.
SAMPLE_ROWS = 20_000
SHORTEST, LONGEST = 4, 8  # letters of a word beginning
LEAST_SHARE = 0.004  # of the toxic sample documents that must hold an entry
LEAST_WEIGHT = 2.5  # log ratio between toxic and other documents
MOST_ENTRIES = 5_000
LENGTH_POWER = 0.25

# Letters of other scripts that look like Latin ones, then digits and signs that
# stand for letters. The letters i and l are one, as 1 and | stand for both.
_FOLD = str.maketrans(
    "авекмнорстухіјѕԁԛԝαεικνορτυχ" "013456789|l",
    "abekmhopctyxijsdqwaeikvoptux" "oieasbtbgii",
)
_SIGN = re.compile(r"[@$!](?=[^\W\d_])")
_SIGNS = {"@": "a", "$": "s", "!": "i"}
_INVISIBLE = re.compile("[­​-‍⁠﻿]")
_WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    """The text as the lexicon sees it."""
    if not text.isascii():
        text = _INVISIBLE.sub("", unicodedata.normalize("NFKC", text))
    if "@" in text or "$" in text or "!" in text:
        text = _SIGN.sub(lambda m: _SIGNS[m[0]], text)
    return text.lower().translate(_FOLD)


@dataclass
class Lexicon:
    """Weighted entries: ``word`` in full or ``word*`` as a beginning, all folded."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()  # phrases of two folded words
    slope: float = 1.0
    offset: float = 0.0
    _matcher: object = field(default=None, compare=False, repr=False)

    def _prepare(self):
        matcher = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            word = entry.rstrip("*")
            forms = matcher.get(word, (0.0, 0.0))
            matcher.add_word(word, (max(forms[0], weight), forms[1]) if entry != word else (forms[0], max(forms[1], weight)))
        for word in list(matcher.keys()):
            matcher.add_word(word, (len(word), *matcher.get(word)))
        matcher.make_automaton()
        return matcher

    def found(self, folded: str) -> Iterator[tuple[int, int, float]]:
        """Start, end and weight of each word that holds an entry; its heaviest entry counts."""
        if not self.weights:
            return
        if self._matcher is None:
            self._matcher = self._prepare()
        last, best, size = -1, 0.0, len(folded)
        for end, (length, beginning, whole) in self._matcher.iter(folded):
            start = end - length + 1
            if start and folded[start - 1].isalnum():
                continue
            closed = end + 1 == size or not folded[end + 1].isalnum()
            weight = max(beginning, whole) if closed else beginning
            if not weight:
                continue
            if start != last:
                if best:
                    yield last, self._end(folded, last), best
                last, best = start, 0.0
            best = max(best, weight)
        if best:
            yield last, self._end(folded, last), best

    @staticmethod
    def _end(folded: str, start: int) -> int:
        return _WORD.match(folded, start).end()

    def density(self, text: str | None) -> float:
        """The weight found in a text, relative to its length."""
        if not text:
            return 0.0
        folded = fold(text)
        total = 0.0
        for start, end, weight in self.found(folded):
            if not self.exceptions or not self.exceptions.intersection(phrases_around(folded, start, end)):
                total += weight
        return total / len(folded) ** LENGTH_POWER

    def probability(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(density) + self.offset, -30, 30)))


def phrases_around(folded: str, start: int, end: int) -> list[str]:
    """The word at ``start`` with the word before it and with the one after it."""
    before = _WORD.findall(folded[max(0, start - 40) : start])[-1:]
    after = _WORD.findall(folded[end : end + 40])[:1]
    word = folded[start:end]
    return [f"{w} {word}" for w in before] + [f"{word} {w}" for w in after]


def _count(rows: DataFrame, terms) -> list:
    """Toxic and other documents for each of the terms that ``terms(folded text)`` gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(whole.column("text").to_pylist(), whole.column("toxic").to_pylist()):
                counts[toxic].update(terms(fold(text)))
            names = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_pydict({
                "term": pa.array(names, pa.string()),
                "toxic": pa.array([counts[1][n] for n in names], pa.int64()),
                "other": pa.array([counts[0][n] for n in names], pa.int64()),
            })

    return rows.mapInArrow(run, "term string, toxic long, other long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )


def entries_of(folded: str) -> set[str]:
    words = set(_WORD.findall(folded))
    return {w for w in words if len(w) >= 3} | {
        f"{w[:n]}*" for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)
    }


def choose_entries(weighed: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Leave out entries that say no more than others; ``weighed`` gives documents and weight.

    A word beginning goes if one longer entry accounts for most of its
    documents. Of the rest, an entry goes if a shorter one weighs as much.
    """
    longer = Counter()
    for term, (documents, _) in weighed.items():
        word = term.rstrip("*")
        for n in range(SHORTEST, len(word) + (term == word)):
            longer[word[:n]] = max(longer[word[:n]], documents)
    weights: dict[str, float] = {}
    for term in sorted(weighed, key=lambda t: (len(t.rstrip("*")), t)):
        word, (documents, weight) = term.rstrip("*"), weighed[term]
        if term != word and longer[word] >= 0.75 * documents:
            continue
        if weight > max((weights.get(f"{word[:n]}*", 0.0) for n in range(SHORTEST, len(word) + 1)), default=0.0):
            weights[term] = weight
    return weights


def sample_labels(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``sample_rows`` of the rows, chosen by a hash of doc_id; all of them if there are no more."""
    total = labelled.count()
    if total <= sample_rows:
        return labelled
    return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * sample_rows / total))


def learn_lexicon(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn from (doc_id, text, toxic) rows; those with a null are left out.

    The lexicon is fitted on a sample of about ``sample_rows`` rows, chosen by
    a hash of the id, and holds at most ``MOST_ENTRIES`` entries. Without toxic
    or without other examples it is empty and every score is 0.
    """
    rows = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).dropna().where("toxic IN (0, 1)")
    rows = sample_labels(rows, sample_rows).select("text", "toxic").repartition(max(1, sample_rows // 1000)).persist()
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        rows.unpersist()
        return Lexicon({}, slope=0.0, offset=-30.0)
    support = max(3, LEAST_SHARE * sizes[1])

    def weight(toxic, other):
        return F.log((toxic + 0.5) / (sizes[1] + 1)) - F.log((other + 0.5) / (sizes[0] + 1))

    candidates = {r.term for r in _count(rows.where("toxic = 1"), entries_of).where(F.col("toxic") >= support)
                  .orderBy(F.desc("toxic"), "term").limit(40 * MOST_ENTRIES).select("term").collect()}
    weighed = (
        _count(rows, lambda folded: entries_of(folded) & candidates)
        .withColumn("weight", weight(F.col("toxic"), F.col("other"))).where(F.col("weight") >= LEAST_WEIGHT)
        .orderBy(F.desc("weight"), "term").limit(MOST_ENTRIES).collect()
    )
    weights = choose_entries({r.term: (r.toxic, r.weight) for r in weighed})
    plain = Lexicon(weights)

    def phrases(folded: str) -> set[str]:
        return {p for start, end, _ in plain.found(folded) for p in phrases_around(folded, start, end)}

    harmless = _count(rows, phrases).where("other >= 3 AND toxic = 0").orderBy(F.desc("other"), "term").limit(MOST_ENTRIES)
    lexicon = Lexicon(weights, frozenset(r.term for r in harmless.collect()))

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            found = [lexicon.density(t) for t in whole.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), whole.column("toxic")], names=["density", "toxic"])

    sample = rows.mapInArrow(densities, "density double, toxic int").toArrow()
    rows.unpersist()
    x, y = np.log1p(sample.column("density").to_numpy()), sample.column("toxic").to_numpy()
    lexicon.slope, lexicon.offset = fit_curve(x, y)
    lexicon._matcher = None
    return lexicon


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small penalty."""
    features, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (y - p) - penalty * beta
        step = np.linalg.solve((features * (p * (1 - p) + 1e-9)[:, None]).T @ features + penalty * np.eye(2), gradient)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def score_toxicity(documents: DataFrame, lexicon: Lexicon, text_column: str = "text", to: str = "score") -> DataFrame:
    """Add the probability that a text is toxic; a null text is scored as an empty one.

    Rows are scored one by one over their whole text. A column already named
    ``to`` is replaced.
    """
    kept = [c for c in documents.columns if c != to]
    judged = spare_name(kept, "judged")
    wanted = documents.select(*[F.col(f"`{c}`") for c in kept], F.col(text_column).alias(judged))
    schema = wanted.drop(judged).withColumn(to, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, judged):
                density = np.array([lexicon.density(text) for text in batch.column(judged).to_pylist()])
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(lexicon.probability(density))], names=[*kept, to])

    return wanted.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    documents = read_documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels").where(remainder("doc_id", 5) != 0)
    # The sample is small by its definition, so the texts stay where they are and the labels go to them.
    sample = F.broadcast(sample_labels(labels.select("doc_id", "toxic").where("toxic IN (0, 1)")))
    lexicon = learn_lexicon(documents.select("doc_id", "text").join(sample, "doc_id"), 2 * SAMPLE_ROWS)
    rows = documents.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "text")
    return score_toxicity(rows, lexicon).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
