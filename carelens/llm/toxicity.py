"""Toxicity scores from a learned, weighted lexicon.

Texts are folded first: look-alike letters of other scripts, accents and digits that stand for
letters become plain letters, so a disguised word still matches.  An Aho-Corasick automaton
then finds all lexicon entries in one pass.  Entries are whole words or word beginnings with a
weight learned from labelled texts; a hit inside an exception phrase does not count.  The
weights found are set against the length of the text.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.shingles import shingle_set
from carelens.llm.workers import free_memory
from carelens.session import ship_package
from carelens.sources.tables import read_table

# At most so many labelled texts of each class are used to fit the lexicon.
FIT_ROWS = 6000
LEAST_WEIGHT = 1.5

# Cyrillic and Greek letters, then digits and signs, with the Latin letters they resemble.
# L and I are told apart by neither readers nor digits such as 1, so both become i.
LOOK_ALIKES = dict(zip("авеікмнорстухѕјԁαβεικνορτυχω", "abeikmhopctyxsjdabeikvoptuxw"))
LETTER_SIGNS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "l": "i"}
HIDDEN = dict.fromkeys([0xAD, *range(0x200B, 0x2010), *range(0x300, 0x370)])

# Phrases in which a word of the lexicon is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "stupid question", "pond scum")

_FOLD = str.maketrans({**LOOK_ALIKES, **LETTER_SIGNS}) | HIDDEN
_SIGN_IN_WORD = re.compile(r"(?<=[^\W\d_])[$](?=[^\W\d_])")
_GAPS = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """The text as lower-case words between single blanks, with disguised letters undone."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    if "$" in text:
        text = _SIGN_IN_WORD.sub("s", text)
    return f" {_GAPS.sub(' ', text.translate(_FOLD)).strip()} "


def entries_of(word: str) -> list[str]:
    """What a lexicon can hold of a word: its beginnings of 4 to 12 letters and the whole word."""
    return [f" {word[:n]}" for n in range(4, min(len(word), 13))] + [f" {word} "]


class Lexicon:
    """Weighted entries, exception phrases and the scale that turns a text's weight into a score."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...], scale: tuple[float, ...] = (0, 0, 0)):
        self.weights, self.exceptions, self.scale = weights, exceptions, scale
        self._automaton = None

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def _build(self):
        self._automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            self._automaton.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            self._automaton.add_word(fold(phrase), (len(fold(phrase)), None))
        self._automaton.make_automaton()
        return self._automaton

    def measures(self, folded: str) -> tuple[float, float]:
        """(weight in relation to length, weight): the highest weight of each word that matches."""
        if not self.weights:
            return 0.0, 0.0
        best, spared = {}, []
        for end, (size, weight) in (self._automaton or self._build()).iter(folded):
            start = end - size + 1
            if weight is None:
                spared.append((start, end))
            elif weight > best.get(start, 0.0):
                best[start] = weight
        total = sum(w for at, w in best.items() if not any(a <= at < b for a, b in spared))
        return total / math.sqrt(20 + folded.count(" ")), math.log1p(total)

    def score(self, text: str | None) -> float:
        """The chance that the text is toxic, 0 to 1."""
        a, b = self.measures(fold(text))
        x = self.scale[0] + self.scale[1] * a + self.scale[2] * b
        return 1 / (1 + math.exp(-max(min(x, 500.0), -500.0)))


def _logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Coefficients of a slightly regularised logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    beta, penalty = np.zeros(x.shape[1]), np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(beta.tolist())


def _weigh(texts: list[str], labels: np.ndarray) -> dict[str, float]:
    """Entries found clearly more often in toxic texts, with the lower bound of their log-likelihood ratio."""
    toxic, clean = Counter(), Counter()
    for text, label in zip(texts, labels):
        if label:
            toxic.update({e for w in set(text.split()) for e in entries_of(w)})
    toxic = {entry: n for entry, n in toxic.items() if n > 1}
    for text, label in zip(texts, labels):
        if not label:
            clean.update({e for w in set(text.split()) for e in entries_of(w) if e in toxic})
    n_toxic, n_clean = labels.sum(), len(labels) - labels.sum()
    weights = {e: math.log(n / (n_toxic + 1)) - math.log((clean[e] + 0.5) / (n_clean + 1))
               - math.sqrt(1 / n + 1 / (clean[e] + 0.5)) for e, n in toxic.items()}
    return {e: w for e, w in weights.items() if w > LEAST_WEIGHT}


def fit_lexicon(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS,
                fit_rows: int = FIT_ROWS) -> Lexicon:
    """Learn entries and weights from ``labels`` (doc_id, toxic 0/1) and the texts of ``docs``.

    Uses at most ``fit_rows`` texts of each class, drawn by a hash of doc_id; only these reach
    the Spark driver.  Three quarters of them give the weights, the
    rest the scale.  Without texts of both classes the lexicon is empty and scores are 0.
    """
    def folded_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "toxic"]].assign(folded=batch["text"].map(fold, na_action=None))
        free_memory()

    ship_package(docs.sparkSession)
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(fit_rows).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(fit_rows)).dropDuplicates(["doc_id"])
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").mapInPandas(
        folded_texts, "doc_id long, toxic int, folded string").toPandas().sort_values(["doc_id", "folded"])
    # Copies of one text would make its ordinary words look telling; keep one of each.
    first = rows["folded"].map(lambda text: next(iter(shingle_set(text, 5)), 0))
    rows = rows[~first.duplicated()]
    y = rows["toxic"].to_numpy(float)
    if not 0 < y.sum() < len(y):
        return Lexicon({}, exceptions, (-20.0, 0.0, 0.0))
    held = pd.util.hash_array(rows["doc_id"].to_numpy()) % 4 == 0
    part = Lexicon(_weigh(rows["folded"][~held].tolist(), y[~held]), exceptions)
    if not 0 < y[held].sum() < held.sum():
        held = np.ones(len(y), bool)
    scale = _logistic(np.array([part.measures(text) for text, h in zip(rows["folded"], held) if h]), y[held])
    return Lexicon(part.weights, exceptions, scale)


def toxicity_of(text: Column, lexicon: Lexicon, spark: SparkSession) -> Column:
    """The toxicity score of a text column, by a lexicon sent once to each executor."""
    ship_package(spark)
    sent = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(sent.value.score, na_action=None).astype(float)
        free_memory()

    return score(text)


def may_learn() -> Column:
    """Documents whose labels a lexicon may learn from; the other fifth is held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; labels of the held-out fifth are not used.

    Returns one row per input row: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5).
    Null and empty texts get the score of a text without any lexicon word.
    """
    lexicon = fit_lexicon(docs, labels.where(may_learn()))
    scored = docs.select("doc_id", (~may_learn()).alias("held_out"),
                         toxicity_of(F.col("text"), lexicon, docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
