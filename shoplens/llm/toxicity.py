"""Toxicity scores from a character n-gram classifier scaled by naive Bayes log-count ratios.

A text's features are the character n-grams of its distinct words, hashed into a fixed number
of columns. A column's log-count ratio says how much more often it occurs in toxic texts than
in others; a logistic regression is fitted on the features multiplied by these ratios. A word
adds the same amount to the score wherever it stands, so scoring looks each distinct word up
once.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.linear import Counts, fit_logistic
from shoplens.llm.units import UnitCache

WORD = re.compile(r"[^\W\d_]+")
COLUMNS = 1 << 18
SMALLEST, LARGEST = 3, 5


def words_of(text: str | None) -> set[str]:
    """Distinct words of a text in lower case; empty for NULL."""
    return set(WORD.findall(text.lower())) if text else set()


def ngrams_of(word: str) -> list[int]:
    """Hashed character n-grams of a word with its ends marked."""
    marked = f"<{word}>".encode()
    return [zlib.crc32(marked[i:i + n]) % COLUMNS for n in range(SMALLEST, LARGEST + 1) for i in range(len(marked) - n + 1)]


@dataclass(frozen=True)
class ToxicityModel:
    """``coefficients`` by hashed n-gram; the score is their logistic sum with ``intercept``."""

    coefficients: np.ndarray
    intercept: float

    def word_weight(self, word: str) -> float:
        return float(self.coefficients[ngrams_of(word)].sum())


def _sample(docs: DataFrame, labelled: DataFrame, per_class: int) -> pd.DataFrame:
    """Distinct words of at most ``per_class`` labelled texts of each class, picked by hash of the id."""
    picked = None
    for label in (0, 1):
        rows = labelled.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = rows if picked is None else picked.unionByName(rows)

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(words_of(t)))

    found = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    return found.select("doc_id", "label", words("text").alias("words")).toPandas().sort_values("doc_id")


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", per_class: int = 1500,
                 penalty: float = 2e-4) -> ToxicityModel:
    """Fits the classifier on ``docs`` with labels 0 or 1 in ``labels`` (by ``doc_id``).

    At most ``per_class`` texts of each class are used, whole; they are weighted so that the
    scores follow the share of toxic rows among all labels. NULL labels and ids are ignored.
    Without texts of both classes every score is the share of toxic labels.
    """
    labelled = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["doc_id"])
    total = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    rows = _sample(docs, labelled, per_class)
    target = rows["label"].to_numpy(float)
    if len(set(target)) < 2:
        share = (total.get(1, 0) + 1) / (sum(total.values()) + 2)
        return ToxicityModel(np.zeros(COLUMNS), float(np.log(share / (1 - share))))
    vocabulary = {w: i for i, w in enumerate(sorted({w for words in rows["words"] for w in words}))}
    texts = Counts.of([[vocabulary[w] for w in words] for words in rows["words"]], len(vocabulary))
    spelled = Counts.of([ngrams_of(w) for w in vocabulary], COLUMNS)
    by_class = [1 + spelled.transposed_times(texts.transposed_times((target == label).astype(float))) for label in (0, 1)]
    ratio = np.log(by_class[1] / by_class[1].sum()) - np.log(by_class[0] / by_class[0].sum())
    weight = np.where(target == 1, total[1] / (target == 1).sum(), total[0] / (target == 0).sum())
    return ToxicityModel(*fit_logistic([texts, spelled], ratio, target, weight, penalty))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; NULL and empty texts get the score of no words."""
    shared = {}

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        weights = shared.setdefault("weights", UnitCache(model.word_weight))
        sums = np.array([sum(map(weights.__getitem__, words_of(t))) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums + model.intercept, -500, 500))))

    return of(text)
