"""A quality classifier trained without labels.

Several simple heuristics judge each text good, bad or not at all. Their judgements overlap
and differ in accuracy; expectation-maximisation estimates each heuristic's accuracy from how
they agree, which gives every combination of judgements a probability of being good. A linear
model on hashed features of the text then learns these probabilities, so it can also judge
texts on which the heuristics say nothing or disagree.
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
from shoplens.llm.quality_rules import SPACE, STOP_WORDS, SYMBOLS

COLUMNS = 1 << 16
RUNS = re.compile(r"(.)\1+")
SHAPES = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "X" * 26 + "x" * 26 + "0" * 10)

# Heuristic labellers over the counts below: good if the first condition holds, bad if the
# second does, otherwise no judgement. Most can only tell bad texts.
LABELLERS = {
    "length": (None, "n_words < 3"),
    "variety": ("n_distinct >= 0.5 * n_words", "n_distinct < 0.3 * n_words"),
    "symbols": (None, "n_symbols > 0.3 * n_words"),
    "capitals": (None, "n_capitals > 0.4 * n_chars"),
    "function_words": ("n_stop_words >= 4", "n_stop_words < 2 AND n_words >= 20"),
    "exclamations": (None, "n_exclamations > 0.3 * n_words"),
}


def judgements(text: Column) -> Column:
    """Struct with each labeller's vote: 1 good, 0 bad, -1 none. NULL counts as the empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")

    def count(kind: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, kind, ""))

    def of_words(found: Column) -> Column:
        distinct = F.array_distinct(found)
        return F.struct(F.size(found).alias("n_words"), F.size(distinct).alias("n_distinct"),
                        F.size(F.array_intersect(distinct, F.array(*map(F.lit, STOP_WORDS)))).alias("n_stop_words"))

    counts = F.transform(F.array(words), lambda found: F.struct(
        of_words(found).alias("w"), F.length(text).alias("n_chars"), count(f"{SYMBOLS}+").alias("n_symbols"),
        count("[A-Z]+").alias("n_capitals"), count("!+").alias("n_exclamations")))

    def votes(c: Column) -> Column:
        names = {n: c["w"][n] for n in ("n_words", "n_distinct", "n_stop_words")} | {
            n: c[n] for n in ("n_chars", "n_symbols", "n_capitals", "n_exclamations")}
        return F.struct(*[F.when(_test(good, names), 1).when(_test(bad, names), 0).otherwise(-1).alias(name)
                          for name, (good, bad) in LABELLERS.items()])

    return F.element_at(F.transform(counts, votes), 1)


def _test(condition: str | None, names: dict[str, Column]) -> Column:
    """A labeller's condition ("a >= 2 * b AND ...") as a column over named counts; None never holds."""
    if condition is None:
        return F.lit(False)
    out = F.lit(True)
    for part in condition.split(" AND "):
        left, sign, *right = part.split()
        limit = float(right[0]) * names[right[2]] if len(right) == 3 else F.lit(float(right[0]))
        value = names[left]
        out = out & {"<": value < limit, ">": value > limit, ">=": value >= limit}[sign]
    return out


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (rows of 1, 0 and -1) with their counts.

    Returns the probability that a text with each pattern is good, and how often each
    labeller is right when it judges good and when it judges bad texts. Passing over a text
    counts as an outcome of its own, as some labellers only speak up about bad ones. Starts
    from the majority of the votes.
    """
    cast = votes >= 0
    good = np.where(cast.any(axis=1), (votes * cast).sum(axis=1) / np.maximum(cast.sum(axis=1), 1), 0.9)
    outcomes = np.stack([votes == v for v in (1, 0, -1)], axis=2)
    for _ in range(rounds):
        sides = [((outcomes * w[:, None, None]).sum(axis=0) + 0.1) / (w.sum() + 0.3) for w in (counts * good, counts * (1 - good))]
        share = np.clip((counts * good).sum() / counts.sum(), 1e-6, 1 - 1e-6)
        odds = np.log(share / (1 - share)) + (outcomes * np.log(sides[0] / sides[1])).sum(axis=(1, 2))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    right = np.stack([side[:, k] / (side[:, 0] + side[:, 1]) for k, side in enumerate(sides)], axis=1)
    return good, right


def features_of(text: str | None) -> list[int]:
    """Hashed features: the shapes of a text's words by share, its length and its variety.

    A shape keeps signs and writes letters as X or x; equal characters in a row count once.
    """
    words = text.split() if text else []
    distinct = set(words)
    shapes: dict[str, int] = {}
    for word in distinct:
        shape = RUNS.sub(r"\1", word.translate(SHAPES))
        shapes[shape] = shapes.get(shape, 0) + 1
    found = [f"length {min(len(words), 1 << 20).bit_length()}", f"variety {10 * len(distinct) // max(len(words), 1)}"]
    found += [f"shape {shape} {10 * n // len(distinct)}" for shape, n in shapes.items() if 20 * n >= len(distinct)]
    return [zlib.crc32(f.encode("utf-8", "replace")) % COLUMNS for f in found]


@dataclass(frozen=True)
class QualityModel:
    """``coefficients`` by hashed feature, with the labellers' estimated accuracies."""

    coefficients: np.ndarray
    intercept: float
    accuracies: dict[str, tuple[float, float]]


def fit_quality(docs: DataFrame, text_col: str = "text", sample_rows: int = 6000, penalty: float = 1e-5) -> QualityModel:
    """Learns from the heuristics' votes over all rows of ``docs``; no labels are read.

    The accuracies use the vote counts of the whole table. The linear model is fitted on at
    most ``sample_rows`` rows, picked by hash of the text. An empty table gives the score 0.5.
    """
    names = list(LABELLERS)
    judged = docs.select(F.col(text_col).alias("text"), judgements(F.col(text_col)).alias("votes"))
    patterns = judged.groupBy("votes").count().toPandas()
    if not len(patterns):
        return QualityModel(np.zeros(COLUMNS), 0.0, {})
    votes = np.array([tuple(v) for v in patterns["votes"]])
    good, accuracy = estimate_accuracies(votes, patterns["count"].to_numpy(float))
    by_votes = {tuple(v): g for v, g in zip(votes.tolist(), good)}

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(features_of)

    picked = docs.select(F.col(text_col).alias("text"), F.xxhash64(F.col(text_col), F.lit("sample")).alias("draw"))
    share = min(1.0, sample_rows / patterns["count"].sum())
    drawn = picked.where(F.pmod("draw", F.lit(1_000_000)) < int(1.2 * share * 1_000_000) + 1)
    rows = drawn.select("draw", judgements(F.col("text")).alias("votes"), features("text").alias("features")).orderBy("draw").limit(sample_rows).toPandas()
    if not len(rows):
        return QualityModel(np.zeros(COLUMNS), 0.0, {})
    target = np.array([by_votes[tuple(v)] for v in rows["votes"]])
    fitted = fit_logistic([Counts.of(list(rows["features"]), COLUMNS)], np.ones(COLUMNS), target, np.ones(len(rows)), penalty, 300)
    return QualityModel(*fitted, {n: tuple(a) for n, a in zip(names, accuracy.tolist())})


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is good; NULL scores like the empty text."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        sums = np.array([model.coefficients[features_of(t)].sum() for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums + model.intercept, -500, 500))))

    return of(text)
