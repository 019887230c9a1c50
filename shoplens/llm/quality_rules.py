"""Rule-based quality filter: a threshold table compiled into one Spark projection.

Each row of the table names a measure of a text and the range a good text stays in. The
measures are built-in column expressions (no user functions), so the whole filter is one
projection over the scan, without a shuffle, whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"
# Frequent short function words of English, French, German and Spanish.
STOP_WORDS = ("the of and to in a is that for it on with "
              "le la les de et un une est en du que pour "
              "der die das und ist von zu den mit ein eine nicht "
              "el los las y por con del se al no su").split()


@dataclass(frozen=True)
class Rule:
    """A text fails when ``measure``, divided by ``per`` if given, lies outside the limits."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


# The two base rules of length and repetition, which a text must pass whatever else holds.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_windows", "n_repeat_words", "n_words", at_most=0.5),
)
RULES = (
    Rule("word_length", "word_chars", "n_words", at_least=2, at_most=15),
    Rule("symbols", "n_symbols", "n_words", at_most=0.3),
    Rule("no_stop_words", "n_stop_words", at_least=2),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _covered_words(windows: Column) -> Column:
    """Words inside 3-word windows that occur more than once; ``windows`` holds a hash per start."""

    def repeated(pairs: Column) -> Column:
        # Pairs (hash, start) are sorted, so equal windows are neighbours.
        same = F.filter(pairs, lambda p, i: (p["h"] == F.get(pairs, i - 1)["h"]) | (p["h"] == F.get(pairs, i + 1)["h"]))
        return F.sort_array(F.transform(same, lambda p: p["at"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        _let(_let(pairs, repeated), covered))


def measures(text: Column) -> Column:
    """Struct of counts of a text (NULL counts as empty) that rules can use.

    Words are the stretches between ASCII white space. ``n_repeat_words`` counts the words
    inside 3-word windows found twice or more in the text, the first occurrence included.
    Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))

    def window_hashes(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
                           lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def of_words(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.size(F.array_intersect(F.transform(found, F.lower), F.array(*map(F.lit, STOP_WORDS)))).alias("n_stop_words"),
            _let(_let(F.transform(found, lambda w: F.xxhash64(w)), window_hashes), _covered_words).alias("n_repeat_words"))

    def of_lines(found: Column) -> Column:
        return F.struct(F.size(found).cast("long").alias("n_lines"),
                        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"))

    def count(kind: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, kind, ""))).cast("long")

    parts = F.struct(count(f"[^{SPACE}]+").alias("word_chars"), count(f"{SYMBOLS}+").alias("n_symbols"),
                     _let(words, of_words).alias("words"), _let(lines, of_lines).alias("lines"))
    return _let(parts, lambda p: F.struct(
        p["words"]["n_words"].alias("n_words"), p["word_chars"].alias("word_chars"), p["n_symbols"].alias("n_symbols"),
        p["lines"]["n_lines"].alias("n_lines"), p["lines"]["n_dup_lines"].alias("n_dup_lines"),
        p["words"]["n_repeat_words"].alias("n_repeat_words"), p["words"]["n_stop_words"].alias("n_stop_words")))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")


def _broken(counts: Column, rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that the counts break. A share of nothing breaks none."""
    tests = []
    for rule in rules:
        value = F.try_divide(counts[rule.measure], counts[rule.per]) if rule.per else counts[rule.measure]
        low = value < rule.at_least if rule.at_least is not None else F.lit(False)
        high = value > rule.at_most if rule.at_most is not None else F.lit(False)
        tests.append(F.when(low | high, F.lit(rule.name)))
    return F.array_compact(F.array(*tests))


def apply_rules(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                base_rules: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """``docs`` with a struct column ``quality``: the measures, the names of broken rules,
    ``base_failed`` and ``kept``.

    One row per input row, repeated rows included; NULL and empty texts have no words and
    fail the length rule. An existing column ``quality`` is replaced. The column is a single
    expression, so a filter on ``quality.kept`` computes the measures once.
    """
    broken = _let(measures(F.col(text_col)), lambda c: F.struct(
        c.alias("counts"), _broken(c, base_rules).alias("base"), _broken(c, rules).alias("more")))
    return docs.withColumn("quality", _let(broken, lambda b: F.struct(
        *[b["counts"][m].alias(m) for m in MEASURES], F.concat(b["base"], b["more"]).alias("broken"),
        (F.size(b["base"]) > 0).alias("base_failed"), (F.size(b["base"]) + F.size(b["more"]) == 0).alias("kept"))))
