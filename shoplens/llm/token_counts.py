"""Exact token counts of every prefix of a text, by dynamic programming over prefixes.

With byte-pair encoding a text's tokens can be read off its prefixes: the encoding of a
prefix is the encoding of a shorter prefix plus one last token. Which token is last is found
by going through the vocabulary entries that end the prefix, longest first, and taking the one that may
follow the shorter prefix's own last token; two tokens may stand side by side exactly when
encoding their joined text gives the same two tokens. The count of each prefix is then one
more than that of the shorter prefix.

The counts answer truncation and budget questions by lookup: how many tokens a cut text has
(``tokens_at``), and the longest prefix within a budget (``longest_prefix``), without encoding
anything again. They are stored as the change from each prefix to the next, one ASCII character
per character of the text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.units import UnitCache

SPACE = "▁"  # how the vocabulary writes a space
# Letters with the spaces before them, other characters with theirs, or spaces alone. No
# vocabulary entry reaches from one such unit into the next, so texts fall apart there.
LETTER = r"[^\W\d_²³¹]"
NO_CHANGE = 64  # code of the character that stands for an unchanged count
UNIT = re.compile(f"{SPACE}*(?:{LETTER}+|(?:(?!{LETTER})[^{SPACE}])+)|{SPACE}+")


class PrefixCounter:
    """Token counts of prefixes for a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        if any(UNIT.match(piece).end() < len(piece) for piece in self.rank):
            raise ValueError("the vocabulary has entries that reach across units of letters, signs and spaces")
        self.tokens = ahocorasick.Automaton()
        for piece in self.rank:
            self.tokens.add_word(piece, piece)
        self.tokens.make_automaton()
        self._pairs = UnitCache(self._fits)
        self._steps = UnitCache(self._unit_steps)

    def _merge(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text: join the best-ranked pair, leftmost first."""
        parts, rank = list(text), self.rank
        while joined := [rank[a + b] for a, b in zip(parts, parts[1:]) if a + b in rank]:
            best = min(joined)
            at = next(i for i in range(len(parts) - 1) if rank.get(parts[i] + parts[i + 1]) == best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, pair: tuple[str, str]) -> bool:
        return self._merge(pair[0] + pair[1]) == list(pair)

    def _unit_steps(self, unit: str) -> bytes:
        """How the token count changes with each character of a unit, one code each."""
        counts, last, done = [0] * (len(unit) + 1), [""] * (len(unit) + 1), 0

        def spell_out(until: int) -> None:
            """Characters that end no vocabulary entry are written as their UTF-8 bytes, one token each."""
            for end in range(done + 1, until + 1):
                last[end] = unit[end - 1]
                counts[end] = counts[end - 1] + len(last[end].encode("utf-8"))

        # Tokens that may end each prefix, longest first; exactly one may follow the prefix before it.
        for at, token in self.tokens.iter(unit):
            if at < done:
                continue
            if at > done:
                spell_out(at)
                done = at
            start = at + 1 - len(token)
            if not start or self._pairs[last[start], token]:
                done = at + 1
                counts[done], last[done] = counts[start] + 1, token
        spell_out(len(unit))
        return bytes(NO_CHANGE + b - a for a, b in pairwise(counts))

    def steps(self, text: str | None) -> bytes:
        """The change in tokens from each prefix of ``text`` to the next, up to the whole text."""
        if not text:
            return b""
        units = UNIT.findall(SPACE + text.replace(" ", SPACE))
        steps = b"".join(map(self._steps.__getitem__, units))
        # The model puts a space before the text; its step joins that of the first character.
        return bytes([steps[0] + steps[1] - NO_CHANGE]) + steps[2:]


def _counts(steps: str | bytes) -> np.ndarray:
    """Tokens of every prefix, from the changes."""
    codes = np.frombuffer(steps.encode("ascii") if isinstance(steps, str) else steps, np.uint8)
    return np.cumsum(codes.astype(np.int64) - NO_CHANGE)


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PrefixCounter:
    return PrefixCounter(model_file)


def prefix_counts(text: Column, model_file: str | None = None) -> Column:
    """Struct with ``n_tokens``, the tokens of the whole text, and ``steps``, from which
    ``tokens_at`` and ``longest_prefix`` read those of its prefixes.

    NULL and empty texts have no tokens. ``model_file`` must be readable on every executor; by
    default it is the 32k piece model in the folder ``TOKENIZER_DIR``.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.arrow_udf("struct<n_tokens:long,steps:string>")
    def of(texts: pa.Array) -> pa.Array:
        counter = _counter(path)
        steps = [counter.steps(t.as_py()) for t in texts]
        totals = [int(np.frombuffer(s, np.uint8).sum(dtype=np.int64)) - NO_CHANGE * len(s) for s in steps]
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(steps, pa.binary()).cast(pa.string())], ["n_tokens", "steps"])

    return of(text)


def tokens_at(counts: Column, characters: int) -> Column:
    """Tokens of the first ``characters`` characters of the text that ``counts`` describes."""
    steps = F.substring(counts["steps"], 1, characters)

    @F.pandas_udf("long")
    def total(found: pd.Series) -> pd.Series:
        return found.map(lambda s: int(_counts(s)[-1]) if s else 0).astype("int64")

    return total(steps)


def longest_prefix(counts: Column, budget: int) -> Column:
    """Most characters that can be kept with at most ``budget`` tokens."""

    @F.pandas_udf("long")
    def last(found: pd.Series) -> pd.Series:
        return found.map(lambda s: int(max(np.flatnonzero(_counts(s) <= budget), default=-1)) + 1).astype("int64")

    return last(counts["steps"])


def count_tokens(docs: DataFrame, text_col: str = "text", model_file: str | None = None) -> DataFrame:
    """``docs`` with ``token_counts``: the token counts of all prefixes of each text.

    One row per input row; an existing column ``token_counts`` is replaced.
    """
    return docs.withColumn("token_counts", prefix_counts(F.col(text_col), model_file))
