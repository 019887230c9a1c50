"""Repeated passages removed by winnowing over the line hashes of every document.

A line is a stretch of text up to a line break, the end of a sentence or the end of a clause. From
each line the shortest run of lines with ``RUN_CHARS`` characters is hashed, and of all runs that
begin within as many characters the one with the smallest hash is selected. This window is
measured in characters, so a long line fills one alone. Any passage that two documents share
holds a whole window and its run if it is as long as both together; both documents then select the
same run in it, whatever surrounds the passage.

Runs are selected where a document is read, so its text is not moved for that. Only selected runs
are shuffled, once, and compared with their first occurrence. A match is extended over the
neighbouring lines that agree on both sides, and the lines of the later copy are deleted.

All copies of one run are sorted in one task, which can spill them and passes over them once.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The first group looks at one character only, as most places in a text end no line.
LINE_END = (r"(?<=[ \n、-？])(?:(?<=[.!?,;:|0-9dgkmpuyz] )(?!\s)(?:(?<=[.!?] )"
            r"|(?<=[,;:|] )(?<=[^.!?,;:|\n]{30}..)"  # a clause ends a line if it is long enough
            r"|(?<=[^.!?,;:|\n]{80}))"  # far from any sign, some word endings do
            r"|(?<=\n)(?![\r\n])|(?<=[。，、！？；]))")
WHITE_SPACE = (" \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
SIGNS = ".!?,;:|。，、！？；"
RUN_CHARS = 60
SHORT_LINE = 8  # shorter lines count as that long, so that lists of short lines have runs, too
# Matches grow by up to six lines on each side. The hashes of three share a number, 21 bits each.
NEIGHBOURS = 3
DIGEST_BITS = 21


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents by id and text: rows equal in both are one document here."""
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("twin"), F.col(text_col).alias("text"))


def _size(line: Column) -> Column:
    """A line's length in a run. A part cut from a long line counts a quarter, as phrases repeat
    more easily than sentences."""
    whole = F.endswith(line, F.lit("\n")) | F.substring(F.rtrim(line), -1, 1).isin(*SIGNS)
    return F.greatest(F.when(whole, F.length(line)).otherwise(F.floor(F.length(line) / 4)).cast("int"), F.lit(SHORT_LINE))


def _digests(hashes: list[Column]) -> Column:
    """The low bits of several line hashes in one number, the nearest line lowest."""
    low = [F.shiftleft(F.coalesce(h, F.lit(0)).bitwiseAND((1 << DIGEST_BITS) - 1), k * DIGEST_BITS) for k, h in enumerate(hashes)]
    return reduce(Column.bitwiseOR, low)


def _neighbours(side: str, nearest: Column, step: int) -> list[Column]:
    """Digests of the nearest lines on one side and of those beyond them."""
    lines = [F.get("hashes", nearest + k * step) for k in range(2 * NEIGHBOURS)]
    return [_digests(lines[:NEIGHBOURS]).alias(f"near_{side}"), _digests(lines[NEIGHBOURS:]).alias(f"far_{side}")]


def _nth(n: Column, values: Iterable[Column]) -> Column:
    """The value with number ``n``, from 1; the others are not computed."""
    return F.coalesce(*[F.when(n == k, value) for k, value in enumerate(values, 1)])


def selected_runs(docs: DataFrame) -> DataFrame:
    """(id, twin, run, at, n, near_before, far_before, near_after, far_after): the selected runs of every
    document (id, twin, text), with their first line, their number of lines, and digests of the lines around them."""
    def following(array: str, at: Column) -> list[Column]:
        return [F.get(array, at + k) for k in range(-(-RUN_CHARS // SHORT_LINE))]

    def length(at: Column) -> Column:  # NULL if the text ends before the run is long enough
        return F.coalesce(*[F.when(total >= RUN_CHARS, n) for n, total in enumerate(accumulate(following("sizes", at)), 1)])

    def run(n: Column, at: Column) -> Column:
        # The sum of the hashes' high bits stands for a run's lines; it cannot overflow.
        total = _nth(n, accumulate(F.shiftright(h, 20) for h in following("hashes", at)))
        return F.when(n.isNotNull(), F.struct(total.alias("run"), at.alias("at")))

    def least(n: Column, at: Column) -> Column:
        ahead = list(accumulate(following("runs", at), F.least))
        return _nth(F.coalesce(n, F.lit(len(ahead))), ahead)["at"]

    def described(at: Column) -> Column:
        n = F.get("lengths", at)
        return F.struct(F.get("runs", at)["run"].alias("run"), at.alias("at"), n.alias("n"),
                        *_neighbours("before", at - 1, -1), *_neighbours("after", at + n, 1))

    lines = docs.select("id", "twin", F.split("text", LINE_END).alias("lines"))
    hashed = lines.select("id", "twin", F.transform("lines", lambda line: F.xxhash64(F.trim(line, F.lit(WHITE_SPACE)))).alias("hashes"),
                          F.transform("lines", _size).alias("sizes"))
    measured = hashed.select("id", "twin", "hashes", F.transform("sizes", lambda _, at: length(at)).alias("lengths"))
    runs = measured.select("*", F.transform("lengths", run).alias("runs"))
    selected = runs.select("*", F.array_compact(F.array_distinct(F.transform("lengths", least))).alias("selected"))
    # Without "outer" Spark would do all this twice, to leave out documents without runs first.
    return (selected.select("id", "twin", F.explode_outer(F.transform("selected", described)).alias("found"))
            .where("found IS NOT NULL").select("id", "twin", "found.*"))


def _agreeing(side: str) -> Column:
    """How many lines on one side agree with those of the first occurrence, counted from the nearest."""
    def count(part: str) -> Column:
        differing = F.col(f"{part}_{side}").bitwiseXOR(F.col(f"first.{part}_{side}"))
        return F.coalesce(*[F.when(differing.bitwiseAND((1 << (k + 1) * DIGEST_BITS) - 1) != 0, k) for k in range(NEIGHBOURS)], F.lit(NEIGHBOURS))

    return count("near") + F.when(count("near") == NEIGHBOURS, count("far")).otherwise(0)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, twin, lines): for documents with lines to delete, their positions from 0."""
    runs = selected_runs(_keyed(docs, id_col, text_col))
    place = ["id", "twin", "at"]
    earlier = Window.partitionBy("run").orderBy(*place).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.first(F.struct(*[c for c in runs.columns if c != "run"])).over(earlier)
    later = runs.withColumn("first", first).where((F.struct(*place) > F.struct("first.id", "first.twin", "first.at")) & (F.col("n") == F.col("first.n")))
    same = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("twin") == F.col("first.twin"))
    start, end = F.col("at") - _agreeing("before"), F.col("at") + F.col("n") - 1 + _agreeing("after")
    # Within one document a copy may touch its original, whose own lines stay.
    start = F.greatest(F.when(same, F.greatest(start, F.col("first.at") + F.col("n"))).otherwise(start), F.lit(0))
    return (later.select("id", "twin", start.alias("start"), end.alias("end")).where("start <= end")
            .repartition("id", "twin").groupBy("id", "twin").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("start", "end")))).alias("lines")))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from the text, and with the new
    column ``removed_lines``.

    Documents are ordered by id (NULL first), then by a hash of the text; within a document the
    first copy stays. Rows equal in id and text count as one document and come out alike. Every
    input row is returned, also when no text is left. NULL texts stay NULL.
    """
    gone = repeated_lines(docs, id_col, text_col).hint("shuffle_hash")  # the smaller side, so that texts need no sorting
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"]).alias("row")
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("twin"), row)
    joined = keyed.join(gone, keyed["id"].eqNullSafe(gone["id"]) & (keyed["twin"] == gone["twin"]), "left").select("row", "lines")
    text = F.col("row")[text_col]
    kept = F.element_at(F.transform(F.array(F.split(text, LINE_END)), lambda ls: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(ls) - 1), "lines"), lambda i: F.get(ls, i)), "")), 1)
    new_text = F.when(F.col("lines").isNull(), text).otherwise(kept).alias(text_col)
    return joined.select(*[new_text if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"],
                         F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("removed_lines"))
