"""Remove passages of three or more lines that already stood in an earlier text.

Every window of three consecutive lines is hashed. A window's first occurrence
is the one with the smallest key, then the smallest place in the text; the lines
of all other occurrences are removed, overlapping windows together. Windows of
blank lines alone don't count, and texts of fewer than three lines have none.

Rows with both the same key and the same text count as one text. A null key
comes before all others; a null text stays null. Column names that begin with two
underscores are reserved.

Everything runs as DataFrame functions, on texts of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def _without(text: Column, starts: Column) -> Column:
    """The text without the lines of the windows that begin at ``starts``.

    In order, each window ends after the one before it, so what stays are the
    slices between neighbouring windows. That takes one pass over the lines.
    """
    def between(x: Column, i: Column) -> Column:
        begin = F.coalesce(F.get(x["starts"], i - 1) + WINDOW, F.lit(0))
        end = F.coalesce(F.get(x["starts"], i), F.size(x["lines"]))
        return F.slice(x["lines"], begin + 1, F.greatest(end - begin, F.lit(0)))

    # An array of one struct, so that the text is split once and not for every slice.
    whole = F.array(F.struct(F.split(text, "\n").alias("lines"), F.array_sort(starts).alias("starts")))
    kept = F.transform(whole, lambda x: F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(x["starts"])), lambda i: between(x, i))))
    return F.array_join(F.flatten(kept), "\n")


def later_windows(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text that repeats earlier lines: its key, the hash of its text, and the
    places of the repeated windows."""
    lines = texts.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text_hash"),
                         F.split(F.col(text), "\n").alias("lines")).where(F.size("lines") >= WINDOW)
    # Two hashes make 128 bits, so that different windows don't meet by chance.
    windows = lines.select("key", "text_hash", F.explode(F.expr(f"""
        filter(transform(sequence(0, size(lines) - {WINDOW}), i -> named_struct(
            'at', i, 'a', xxhash64(slice(lines, i + 1, {WINDOW})), 'b', xxhash64(1, slice(lines, i + 1, {WINDOW})),
            'blank', trim(concat_ws('', slice(lines, i + 1, {WINDOW}))) = '')), w -> not w.blank)""")).alias("w"))
    windows = windows.select("key", "text_hash", "w.at", "w.a", "w.b")
    first = (windows.groupBy("a", "b")
             .agg(F.min(F.struct("key", "text_hash", "at")).alias("first"),
                  F.max(F.struct("key", "text_hash", "at")).alias("last"))
             .where("first <> last or (first.key is null and last.key is not null)"))
    is_first = (F.col("key").eqNullSafe(F.col("first.key")) & (F.col("text_hash") == F.col("first.text_hash"))
                & (F.col("at") == F.col("first.at")))
    return (windows.join(first, ["a", "b"]).where(~is_first)
            .groupBy("key", "text_hash").agg(F.collect_set("at").alias("starts")))


def remove_repeated_lines(texts: DataFrame, key: str = "doc_id", text: str = "text",
                          removed: str | None = None) -> DataFrame:
    """The same rows and columns, with shortened texts. ``removed`` names an
    optional extra column for the number of repeated windows of each text."""
    found = later_windows(texts, key, text).select(
        F.col("key").alias("__key"), F.col("text_hash").alias("__hash"), F.col("starts").alias("__starts"))
    joined = texts.join(found, F.col(key).eqNullSafe(F.col("__key"))
                        & (F.xxhash64(F.col(text)) == F.col("__hash")), "left")
    shorter = F.when(F.col("__starts").isNotNull(), _without(F.col(text), F.col("__starts"))).otherwise(F.col(text))
    columns = [shorter.alias(c) if c.lower() == text.lower() else F.col(f"`{c}`")
               for c in texts.columns if removed is None or c.lower() != removed.lower()]
    if removed:
        columns.append(F.coalesce(F.size("__starts"), F.lit(0)).alias(removed))
    return joined.select(columns)
