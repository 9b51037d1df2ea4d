"""Find the words of texts that also stand in benchmark items.

Texts are lower-cased (A-Z only) and cut into words of letters, digits and
characters beyond ASCII. An item's windows are its runs of 13 words; an item of
fewer words, but not none, is one window. The windows' hashes are a broadcast
set that each window of a text is looked up in; hits are then compared word by
word. Null texts have no words, null items no windows. Rows with both the same
key and the same text count as one text.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
BROADCAST_WINDOWS = 2_000_000  # more benchmark windows than this are joined by a shuffle
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """The normalised words of a text; none for null."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    folded = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), BETWEEN_WORDS), "")


def benchmark_windows(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Each different window with the ids of the items that have it."""
    words = items.select(F.col(key).cast("string").alias("item"), normal_words(F.col(text)).alias("words"))
    size = F.least(F.size("words"), F.lit(WINDOW_WORDS)).alias("size")
    windows = words.where(F.size("words") > 0).select("item", size, F.explode(F.expr(
        f"transform(sequence(1, greatest(size(words) - {WINDOW_WORDS - 1}, 1)), "
        f"i -> slice(words, i, {WINDOW_WORDS}))")).alias("window"))
    return windows.groupBy("window").agg(F.first("size").alias("size"), F.collect_set("item").alias("items")
                                         ).withColumn("hash", F.xxhash64("window"))


def benchmark_hits(texts: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   into: str = "benchmark") -> DataFrame:
    """The rows of ``texts`` with a struct in the column ``into``: ``n_words``;
    ``hit``, the places (from 1) of the words that lie in a benchmark window; and
    ``items``, the ids, as text, of the items with such windows, in order."""
    windows = benchmark_windows(items).persist()
    rows = windows.count()
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # 13 values at most
    known = F.broadcast(windows) if rows <= BROADCAST_WINDOWS else windows
    words = texts.select(F.col(key).alias("__key"), F.xxhash64(F.col(text)).alias("__hash"),
                         normal_words(F.col(text)).alias("words"))
    places = [f"if(size(words) < {n}, array(), transform(sequence(1, size(words) - {n - 1}), "
              f"i -> xxhash64(slice(words, i, {n}))))" for n in sizes] or ["cast(array() as array<bigint>)"]
    found = None
    for n, hashes in zip(sizes or [0], places):
        part = (words.select("__key", "__hash", F.posexplode(F.expr(hashes)).alias("at", "hash"))
                .join(known.where(F.col("size") == n), "hash")
                .select("__key", "__hash", F.struct((F.col("at") + 1).alias("start"), "size", "window", "items").alias("match")))
        found = part if found is None else found.unionByName(part)
    found = found.groupBy("__key", "__hash").agg(F.collect_set("match").alias("__matches"))
    joined = texts.withColumn("__text_hash", F.xxhash64(F.col(text))).join(
        found, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__text_hash") == F.col("__hash")), "left")
    kept = [F.col(f"`{c}`") for c in texts.columns if c.lower() != into.lower()]
    true = F.expr("filter(__matches, m -> slice(__words, m.start, m.size) = m.window)")
    hit = F.expr("array_distinct(flatten(transform(__true, m -> sequence(m.start, m.start + m.size - 1))))")
    named = F.expr("array_sort(array_distinct(flatten(__true.items)))")
    return (joined.select(*kept, "__matches", normal_words(F.col(text)).alias("__words"))
            .select(*kept, F.size("__words").alias("__n"), true.alias("__true"))
            .select(*kept, F.struct(F.col("__n").alias("n_words"),
                                    F.coalesce(hit, F.array().cast("array<int>")).alias("hit"),
                                    F.coalesce(named, F.array().cast("array<string>")).alias("items")).alias(into)))


def is_contaminated(benchmark: Column) -> Column:
    """Whether a twentieth or more of a text's words lie in benchmark windows."""
    hit = F.size(benchmark["hit"])
    return (hit > 0) & (20 * hit >= benchmark["n_words"])
