"""Remove passages of 13 or more words that already stood in an earlier text.

Reference passages are kept as suffix automata; a text is streamed through them
for its matching statistics, the longest match that ends at each word, and every
word of a match that is long enough is removed.

The earlier texts are a whole corpus, too large for automata that are broadcast.
So each text gets an automaton of just the passages it may share:

1. An exact copy of an earlier text goes whole, if it has 13 words. Only the first
   text of each group of copies takes part in what follows.
2. Each window of 13 words is stood for by the least hash of its six-word runs.
   Only windows whose least run stands in several texts can be repeated.
3. Those windows' hashes tell the first text, and the place in it, of each.
4. The first texts' passages travel to the texts that repeat them, which build
   their automaton and are streamed through it.

"Earlier" means a smaller key. Texts with a null key neither lose words nor stand
for others; null texts have no words. Rows that share a key count as one text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from velotide.llm.words import grams, split_words, text_blocks

WINDOW = 13
RUN = 6
LONGS = ArrayType(LongType())
PLACED = ArrayType(StructType([StructField("at", IntegerType()), StructField("window", LongType())]))
KEPT = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                   StructField("kept", StringType())])


def _windows(texts: pa.Array):
    """Blocks of texts: each window's hash and the least hash of its runs, and
    where each text's windows begin."""
    for data, offsets in text_blocks(texts):
        words = split_words(data, offsets)
        hashes = words.hashes()
        windows, starts = grams(hashes, words.bounds, WINDOW)
        least, begin = grams(hashes, words.bounds, RUN)
        span, wide = 1, WINDOW - RUN + 1
        while span < wide:  # the least of 1, 2, 4, ... runs from each one on
            step = min(span, wide - span)
            least = np.minimum(least, np.concatenate([least[step:], least[-1:].repeat(step)])[: len(least)])
            span += step
        counts = np.diff(starts)
        at = np.arange(starts[-1]) + np.repeat(begin[:-1] - starts[:-1], counts)
        yield windows, least[at], starts


@F.arrow_udf(LONGS)
def _least_runs(texts: pa.Array) -> pa.Array:
    """Each text's least runs, without repeats of the one before."""
    found, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, least, starts in _windows(texts):
        new = np.ones(len(least), bool)
        new[1:] = least[1:] != least[:-1]
        new[starts[:-1][np.diff(starts) > 0]] = True
        total = np.concatenate([[0], np.cumsum(new)])
        found.append(least[new])
        counts.append(np.diff(total[starts]))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                                    pa.array(np.concatenate(found).view(np.int64)))


@F.arrow_udf(PLACED)
def _candidates(texts: pa.Array, shared: pa.Array) -> pa.Array:
    """The places and hashes of the windows whose least run is among ``shared``."""
    places, hashes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [0]
    text = 0
    for windows, least, starts in _windows(texts):
        for a, b in zip(starts, starts[1:]):
            at = np.flatnonzero(np.isin(least[a:b], shared[text].values.to_numpy().view(np.uint64)))
            places.append(at)
            hashes.append(windows[a + at])
            counts.append(len(at))
            text += 1
    rows = pa.StructArray.from_arrays([pa.array(np.concatenate(places), pa.int32()),
                                       pa.array(np.concatenate(hashes).view(np.int64))], ["at", "window"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), rows)


@F.arrow_udf(LONGS)
def _passages(texts: pa.Array, windows: pa.Array) -> pa.Array:
    """The words' hashes of the windows that begin at the given places; 0 ends
    each stretch of words."""
    found, text = [], 0
    for data, offsets in text_blocks(texts):
        words = split_words(data, offsets)
        hashes = words.hashes()
        for a, b in zip(words.bounds, words.bounds[1:]):
            change = np.zeros(b - a + WINDOW + 1, np.int64)
            at = windows[text].values.to_numpy()
            at = at[at < b - a]
            np.add.at(change, at, 1)
            np.add.at(change, at + WINDOW, -1)
            inside = np.cumsum(change)[: b - a] > 0
            ends = inside & ~np.append(inside[1:], False)
            own = np.where(inside, hashes[a:b], np.uint64(0))
            gaps = np.insert(own[inside], np.cumsum(inside)[ends], 0)
            found.append(gaps.view(np.int64))
            text += 1
    return pa.array(found, pa.list_(pa.int64()))


class SuffixAutomaton:
    """All runs of some words, as states reached word by word."""

    def __init__(self, words: list[int]) -> None:
        self.after: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        last = 0
        for place, word in enumerate(words):
            word = word or -place - 1 << 64  # an end of a stretch is like no word
            last = self._extend(last, word)

    def _extend(self, last: int, word: int) -> int:
        after, link, length = self.after, self.link, self.length
        state = len(after)
        after.append({})
        link.append(0)
        length.append(length[last] + 1)
        while last >= 0 and word not in after[last]:
            after[last][word] = state
            last = link[last]
        if last >= 0:
            near = after[last][word]
            if length[near] != length[last] + 1:
                copy = len(after)
                after.append(dict(after[near]))
                link.append(link[near])
                length.append(length[last] + 1)
                link[near] = copy
                while last >= 0 and after[last].get(word) == near:
                    after[last][word] = copy
                    last = link[last]
                near = copy
            link[state] = near
        return state

    def matches(self, words: list[int]) -> list[int]:
        """How many words, up to each place, form the longest run that is known."""
        state = matched = 0
        found = []
        for word in words:
            while state and word not in self.after[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.after[state]:
                state = self.after[state][word]
                matched += 1
            found.append(matched)
        return found


@F.arrow_udf(KEPT)
def _without(texts: pa.Array, references: pa.Array, original: pa.Array) -> pa.Array:
    """The number of words, how many go (those in reference passages, or all that an
    exact copy has), and the rest."""
    totals, removed, kept, text = [], [], [], 0
    for data, offsets in text_blocks(texts):
        words = split_words(data, offsets)
        hashes, keep = words.hashes().view(np.int64), np.ones(len(words.first), bool)
        for a, b in zip(words.bounds, words.bounds[1:]):
            if len(passages := references[text].values if references[text].is_valid else ()):
                matched = np.array(SuffixAutomaton(passages.to_pylist()).matches(hashes[a:b].tolist()))
                ends = np.flatnonzero(matched >= WINDOW)
                change = np.zeros(b - a + 1, np.int64)
                np.add.at(change, ends + 1 - matched[ends], 1)
                np.add.at(change, ends + 1, -1)
                keep[a:b] = np.cumsum(change)[:-1] == 0
            elif b - a >= WINDOW and not original[text].as_py():
                keep[a:b] = False
            text += 1
        # Keep each word's bytes and, between words of a text, one byte as a space.
        data = np.append(data, np.uint8(0))
        first, end = words.first[keep], words.end[keep]
        owner = np.repeat(np.arange(len(offsets) - 1), words.counts())[keep]
        follows = np.append(owner[1:] == owner[:-1], False)[: len(owner)]
        data[end[follows]] = 0x20
        change = np.zeros(len(data) + 1, np.int8)
        change[first] += 1
        np.add.at(change, end + follows, -1)
        mask = np.cumsum(change[:-1], dtype=np.int8) > 0
        place = np.concatenate([[0], np.cumsum(mask)])
        ends = place[offsets]
        body = data[mask].tobytes()
        kept += [body[x:y].decode() for x, y in zip(ends, ends[1:])]
        totals.append(words.counts())
        removed.append(words.counts() - np.bincount(owner, minlength=len(offsets) - 1))
    join = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))
    return pa.StructArray.from_arrays([join(totals), join(removed), pa.array(kept, pa.string())],
                                      ["n_words", "n_removed", "kept"])


def remove_repeated_passages(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``n_words``, ``n_removed`` and ``kept``, the other words
    joined by one space."""
    rows = texts.select(F.col(key).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    named = rows.where("row is not null")
    firsts = named.groupBy(F.unhex(F.sha2("text", 256)).alias("digest")).agg(F.min("row").alias("row")).select("row").distinct()
    # One shuffle of the texts serves all joins.
    placed = named.repartition("row").join(firsts.withColumn("first", F.lit(True)), "row", "left").withColumn(
        "first", F.coalesce("first", F.lit(False)))
    originals = placed.where("first").select("row", "text")
    runs = originals.select("row", F.explode(_least_runs("text")).alias("run")).repartition("run")
    several = runs.groupBy("run").agg(F.min("row").alias("a"), F.max("row").alias("b")).where("a < b").select("run")
    shared = runs.join(several.hint("shuffle_hash"), "run").groupBy("row").agg(F.collect_set("run").alias("shared"))
    windows = originals.join(shared, "row").select("row", F.inline(_candidates("text", "shared")))
    earliest = F.first(F.struct("row", "at")).over(Window.partitionBy("window").orderBy("row", "at"))
    repeats = (windows.select("row", earliest.alias("from")).where("from.row < row")
               .groupBy("row", F.col("from.row").alias("source")).agg(F.collect_set("from.at").alias("places")))
    references = (repeats.withColumnRenamed("row", "repeated_in").join(originals, F.col("source") == F.col("row"))
                  .select("repeated_in", _passages("text", "places").alias("words"))
                  .groupBy("repeated_in").agg(F.flatten(F.collect_list("words")).alias("references")))
    known = placed.join(references, F.col("row") == F.col("repeated_in"), "left").select("row", "text", "references", "first")
    nameless = rows.where("row is null").select("row", "text", F.lit(None).cast(LONGS).alias("references"), F.lit(True).alias("first"))
    return (known.unionByName(nameless).select("row", _without("text", "references", "first").alias("r"))
            .select(F.col("row").alias(key), "r.*"))
