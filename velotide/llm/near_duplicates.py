"""Join near-duplicate texts by parity sketches of their word n-grams.

A text is the set of its different five-word shingles (of a shorter text, all its
words are the one shingle). Two texts are linked if their sets' Jaccard
similarity is at least 0.8. Then the sets differ in no more than a quarter of the
smaller one's size, D.

A text's parity sketch is a row of words; each shingle's hash is XORed into one
of them. The number of differing words is at most the number of differing
shingles, so of m words, linked texts have at least m - D in common. Each text
offers its D + 1 + E fullest words as join keys. As the order of words depends on
their content alone, linked texts meet in at least E + 1 keys. So each text can
do without its E most frequent keys, which come from passages that many texts
share, and still meets its partners. Texts are compared in bands of similar size,
within which m, D and E are fixed.

Texts that meet are first ruled out by a second, dense parity sketch, whose
Hamming distance is also at most the number of differing shingles, and then
verified on their whole sets. Not all pairs of a group meet: first, each member
meets the group's first and last set; then, in groups that these links leave
apart, its nearest set of each other component; and only what is still apart is
compared in full, in chunks. Equal sets are one node throughout.

Null texts and texts without words have an empty set and no links.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from velotide.llm.components import connected_components
from velotide.llm.words import LOWER_ASCII, grams, mix, split_words, text_blocks

SHINGLE_WORDS = 5
DENSE_WORDS = 16   # of 64 bits, in the sketch that all sets have
GROUP_CHUNK = 2_048
BROADCAST_ROWS = 1_000_000
LONGS = ArrayType(LongType())
SET_ROW = StructType([StructField("size", LongType()), StructField("node", LongType()), StructField("sketch", LONGS)])
OFFER = StructType([StructField("node", LongType()), StructField("keys", LONGS)])
BANDS = np.unique(np.ceil(1.6 ** np.arange(60)).astype(np.int64))  # where the size bands begin
DIFFERING = (BANDS[1:] - 1) // 4   # D of each band
SPARE = (DIFFERING + 1) // 4       # E of each band


def shingle_sets(texts: pa.Array):
    """Blocks of texts: their shingles' hashes without repeats, and each text's bounds."""
    for data, offsets in text_blocks(texts):
        words = split_words(data, offsets, fold=LOWER_ASCII)
        hashes, counts = words.hashes(), words.counts()
        found, starts = grams(hashes, words.bounds, SHINGLE_WORDS)
        owner = np.repeat(np.arange(len(counts)), np.diff(starts))
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
        whole = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            more = counts[short] > k
            whole[more] = mix(whole[more] + hashes[words.bounds[short[more]] + k])
        found, owner = np.concatenate([found, whole]), np.concatenate([owner, short])
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        yield found[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _xor(values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """XOR the values into the places ``at`` of a row of zeros."""
    out = np.zeros(size, np.uint64)
    np.bitwise_xor.at(out, at, values)
    return out


def set_hashes(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set's content: the node that stands for it."""
    size = np.diff(bounds)
    whole = _xor(mix(found + np.uint64(1)), np.repeat(np.arange(len(size)), size), len(size))
    return mix(whole + size.astype(np.uint64)).view(np.int64)


@F.arrow_udf(SET_ROW)
def _set_row(texts: pa.Array) -> pa.Array:
    """Each set's size, a hash of its content and its dense parity sketch."""
    sizes, nodes, sketches = [], [], []
    for found, bounds in shingle_sets(texts):
        size = np.diff(bounds)
        owner = np.repeat(np.arange(len(size)), size)
        sizes.append(size)
        nodes.append(set_hashes(found, bounds))
        place = found % np.uint64(64 * DENSE_WORDS)
        sketches.append(_xor(np.uint64(1) << (place % np.uint64(64)),
                             owner * DENSE_WORDS + (place // np.uint64(64)).astype(np.int64), len(size) * DENSE_WORDS))
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).view(np.int64)
    sketch = pa.array(join(sketches, np.uint64))
    return pa.StructArray.from_arrays(
        [pa.array(join(sizes, np.int64)), pa.array(join(nodes, np.int64)),
         pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * DENSE_WORDS), sketch)],
        ["size", "node", "sketch"])


def join_keys(found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The join keys of each set, and whose they are."""
    size = np.diff(bounds)
    own = np.searchsorted(BANDS, size, "right") - 1
    least = np.searchsorted(BANDS, -(-4 * size // 5), "right") - 1  # the band of its smallest partner
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for band, sets in ((own, np.flatnonzero(size > 0)), (least, np.flatnonzero((size > 0) & (least < own)))):
        offered = DIFFERING[band[sets]] + 1 + SPARE[band[sets]]
        width = offered + (DIFFERING[band[sets]] + 1) // 4  # words of the sketch
        base = np.concatenate([[0], np.cumsum(width)])
        member = np.repeat(np.arange(len(sets)), size[sets])
        values = found[np.arange(len(member)) + np.repeat(bounds[sets] - np.cumsum(size[sets]) + size[sets], size[sets])]
        word = base[member] + ((values >> np.uint64(40)) % width[member].astype(np.uint64)).astype(np.int64)
        sketch = _xor(mix(values), word, base[-1])
        filled = np.bincount(word, minlength=base[-1])
        owner = np.repeat(np.arange(len(sets)), width)
        order = np.lexsort((sketch, -filled, owner))  # the fullest words come first
        kept = order[np.arange(base[-1]) - base[owner] < offered[owner]]
        place = np.arange(base[-1]) - base[owner]
        own_band = band[sets][owner[kept]].astype(np.uint64)  # in the key's last six bits
        content = mix(sketch[kept] + mix(place[kept].astype(np.uint64) * np.uint64(64) + own_band))
        keys.append(content & ~np.uint64(63) | own_band)
        owners.append(sets[owner[kept]])
    return np.concatenate(keys), np.concatenate(owners)


@F.arrow_udf(OFFER)
def _offer(texts: pa.Array) -> pa.Array:
    """Each set's node and its join keys."""
    nodes, keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for found, bounds in shingle_sets(texts):
        own, owner = join_keys(found, bounds)
        keys.append(own[np.argsort(owner, kind="stable")])
        counts.append(np.bincount(owner, minlength=len(bounds) - 1))
        nodes.append(set_hashes(found, bounds))
    keys = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                                    pa.array(np.concatenate(keys).view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(nodes)), keys], ["node", "keys"])


@F.arrow_udf(LONGS)
def _shingles(texts: pa.Array) -> pa.Array:
    found, ends = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for hashes, bounds in shingle_sets(texts):
        found.append(hashes)
        ends.append(bounds[1:] + ends[-1][-1])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()),
                                    pa.array(np.concatenate(found).view(np.int64)))


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of nodes ``a`` and ``b`` whose whole sets are similar enough."""
    pairs = pairs.checkpoint()  # read twice below, and dear to find
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    rows = sets.groupBy("node").agg(F.min("row").alias("row")).join(wanted, "node").checkpoint()
    if rows.count() <= BROADCAST_ROWS:  # a few numbers each; saves a shuffle of all texts
        rows = F.broadcast(rows)
    whole = texts.join(rows, "row").select("node", _shingles("text").alias("shingles")).dropDuplicates(["node"])
    both = (pairs.join(whole.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(whole.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * common >= 80 * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _apart(a: str, b: str) -> Column:
    """The Hamming distance of two dense sketches."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def _possible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose sizes and dense sketches allow the similarity."""
    both = (pairs.join(nodes.toDF("a", "size_a", "sketch_a"), "a").join(nodes.toDF("b", "size_b", "sketch_b"), "b"))
    small = F.least("size_a", "size_b")
    return both.where((5 * small >= 4 * F.greatest("size_a", "size_b"))
                      & (4 * _apart("sketch_a", "sketch_b") <= small)).select("a", "b")


def _frequent_keys_left_out(offered: DataFrame) -> DataFrame:
    """``key`` and ``node`` of keys that several nodes offer, after each node has
    dropped its most frequent ones of each band."""
    ends = (offered.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"),
                                       F.count("*").alias("offers")).where("first <> last").select("key", "offers"))
    shared = offered.join(ends.hint("shuffle_hash"), "key").distinct()
    band = F.col("key").bitwiseAND(F.lit(63)).cast("int")
    spare = F.element_at(F.array(*map(F.lit, SPARE.tolist())), band + 1)
    order = Window.partitionBy("node", band).orderBy(F.desc("offers"), "key")
    return shared.withColumn("turn", F.row_number().over(order)).where(F.col("turn") > spare).select("key", "node")


def _close_pairs(members: pd.DataFrame, closest: bool) -> pd.DataFrame:
    """Pairs in some chunks of groups that are not linked yet and whose sizes and
    dense sketches allow the similarity; with ``closest``, only each member's
    nearest one in every other component."""
    found = [np.zeros((0, 2), np.int64)]
    for _, group in members.groupby(["key", "i", "j"], sort=False):
        sketch = np.stack(group["sketch"].to_numpy()).view(np.uint64)
        node, size, component, chunk, i, j = (group[c].to_numpy() for c in ("node", "size", "component", "chunk", "i", "j"))
        right = chunk == j
        for at in np.flatnonzero(chunk == i):
            small = np.minimum(size, size[at])
            close = np.flatnonzero(right & (component != component[at]) & (5 * small >= 4 * np.maximum(size, size[at])))
            apart = np.bitwise_count(sketch[close] ^ sketch[at]).sum(axis=1)
            near = 4 * apart <= small[close]
            close, apart = close[near], apart[near]
            if closest:
                order = np.lexsort((apart, component[close]))
                close = close[order[np.unique(component[close[order]], return_index=True)[1]]]
            found.append(np.stack([np.minimum(node[close], node[at]), np.maximum(node[close], node[at])], axis=1))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def _left_apart(groups: DataFrame, nodes: DataFrame, component: DataFrame, closest: bool) -> DataFrame:
    """Pairs within groups of four sets or more that the first links leave apart."""
    known = groups.join(component, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    apart = (known.groupBy("key").agg(F.count("*").alias("members"), F.min("component").alias("first"),
                                      F.max("component").alias("last"))
             .where("members > 3 and first <> last")
             .select("key", F.ceil(F.col("members") / GROUP_CHUNK).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    # Each two chunks of a group meet once; most groups are one chunk.
    meetings = F.expr("transform(sequence(0, chunks - 1), x -> named_struct('i', least(x, chunk), 'j', greatest(x, chunk)))")
    members = (known.join(apart, "key").join(nodes, "node").withColumn("chunk", chunk)
               .select("key", "node", "size", "sketch", "component", "chunk", F.inline(meetings)))
    together = F.pmod(F.xxhash64("key", "i", "j"), F.lit(4_096))  # to save a call for each small group
    return members.groupBy(together).applyInPandas(
        lambda some: _close_pairs(some, closest), "a long, b long").distinct()


def near_duplicates(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``n_shingles`` and ``component``, the smallest key that
    can be reached by links, its own included. A row with a null key links
    others; its component is null if no other row with a key is reached."""
    # Keys may be null or repeated with another text; with its text's hash, a key is neither.
    row = F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text_hash"))
    rows = texts.select(row.alias("row"), F.col(text).alias("text"))
    sets = rows.select("row", _set_row("text").alias("s")).select("row", "s.*").checkpoint()
    offered = (rows.select(_offer("text").alias("o")).select("o.node", F.explode("o.keys").alias("key"))
               .repartition("key"))
    nodes = sets.groupBy("node").agg(F.first("size").alias("size"), F.first("sketch").alias("sketch")).checkpoint()
    groups = _frequent_keys_left_out(offered).checkpoint()
    ends = groups.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    pairs = (groups.join(ends, "key").select("node", F.explode(F.array("first", "last")).alias("other"))
             .where("node <> other")
             .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
    component = connected_components(_verified(_possible(pairs, nodes), sets, rows)).checkpoint()
    for closest in (True, False):  # the nearest pairs join most of what is left, so few remain for all pairs
        more = _verified(_left_apart(groups, nodes, component, closest), sets, rows).checkpoint()
        if not more.isEmpty():
            known = component.select(F.col("node").alias("a"), F.col("component").alias("b"))
            component = connected_components(known.unionByName(more)).checkpoint()
    placed = (sets.select("row", "size", "node").join(component, "node", "left")
              .withColumn("component", F.when(F.col("size") > 0, F.coalesce("component", "node"))))
    smallest = placed.where("size > 0").groupBy("component").agg(F.min("row.key").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        F.col("row.key").alias(key), F.col("size").alias("n_shingles"),
        F.coalesce("smallest", "row.key").alias("component"))
