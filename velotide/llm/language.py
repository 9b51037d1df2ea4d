"""Language identification with a linear-chain conditional random field.

Every word of a text gets a probability for each language, from its prefix, its
suffix, its byte trigrams, its place in a learned lexicon and the languages of
its neighbours, by the forward-backward algorithm over the whole text. A text's
language is the one with the highest mean over its words, so mixed texts are
judged word by word. Texts that are null or hold no letter are ``und``, score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.llm.words import Words, mix, split_words, text_blocks

SAMPLE_PASSAGES = 2_000  # passages the model is fitted on, at most
PASSAGE_CHARS = 300
SWITCH_WORDS = 12        # words of one language in a row in the training sequences
BITS = 14                # of the hashed feature tables
CHUNK = 64
UNKNOWN = "und"
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
AFFIXES = ((0, 2), (0, 3), (1, 2), (1, 3), (1, 4))  # side (prefix 0, suffix 1) and bytes


@dataclass
class LanguageModel:
    languages: list[str]
    affixes: np.ndarray      # feature, hash, language
    trigrams: np.ndarray     # hash, language
    lexicon: np.ndarray      # the entry each word hash has: 0 if none
    entries: np.ndarray      # entry, language
    transitions: np.ndarray  # from, to


@dataclass
class Features:
    """What the model sees of each different word."""

    affixes: np.ndarray   # feature, word
    trigrams: np.ndarray  # the words' bytes one after another
    starts: np.ndarray    # where each word's bytes begin there
    places: np.ndarray    # in the lexicon
    word: np.ndarray      # which of these words stands at each position of the texts

    @staticmethod
    def of(words: Words) -> "Features":
        shift = np.uint64(64 - BITS)
        hashes = words.hashes()
        word, different = pd.factorize(hashes)
        sample = np.empty(len(different), np.int64)
        sample[word] = np.arange(len(word))
        first, end = words.first[sample], words.end[sample]
        starts = np.concatenate([[0], np.cumsum(end - first)])
        at = np.arange(starts[-1]) + np.repeat(first - starts[:-1], end - first)
        data = np.zeros(len(at) + 8, np.uint64)  # the words' bytes, with room for affixes of short words
        data[4:-4] = words.data[at]
        head, tail = starts[:-1] + 4, starts[1:] + 4
        affixes = np.empty((len(AFFIXES), len(first)), np.int32)
        for k, (side, size) in enumerate(AFFIXES):
            key = np.full(len(first), k + 1, np.uint64)
            for i in range(size):
                spot = tail - 1 - i if side else head + i
                key = key * np.uint64(257) + np.where((spot >= head) & (spot < tail), data[spot], 0)
            affixes[k] = mix(key) >> shift
        before, after = data[3:-5].copy(), data[5:-3].copy()
        before[starts[:-1]] = 0
        after[starts[1:] - 1] = 0
        near = before * np.uint64(65536) + data[4:-4] * np.uint64(256) + after
        return Features(affixes, (mix(near) >> shift).astype(np.int32), starts,
                        (different >> np.uint64(64 - BITS - 4)).astype(np.int32), word)


def word_scores(model: LanguageModel, seen: Features) -> np.ndarray:
    """Each different word's log weight for each language, without neighbours."""
    total = np.zeros((len(seen.trigrams) + 1, len(model.languages)))
    np.cumsum(model.trigrams[seen.trigrams], axis=0, out=total[1:])
    scores = total[seen.starts[1:]] - total[seen.starts[:-1]] + model.entries[model.lexicon[seen.places]]
    for table, at in zip(model.affixes, seen.affixes):
        scores += table[at]
    return scores - scores.max(axis=1, keepdims=True, initial=-np.inf)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / (x @ np.ones(x.shape[-1]))[..., None]


def forward_backward(scores: np.ndarray, bounds: np.ndarray,
                     transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward weights of every word, each scaled to sum 1.

    A word's best score must be 0.
    All texts advance together in chunks of words: first the product of each
    chunk's steps, then the weights at the chunks' ends text by text, then the
    words inside. The result equals a word-by-word pass.
    """
    size = scores.shape[1]
    step = np.exp(transitions)
    seen = np.exp(np.maximum(scores, -60))
    pieces = -(-np.diff(bounds) // CHUNK)
    origin = np.concatenate([[0], np.cumsum(pieces)])
    order = np.arange(origin[-1]) - np.repeat(origin[:-1], pieces)
    start = np.repeat(bounds[:-1], pieces) + order * CHUNK
    length = np.minimum(np.repeat(bounds[1:], pieces) - start, CHUNK)
    turn = np.argsort(-length, kind="stable")  # the chunks still running come first
    start, length = start[turn], length[turn]
    running = [int(np.searchsorted(-length, -t, "left")) for t in range(CHUNK)]
    place = np.empty_like(turn)
    place[turn] = np.arange(len(turn))

    product = np.tile(np.eye(size), (len(start), 1, 1))
    for t, n in enumerate(running):
        if n:
            x = (product[:n].reshape(-1, size) @ step).reshape(n, size, size)
            x *= seen[start[:n] + t][:, None, :]
            if t % 4 == 3:  # often enough to stay within a double's range
                x /= (x.reshape(n, -1) @ np.ones(size * size))[:, None, None]
            product[:n] = x
    entering = np.full((len(start), size), 1 / size)
    leaving = np.full((len(start), size), 1 / size)
    longest = int(pieces.max()) if len(pieces) else 0
    by_length = np.argsort(-pieces, kind="stable")
    for k in range(1, longest):
        texts = by_length[: int((pieces > k).sum())]
        a, b = place[origin[texts] + k - 1], place[origin[texts] + k]
        entering[b] = _unit(np.einsum("ni,nij->nj", entering[a], product[a]))
        z, y = place[origin[texts + 1] - k], place[origin[texts + 1] - k - 1]
        leaving[y] = _unit(np.einsum("nij,nj->ni", product[z], leaving[z]))
    forward, backward = np.empty_like(seen), np.empty_like(seen)
    now = entering
    for t, n in enumerate(running):
        if n:
            now = _unit((now[:n] @ step) * seen[start[:n] + t])
            forward[start[:n] + t] = now
    now = leaving.copy()
    for t in range(CHUNK - 1, -1, -1):
        if n := running[t]:
            backward[start[:n] + t] = now[:n]
            now[:n] = _unit((now[:n] * seen[start[:n] + t]) @ step.T)
    return forward, backward


def _training_texts(passages: list[str], labels: list[str],
                    languages: list[str]) -> tuple[Words, np.ndarray]:
    """Code-switched texts of twenty pieces each, and each word's language."""
    pieces = []
    for passage, label in zip(passages, labels):
        parts = passage.lower().split()
        pieces += [(" ".join(parts[i: i + SWITCH_WORDS]).encode() + b" ", languages.index(label))
                   for i in range(0, len(parts), SWITCH_WORDS)]
    pieces = [pieces[i] for i in np.random.default_rng(3).permutation(len(pieces))]
    ends = np.cumsum([0, *(len(piece) for piece, _ in pieces)])
    data = np.frombuffer(b"".join(piece for piece, _ in pieces), np.uint8)
    words = split_words(data, np.append(ends[:-1:20], ends[-1]), LETTERS)
    of_piece = np.array([label for _, label in pieces], np.int64)
    return words, of_piece[np.searchsorted(ends, words.first, "right") - 1]


def fit(passages: list[str], labels: list[str], rounds: int = 40, rate: float = 0.3) -> LanguageModel:
    """Gradient ascent on the likelihood of the languages of code-switched texts."""
    languages = sorted(set(labels)) or [UNKNOWN]
    size = len(languages)
    words, truth = _training_texts(passages, labels, languages)
    seen = Features.of(words)
    tallies = np.stack([np.bincount(seen.places[seen.word[truth == k]], minlength=1 << (BITS + 4))
                        for k in range(size)])
    common = (tallies.max(axis=0) >= 3) & (tallies.max(axis=0) >= 0.9 * tallies.sum(axis=0))
    model = LanguageModel(languages, np.zeros((len(AFFIXES), 1 << BITS, size), np.float32),
                          np.zeros((1 << BITS, size), np.float32),
                          np.where(common, tallies.argmax(axis=0) + 1, 0).astype(np.int16),
                          np.zeros((size + 1, size), np.float32), np.zeros((size, size)))
    if size == 1 or not len(truth):
        return model
    wanted = np.eye(size)[truth]
    follows = np.setdiff1d(np.arange(len(truth)), words.bounds)
    of_byte = np.repeat(np.arange(len(seen.places)), np.diff(seen.starts))
    places = [*((table, at, None) for table, at in zip(model.affixes, seen.affixes)),
              (model.trigrams, seen.trigrams, of_byte),
              (model.entries, model.lexicon[seen.places], None)]
    speed = [np.full(table.shape, 1e-3) for table, _, _ in places]
    moved = np.full((size, size), 1e-3)
    for _ in range(rounds):
        scores = word_scores(model, seen)[seen.word]
        forward, backward = forward_backward(scores, words.bounds, model.transitions)
        missing = wanted - _unit(forward * backward)
        missing = np.stack([np.bincount(seen.word, missing[:, k], len(seen.places)) for k in range(size)], axis=1)
        for (table, at, word), pace in zip(places, speed):
            rest = missing if word is None else missing[word]
            slope = np.stack([np.bincount(at, rest[:, k], len(table)) for k in range(size)], axis=1)
            slope -= 0.01 * table
            pace += slope**2
            table += rate * slope / np.sqrt(pace)
        after = backward * np.exp(np.maximum(scores, -60))
        pairs = forward[follows - 1][:, :, None] * np.exp(model.transitions) * after[follows][:, None, :]
        slope = (np.einsum("ni,nj->ij", wanted[follows - 1], wanted[follows])
                 - (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0))
        moved += slope**2
        model.transitions += rate * slope / np.sqrt(moved)
    return model


def draw_order(key: Column, rows: Column) -> Column:
    """Where a text stands in the draw, by a hash of its key and the number of
    texts in its language. A double, as the product can exceed a long."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 40)).cast("double") * rows


def train(texts: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
          sample_passages: int = SAMPLE_PASSAGES) -> LanguageModel:
    """Fit on one passage each of up to ``sample_passages`` labelled texts.

    Texts are drawn by a hash of their key, with the same weight for every
    language. Rows with a null key, text or language take no part. Without any
    such row the model knows only ``und``.
    """
    known = texts.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language")
                         ).where("key is not null and text is not null and language is not null")
    spot = F.pmod(F.xxhash64("key", F.lit(1)), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1)))
    drawn = (known.select("key", "language", F.substring("text", spot.cast("int") + 1, F.lit(PASSAGE_CHARS))
                          .alias("passage"))
             .join(known.groupBy("language").agg(F.count("*").alias("rows")), "language")
             .orderBy(draw_order(F.col("key"), F.col("rows")), "key").limit(sample_passages)
             .select("passage", "language").toArrow())
    return fit(drawn["passage"].to_pylist(), drawn["language"].to_pylist())


def predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The place of each lower-cased text's language in the model's list, and
    that language's mean probability over the words."""
    places, means = [np.zeros(0, np.int64)], [np.zeros(0)]
    for data, offsets in text_blocks(texts):
        words = split_words(data, offsets, LETTERS)
        seen = Features.of(words)
        forward, backward = forward_backward(word_scores(model, seen)[seen.word], words.bounds, model.transitions)
        total = np.zeros((len(forward) + 1, len(model.languages)))
        np.cumsum(_unit(forward * backward), axis=0, out=total[1:])
        mean = (total[words.bounds[1:]] - total[words.bounds[:-1]]) / np.maximum(words.counts(), 1)[:, None]
        places.append(mean.argmax(axis=1))
        means.append(np.clip(mean.max(axis=1), 0, 1))
    return np.concatenate(places), np.concatenate(means)


def identify(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of each text's language and its score, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def of(texts: pa.Array) -> pa.Array:
        places, means = predict(shared.value, texts)
        names = pa.array(shared.value.languages, pa.string()).take(pa.array(places))
        return pa.StructArray.from_arrays([names, pa.array(means)], ["lang", "score"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), of(F.lower(text))).otherwise(none)
