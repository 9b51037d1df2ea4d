"""Encode texts as ids of a SentencePiece vocabulary, and decode them again.

An Aho-Corasick automaton over the pieces' bytes reads a text once. At each
position its output links give every piece that ends there, and each of them
relaxes the best total score so far (Viterbi). The vocabulary's byte pieces are
in the automaton too, as a last resort, so every text can be encoded and decoding
gives it back exactly. Null texts have null ids; empty texts have none. Where the
vocabulary's model puts a space before every text, so that a first word is spelled
like any other, that is done here too; decoding takes one leading space off again.

No piece reaches from one stretch of ``spaces + other characters`` into the next,
so each different stretch of a block of texts is encoded once, all at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from velotide.llm.words import Words, text_blocks

SPACE = "▁"          # how pieces write a space
BYTE_SCORE = -25.0   # below that of any piece


@dataclass
class Automaton:
    goto: np.ndarray    # the state after each state and byte
    piece: np.ndarray   # the longest piece that ends at a state, or -1
    output: np.ndarray  # the state of the next shorter piece that ends there; 0 ends the chain


@dataclass
class Vocabulary:
    """What each id stands for (nothing, for control pieces) and its score, and
    whether texts get a leading space."""

    spelled: list[bytes]
    scores: np.ndarray
    leading_space: bool

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a model file. A model of merges has ranks for scores; they are
        turned into log frequencies by Zipf's law."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        spelled, scores = [], np.array([model.get_score(i) for i in range(model.get_piece_size())])
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
                 for i in range(len(scores))]
        if np.all(scores[plain] == np.round(scores[plain])):
            scores = np.maximum(-np.log(10 - scores), -12.0)
        for i, is_plain in enumerate(plain):
            text = model.id_to_piece(i)
            if is_plain and ("\n" in text or SPACE in text.lstrip(SPACE)):
                raise ValueError(f"piece {i} reaches over the end of a word")
            spelled.append(text.replace(SPACE, " ").encode() if is_plain
                           else bytes([int(text[3:5], 16)]) if model.is_byte(i) else b"")
            scores[i] = scores[i] if is_plain else BYTE_SCORE
        if len({s for s in spelled if len(s) == 1}) < 256:
            raise ValueError("the vocabulary has no piece for some bytes")
        return cls(spelled, scores, model.encode("a", out_type=str)[0].startswith(SPACE))

    def __getstate__(self) -> dict:
        """The automaton doesn't travel; each worker builds it once."""
        return {"spelled": self.spelled, "scores": self.scores, "leading_space": self.leading_space}

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(s) for s in self.spelled])

    @cached_property
    def automaton(self) -> Automaton:
        children: list[dict[int, int]] = [{}]
        levels: list[list[tuple[int, int, int]]] = []  # by depth: parent, byte, state
        piece = [-1]
        for i in np.argsort(self.scores, kind="stable"):  # of equal pieces, the best one stays
            state = 0
            for depth, byte in enumerate(self.spelled[i]):
                if byte not in children[state]:
                    if depth == len(levels):
                        levels.append([])
                    levels[depth].append((state, byte, len(children)))
                    children[state][byte] = len(children)
                    children.append({})
                    piece.append(-1)
                state = children[state][byte]
            if state:
                piece[state] = int(i)
        goto = np.zeros((len(children), 256), np.int32)
        fail, output = np.zeros(len(children), np.int32), np.zeros(len(children), np.int32)
        piece = np.array(piece)
        for depth, level in enumerate(levels):
            parent, byte, state = np.array(level).T
            if depth:
                fail[state] = goto[fail[parent], byte]
            goto[parent, byte] = state
            goto[state] = goto[fail[state]]
            output[state] = np.where(piece[fail[state]] >= 0, fail[state], output[fail[state]])
        return Automaton(goto, piece, output)

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each word has."""
        automaton, size = self.automaton, words.end - words.first
        turn = np.argsort(-size, kind="stable")  # the words still running come first
        first, size = words.first[turn], size[turn]
        base = np.concatenate([[0], np.cumsum(size + 1)])
        best, last = np.full(base[-1], -np.inf), np.zeros(base[-1], np.int32)
        best[base[:-1]] = 0.0
        state = np.zeros(len(size), np.int32)
        for t in range(int(size.max(initial=0))):
            n = int(np.searchsorted(-size, -t, "left"))
            state = automaton.goto[state[:n], words.data[first[:n] + t]]
            at = np.where(automaton.piece[state] >= 0, state, automaton.output[state])
            word = np.flatnonzero(at)
            at = at[word]
            while len(word):
                piece = automaton.piece[at]
                end = base[word] + t + 1
                total = best[end - self.sizes[piece]] + self.scores[piece]
                better = total > best[end]
                best[end[better]], last[end[better]] = total[better], piece[better]
                at = automaton.output[at]
                word, at = word[at > 0], at[at > 0]
        chosen = np.full(base[-1], -1, np.int32)
        end, begin = base[1:] - 1, base[:-1]
        while len(end):
            end, begin = end[end > begin], begin[end > begin]
            chosen[end] = last[end]
            end = end - self.sizes[last[end]]
        counts = np.empty(len(size), np.int64)
        total = np.concatenate([[0], np.cumsum(chosen >= 0)])
        counts[turn] = total[base[1:]] - total[base[:-1]]
        start = np.concatenate([[0], np.cumsum(counts[turn])])[:-1]
        back = np.empty_like(start)
        back[turn] = start
        return chosen[chosen >= 0][runs(back, counts)], counts


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... counts[0] of them, then the same for the next."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def stretches(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Cut texts before the first of some spaces and around line ends."""
    begins = np.zeros(len(data) + 1, bool)
    space, line = data == 0x20, data == 0x0A
    begins[:-1] = line
    begins[1:] |= line
    begins[:-1] |= space
    begins[1:-1] &= ~(space[1:] & space[:-1])
    begins[offsets] = True
    cuts = np.flatnonzero(begins)
    return Words(data, cuts[:-1], cuts[1:], np.searchsorted(cuts, offsets))


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after another, and where each text begins."""
    found, lengths = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for data, offsets in text_blocks(texts):
        words = stretches(data, offsets)
        word, different = pd.factorize(words.hashes())
        sample = np.empty(len(different), np.int64)
        sample[word] = np.arange(len(word))
        ids, counts = vocabulary.encode_words(Words(data, words.first[sample], words.end[sample], offsets))
        starts = np.cumsum(counts) - counts
        found.append(ids[runs(starts[word], counts[word])])
        total = np.concatenate([[0], np.cumsum(counts[word])])
        lengths.append(total[words.bounds[1:]] - total[words.bounds[:-1]])
    return np.concatenate(found), np.cumsum(np.concatenate(lengths))


def decode_ids(vocabulary: Vocabulary, arrays: pa.Array) -> pa.Array:
    """The texts that arrays of ids stand for. Null, control and unknown ids
    stand for nothing; bytes that are no UTF-8 become replacement characters."""
    spelled = pa.array([*vocabulary.spelled, b""], pa.large_binary())
    places = arrays.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
    parts = spelled.take(pa.array(np.where((places >= 0) & (places < len(spelled)), places, len(spelled) - 1)))
    offsets = np.frombuffer(parts.buffers()[1], np.int64)[: len(parts) + 1]
    lengths = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy(zero_copy_only=False)
    ends = offsets[np.concatenate([[0], np.cumsum(lengths)])]
    joined = pa.Array.from_buffers(pa.large_binary(), len(arrays), [None, pa.py_buffer(ends), parts.buffers()[2]])
    try:
        whole = joined.cast(pa.large_string())
    except pa.ArrowInvalid:
        whole = pa.array([x.as_py().decode("utf-8", "replace") for x in joined], pa.large_string())
    return pc.if_else(arrays.is_valid(), whole, None).cast(pa.string())


def encode(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """An array of the ids of a text."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found, bounds = encode_texts(shared.value, texts)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found), mask=texts.is_null())

    return ids(F.when(text != "", F.concat(F.lit(" "), text)).otherwise(text) if vocabulary.leading_space else text)


def decode(spark: SparkSession, vocabulary: Vocabulary, ids: Column) -> Column:
    """The text that an array of ids stands for."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        return decode_ids(shared.value, arrays)

    return F.regexp_replace(texts(ids), r"\A ", "") if vocabulary.leading_space else texts(ids)
