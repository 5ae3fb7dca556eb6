"""Sampled subword segmentation with a SentencePiece vocabulary.

All ways to spell a word with pieces form a lattice.  A forward pass adds up
the weight of the ways that lead to each place in the word; a walk back from
its end then draws one way in proportion to its weight.  The draws depend only
on the row's key and the place in its text, so a text is segmented alike on
every run, and another way under another key.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import read_table, spans_of

WORD = re.compile(" +[^ ]*|[^ ]+")
"""No piece has a space after another character, so these can be spelled apart."""
RUN = re.compile(r" *[^\W\d_]+| *(?:(?![^\W\d_])[^ ])+| +")
"""A run of letters or of other characters, with the spaces before it.  These are
shorter, but can be spelled apart only where no piece reaches from one into the next."""
BLOCK_CHARS = 500_000
MOST_EDGES = 4_000_000
"""Edges of word lattices that a task keeps; beyond it starts over."""
BYTES_WEIGHT = -20.0
"""Weight of spelling a character in bytes."""


class Pieces:
    """The pieces of a vocabulary with spaces written as such, weighed by rank.

    The weight of the piece at rank r is (r + 10) ** -sharpness, after Zipf's
    law.  Characters without a piece are spelled in bytes.

    ``steps`` is a tree of the pieces' letters: its sorted keys are a node and a
    character, and the node reached has the same position among the keys.
    """

    def __init__(self, model: bytes, sharpness: float):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        names = [vocabulary.id_to_piece(i) for i in ids]
        self.byte_ids = {int(names[i][3:5], 16): i for i in ids if vocabulary.is_byte(i)}
        special = {i for i in ids if vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)}
        texts = {names[i].replace("▁", " "): i for i in ids if i not in special and not vocabulary.is_byte(i)}
        self.spelling = {i: p.encode() for p, i in texts.items()} | {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.weight = -sharpness * np.log(np.arange(len(names)) + 10.0)
        prefixes = sorted({p[:n] for p in texts for n in range(1, len(p) + 1)}, key=lambda p: (len(p), p))
        number = {p: i + 1 for i, p in enumerate(prefixes)}
        keys = np.array([number.get(p[:-1], 0) << 21 | ord(p[-1]) for p in prefixes])
        order = np.argsort(keys)
        self.steps, self.reached = keys[order], np.arange(1, len(keys) + 1)[order]
        self.ids = np.array([-1, *(texts.get(p, -1) for p in prefixes)])

        across = [re.escape(p) for p in texts if len(RUN.findall(p)) > 1]
        self.across = re.compile("|".join(across)) if across else None

    def words(self, text: str) -> list[str]:
        """The shortest parts of a text that can be spelled apart without losing a piece."""
        return (WORD if self.across and self.across.search(text) else RUN).findall(text)

    def decode(self, ids: Sequence[int]) -> str:
        """The text that was encoded, without the space put before it."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode()[1:]

    def matches(self, chars: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in a text as (start, length, id), ``room`` being how far each
        place is from the end of its word.  A character without a piece of its
        own gets one with the id -character."""
        at, node, length = np.arange(len(chars)), np.zeros(len(chars), np.int64), 0
        starts, lengths, ids = [], [], []
        while len(at):
            key = node << 21 | chars[at + length]
            step = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            known = self.steps[step] == key
            node, length = np.where(known, self.reached[step], 0), length + 1
            found = self.ids[node]
            if length == 1:
                found = np.where(found < 0, -chars, found)
                piece = np.ones(len(at), bool)
            else:
                piece = found >= 0
            starts.append(at[piece])
            lengths.append(np.full(piece.sum(), length))
            ids.append(found[piece])
            more = known & (room[at] > length)
            at, node = at[more], node[more]
        return np.concatenate(starts), np.concatenate(lengths), np.concatenate(ids)


class Lattices:
    """Lattices of all words met so far, in one set of arrays.

    Every place in a word is a node; the edges into it stand together from
    ``first`` on, and ``upto`` holds the node's number plus their cumulative
    shares.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.ends: dict[str, int] = {}
        self.nodes = 0
        self.first, self.upto, self.origin = np.zeros(0, np.int32), np.zeros(0), np.zeros(0, np.int32)
        self.length, self.piece = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def add(self, new: set[str]) -> None:
        """The forward pass, over all new words at once: first the places after
        their first characters, then those after the second, and so on."""
        words = list(new)
        if not words:
            return
        sizes = np.array([len(w) for w in words])
        begins = np.cumsum(sizes) - sizes
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        place = np.arange(len(chars)) - np.repeat(begins, sizes)
        start, length, piece = self.pieces.matches(chars, np.repeat(sizes, sizes) - place)
        depth = place[start] + length  # of the place that an edge leads to
        order = np.lexsort((start + length, depth))
        start, length, piece, depth = start[order], length[order], piece[order], depth[order]
        # Places are numbered in this order too; each has an edge into it.
        first = np.flatnonzero(np.diff(start + length, prepend=-1))
        node = np.zeros(len(chars), np.int64)
        node[(start + length)[first] - 1] = np.arange(len(first))
        origin = np.where(place[start] > 0, node[start - 1], -1)
        weight = np.where(piece >= 0, self.pieces.weight[np.maximum(piece, 0)], BYTES_WEIGHT)
        total, upto = np.zeros(len(first) + 1), np.zeros(len(start))  # the last total, 0, is for words' beginnings
        bounds = np.searchsorted(depth, np.arange(1, depth[-1] + 2))
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            lo, hi = np.searchsorted(first, (low, high))
            groups = first[lo:hi] - low
            edges = np.diff(groups, append=high - low)
            reach = weight[low:high] + total[origin[low:high]]
            most = np.maximum.reduceat(reach, groups)
            share = np.exp(reach - np.repeat(most, edges))
            whole = np.add.reduceat(share, groups)
            total[lo:hi] = most + np.log(whole)
            upto[low:high] = lo + np.cumsum(share / np.repeat(whole, edges))  # each place's shares add up to 1
            upto[low + groups + edges - 1] = np.arange(lo, hi) + 1
        self.first = np.concatenate([self.first, (len(self.upto) + first).astype(np.int32)])
        self.upto = np.concatenate([self.upto, self.nodes + upto])
        self.origin = np.concatenate([self.origin, (self.nodes + origin).astype(np.int32)])
        self.length = np.concatenate([self.length, length.astype(np.int32)])
        self.piece = np.concatenate([self.piece, piece.astype(np.int32)])
        self.ends.update(zip(words, (self.nodes + node[begins + sizes - 1]).tolist(), strict=True))
        self.nodes += len(first)

    def sample(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """Piece ids of each text."""
        words = [self.pieces.words(f" {t}") if t else [] for t in texts]
        self.add(set().union(*words) - self.ends.keys())
        every = list(chain.from_iterable(words))
        size = np.fromiter(map(len, every), np.int64, len(every))
        node = np.fromiter(map(self.ends.__getitem__, every), np.int64, len(every))
        text = np.repeat(np.arange(len(texts)), [len(ws) for ws in words])
        end = np.cumsum(size)  # over all texts; the seed is for the place within one
        starts = np.concatenate([[0], np.cumsum([len(t) + 1 if t else 0 for t in texts])[:-1]]).astype(np.int64)
        seed, left = seeds[text] - starts[text].astype(np.uint64), size
        places, found = [], []
        while len(node):
            edge, drawn = self.first[node], node + _draws(seed + end.astype(np.uint64))
            beyond = np.flatnonzero(self.upto[edge] <= drawn)
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[self.upto[edge[beyond]] <= drawn[beyond]]
            places.append(end)
            found.append(self.piece[edge])
            length = self.length[edge]
            node, end, left = self.origin[edge], end - length, left - length
            more = left > 0
            node, end, left, seed = node[more], end[more], left[more], seed[more]
        if not places:
            return [np.zeros(0, np.int32)] * len(texts)
        place = np.concatenate(places)
        order = np.argsort(place)
        ids, place = np.concatenate(found)[order], place[order]
        cuts = np.searchsorted(place, starts[1:], side="right")
        return [self._spelled(x) for x in np.split(ids, cuts)]

    def _spelled(self, ids: np.ndarray) -> np.ndarray:
        """Puts the ids of its bytes for every character without a piece."""
        if not len(ids) or ids.min() >= 0:
            return ids
        out: list[int] = []
        for i in ids.tolist():
            out += [i] if i >= 0 else [self.pieces.byte_ids[b] for b in chr(-i).encode()]
        return np.array(out, np.int32)


def _draws(x: np.ndarray) -> np.ndarray:
    """A number in [0, 1) for every 64-bit integer, by multiply-xorshift mixing."""
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(40)) * 2.0**-24


def sample_pieces(
    documents: DataFrame,
    model_file: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    pieces: str = "pieces",
    lossless: str = "lossless",
    sharpness: float = 1.0,
) -> DataFrame:
    """Adds a sampled segmentation of each whole text as piece ids, and whether
    decoding them gives the text back.

    ``model_file`` is a SentencePiece model with byte pieces and without text
    normalisation.  A lower ``sharpness`` samples rarer pieces more often.  Null
    and empty texts have no pieces; rows with equal key and text get equal ones.
    Input columns named like the new ones are replaced.
    """
    with open(model_file, "rb") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("ids array<int>, same boolean")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        vocabulary = Pieces(model.value, sharpness)
        lattices = Lattices(vocabulary)
        for keys, texts in batches:
            whole = [t or "" for t in texts]
            seeds = keys.to_numpy(np.int64).view(np.uint64)
            for start, end in spans_of([len(t) for t in whole], BLOCK_CHARS):
                ids = lattices.sample(whole[start:end], seeds[start:end])
                same = [vocabulary.decode(x.tolist()) == t for x, t in zip(ids, whole[start:end], strict=True)]
                yield pd.DataFrame({"ids": ids, "same": same})
                if len(lattices.upto) > MOST_EDGES:
                    lattices = Lattices(vocabulary)

    kept = [F.col(f"row.`{c}`") for c in documents.columns if c.lower() not in (pieces.lower(), lossless.lower())]
    found = documents.select(F.struct("*").alias("row"), encode(F.xxhash64(F.col(key)), F.col(text)).alias("found"))
    return found.select(*kept, F.col("found.ids").alias(pieces), F.col("found.same").alias(lossless))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as sampled pieces of the vocabulary in TOKENIZER_DIR."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    sampled = sample_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sampled.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "lossless")
