"""Byte-level BPE encoding and decoding with a public vocabulary file.

The file is the JSON form of a byte-level BPE tokenizer: a vocabulary, an ordered list of
merges and the added tokens.  Each Python worker reads it once.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level tokenizers split text: contractions, letters, digits, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: No word goes on behind a space that something visible follows, so texts are first cut there, which is faster.
CUT = re.compile(r" (?=\S)")
#: Bytes that a worker spends on remembered pieces, about.
REMEMBERED = 96 << 20
#: Bytes that Python needs for a remembered piece besides its signs and ids, about.
ENTRY = 200
#: Longer words find their next merge with a heap instead of a scan; longer pieces aren't remembered.
SHORT = 200


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the signs from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Encodes and decodes single texts.  Ids travel as the bytes of 32-bit integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        ids = spec["model"]["vocab"]
        signs = byte_signs()
        byte_of = {sign: byte for byte, sign in enumerate(signs)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_ids = [ids[sign] for sign in signs]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = [ids[a + b] for a, b in merges]
        self.bytes = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        self.bytes |= {i: token.encode() for token, i in self.added.items()}
        self.split = regex.compile(SPLIT)
        special = "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if special else None
        self.plain, self.spaced = KnownPieces(self, ""), KnownPieces(self, " ")

    def merged(self, word: bytes) -> list[int]:
        """Ids of the word's parts after all merges, lowest rank first, then leftmost.

        ``parts`` holds the part behind each boundary, ``ranks`` the rank of its merge with
        the next one.  A merge deletes one boundary and renews the two ranks beside it.
        """
        get, made, none = self.ranks.get, self.made, len(self.made)
        parts = [self.byte_ids[byte] for byte in word]
        ranks = [get(pair, none) for pair in zip(parts, parts[1:])] + [none]
        while (least := min(ranks)) < none:
            i = ranks.index(least)
            del parts[i + 1], ranks[i]
            part = parts[i] = made[least]
            if i + 1 < len(parts):
                ranks[i] = get((part, parts[i + 1]), none)
            if i:
                ranks[i - 1] = get((parts[i - 1], part), none)
        return parts

    def merged_long(self, word: bytes) -> list[int]:
        """The same for a long word: possible merges wait in a heap; outdated ones are skipped."""
        size = len(word)
        parts: list[int | None] = [self.byte_ids[byte] for byte in word]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and after[a] < size:
                pair = parts[a], parts[after[a]]
                if (rank := self.ranks.get(pair)) is not None:
                    heapq.heappush(queue, (rank, a, *pair))

        for a in range(size):
            offer(a)
        while queue:
            rank, a, left, right = heapq.heappop(queue)
            b = after[a]
            if parts[a] == left and b < size and parts[b] == right:
                parts[a], parts[b] = self.made[rank], None
                after[a] = after[b]
                if after[a] < size:
                    before[after[a]] = a
                offer(before[a])
                offer(a)
        return [part for part in parts if part is not None]

    def word(self, word: str) -> bytes:
        """Ids of a single word, remembered with or without the space before it."""
        return self.spaced[word[1:]] if word[0] == " " else self.plain[word]

    def encode(self, text: str) -> bytes:
        ids: list[bytes] = []
        for part in self.special.split(text) if self.special else [text]:
            if part in self.added:
                ids.append(array("i", [self.added[part]]).tobytes())
            else:
                first, *others = CUT.split(part)
                ids.append(self.plain[first])
                ids += map(self.spaced.__getitem__, others)
        return b"".join(ids)

    def decode(self, ids: list[int]) -> str:
        """The text; bytes that are no UTF-8 become replacement characters, unknown ids nothing."""
        try:
            parts = b"".join(map(self.bytes.__getitem__, ids))
        except KeyError:
            parts = b"".join([self.bytes.get(i, b"") for i in ids])
        return parts.decode("utf-8", "replace")


class KnownPieces(dict[str, bytes]):
    """Ids of the pieces met lately, all of them behind the same ``lead``; a new one is encoded when it is looked up.

    When its share of the memory is full, the pieces become the ``earlier`` ones and those
    before them are forgotten.  A piece that comes up again in time moves back.
    """

    def __init__(self, vocabulary: Vocabulary, lead: str):
        super().__init__()
        self.vocabulary, self.lead, self.used = vocabulary, lead, 0
        self.earlier: dict[str, bytes] = {}

    def encoded(self, piece: str) -> bytes:
        words = self.vocabulary.split.findall(self.lead + piece)
        if len(words) != 1:
            return b"".join(map(self.vocabulary.word, words))
        signs = words[0].encode()
        merged = self.vocabulary.merged if len(signs) <= SHORT else self.vocabulary.merged_long
        return array("i", merged(signs)).tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.earlier.get(piece)
        if ids is None:
            ids = self.encoded(piece)
        if len(piece) <= SHORT:
            self.used += ENTRY + len(piece) + len(ids)
            if self.used > REMEMBERED // 4:  # two kinds of lead, each with earlier pieces
                self.earlier = dict(self)
                self.clear()
                self.used = 0
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


def _ids_of(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Ids of each text.  Only one text at a time is held as a Python object."""
    ids, ends = bytearray(), [0]
    for text in texts:
        ids += vocabulary.encode(text.as_py() or "")
        ends.append(len(ids) // 4)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))


def _texts_of(rows: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids, sizes = rows.flatten().to_numpy(zero_copy_only=False), pc.fill_null(pc.list_value_length(rows), 0)
    ends = np.cumsum([0, *sizes.to_pylist()])
    return pa.array((vocabulary.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])), pa.string())


class Bpe(NamedTuple):
    """Column functions of one vocabulary."""

    #: From a text to its token ids.
    encode: Callable[[Column], Column]
    #: From token ids to their text.
    decode: Callable[[Column | str], Column]
    #: From a text to ``ids`` and the ``text`` that these decode to, in one step.
    round_trip: Callable[[Column], Column]


def bpe(spark: SparkSession, vocabulary_file: str) -> Bpe:
    """Functions for encoding a text column to token ids and for decoding ids to text.

    The vocabulary file is shipped to the executors.  A null or empty text has no ids; null
    or no ids give an empty text.  Null ids are skipped.  Added tokens typed in a text become
    their own ids.  An empty table gives an empty one.
    """
    spark.sparkContext.addFile(vocabulary_file)
    name = vocabulary_file.rstrip("/").rsplit("/", 1)[-1]

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _ids_of(texts, _vocabulary(name))

    @F.arrow_udf("string")
    def texts_of(ids: pa.Array) -> pa.Array:
        return _texts_of(ids, _vocabulary(name))

    @F.arrow_udf("ids array<int>, text string")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _ids_of(texts, _vocabulary(name))
        return pa.StructArray.from_arrays([ids, _texts_of(ids, _vocabulary(name))], ["ids", "text"])

    def decode(ids: Column | str) -> Column:
        # Spark runs a function nested directly in another one anew; the JVM step between
        # them makes it decode the ids that are already there.
        return texts_of(F.array_compact(ids))

    return Bpe(encode, decode, round_trip)
