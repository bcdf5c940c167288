"""Byte-pair encoding and decoding of whole texts with a ready-made vocabulary.

A merge never joins two bytes that stand side by side in no token, so a text can be
cut there and its fragments encoded one by one.  Most cuts fall between words:
the distinct fragments of a block are few, and each is encoded once.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from textmill.llm.arrow_text import in_blocks, text_bytes

_SPACE, _OTHER = r"\p{White_Space}", r"[^\p{White_Space}\p{L}\p{N}]"
#: How byte-level vocabularies split a text into words before merging.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?{_OTHER}+|{_SPACE}+(?![^{_SPACE}])|{_SPACE}+")
#: Encoded fragments are remembered up to this length, and up to this many.
KEPT_BYTES, KEPT_FRAGMENTS = 64, 400_000
#: Words of more bytes are merged with a queue, whose cost does not grow with the square of their length.
LONG_WORD = 200


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it can be seen, else one from U+0100 on."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in seen else next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer, from the text of its JSON file."""

    def __init__(self, definition: str):
        whole = json.loads(definition)
        model, before = whole["model"], whole.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or whole["normalizer"]:
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        symbols = byte_symbols()
        to_byte = {s: b for b, s in enumerate(symbols)}
        ids = model["vocab"]
        self.special = {a["content"].encode(): a["id"] for a in whole["added_tokens"]}
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, number in ids.items():
            self.tokens[number] = bytes(to_byte[s] for s in token)
        for token, number in self.special.items():
            self.tokens[number] = token
        self.first = [ids.get(s) for s in symbols]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.made, self.ranks = [], {}
        for rank, (a, b) in enumerate(pairs):
            self.made.append(ids[a + b])
            self.ranks[ids[a], ids[b]] = rank

    def joined_pairs(self) -> np.ndarray:
        """For each pair of bytes (first * 256 + second), whether a text must not be cut between them.

        These are the pairs within a token, and those at which the split into
        words depends on both sides: inside a character, after white space and
        before an apostrophe.
        """
        joined = np.zeros((256, 256), bool)
        for token in self.tokens:
            for a, b in zip(token, token[1:]):
                joined[a, b] = True
        joined[:, 0x80:0xC0] = True
        joined[:, ord("'")] = True
        joined[[c.encode()[-1] for c in map(chr, range(0x3001)) if regex.fullmatch(_SPACE, c)]] = True
        return joined.ravel()

    def merge(self, word: bytes) -> list[int]:
        """The tokens of one word: always join the pair that was learned first, leftmost on ties."""
        ids = [self.first[b] for b in word]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        rank, none = self.ranks.get, len(self.made)
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i:i + 2] = [self.made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list) -> list[int]:
        """The same for a word of any length, with the pairs in a queue."""
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        queue = []

        def offer(left: int, right: int) -> None:
            rank = self.ranks.get((ids[left], ids[right]))
            if rank is not None:
                heapq.heappush(queue, (rank, left, right, ids[left], ids[right]))

        for i in range(len(ids) - 1):
            offer(i, i + 1)
        while queue:
            rank, left, right, a, b = heapq.heappop(queue)
            if ids[left] != a or ids[right] != b or after[left] != right:
                continue
            ids[left], ids[right], after[left] = self.made[rank], None, after[right]
            if after[left] < len(ids):
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        return [i for i in ids if i is not None]


class Encoder:
    """Turns arrays of texts into arrays of token lists."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.joined = vocabulary.joined_pairs()
        self.special = re.compile(b"|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) or b"(?!)")
        self.known: dict[bytes, bytes] = {}

    def cuts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where fragments begin: at texts, at certain cuts and around special tokens."""
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~self.joined[data[:-1].astype(np.int32) * 256 + data[1:]]
        cut[ends] = True
        for found in self.special.finditer(data):
            start, end = found.span()
            if np.searchsorted(ends, start, "right") == np.searchsorted(ends, end - 1, "right"):
                cut[start + 1:end] = False
                cut[[start, end]] = True
        return np.flatnonzero(cut[:-1])

    def fragment(self, piece: bytes) -> bytes:
        """The tokens of one fragment, four bytes each."""
        found = self.known.get(piece)
        if found is None:
            if piece in self.vocabulary.special:
                ids = [self.vocabulary.special[piece]]
            else:
                ids = [i for word in WORDS.findall(piece.decode()) for i in self.vocabulary.merge(word.encode())]
            found = array("i", ids).tobytes()
            if len(piece) <= KEPT_BYTES:
                if len(self.known) >= KEPT_FRAGMENTS:
                    self.known.clear()
                self.known[piece] = found
        return found

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, ends = text_bytes(texts)
        starts = self.cuts(data, ends)
        bounds = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        which = coded.indices.to_numpy()
        tokens = [self.fragment(piece) for piece in coded.dictionary.to_pylist()]
        sizes = np.array([len(t) // 4 for t in tokens], np.int32)
        known = pa.Array.from_buffers(pa.int32(), int(sizes.sum()), [None, pa.py_buffer(b"".join(tokens))])
        begins = np.cumsum(sizes, dtype=np.int32) - sizes
        before = np.zeros(len(which) + 1, np.int32)
        np.cumsum(sizes[which], out=before[1:])
        places = np.repeat(begins[which] - before[:-1], sizes[which])
        places += np.arange(len(places), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(before[np.searchsorted(starts, ends)]), known.take(pa.array(places)))


def encode(spark: SparkSession, text: str | Column, definition: str) -> Column:
    """The token ids of each text, as ``array<int>``.

    ``definition`` is the text of a tokenizer's JSON file.  Special tokens are
    recognised where their strings occur; none is added.  A null or empty text
    gives an empty list.
    """
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(shared.value))
        for texts, in in_blocks(batches):
            yield encoder(texts)

    return ids(text)


def decode(ids: str | Column, definition: str) -> Column:
    """The text of each list of token ids, special tokens included.

    Unknown and null ids are skipped, bytes that are no UTF-8 become U+FFFD, and
    a null list gives an empty text.  No Python worker is needed: each token is
    looked up as a string of one character per byte.
    """
    ids = F.col(ids) if isinstance(ids, str) else ids
    between = chr(0x100)
    tokens = F.split(F.lit(between.join(token.decode("latin-1") for token in Vocabulary(definition).tokens)), between)
    held = F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), "")
    return F.coalesce(F.make_valid_utf8(F.encode(held, "ISO-8859-1").cast("string")), F.lit(""))
