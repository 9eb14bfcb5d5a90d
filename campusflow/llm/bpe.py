"""Byte-level BPE as a streaming transducer, and its way back from ids to text.

A merge near a position can only depend on what follows it through a chain of merges, each
earlier in the merge list than the one before. The longest such chain is the list's
sufficient lookahead: a token that ends so many bytes before the end of what has been read
stays the same whatever follows. The encoder reads a window, emits the tokens that are
stable and goes on after the last of them, so a word of any length needs no more memory
than one window. Words seen before are remembered, up to a fixed number.

The decoder turns ids into bytes and bytes into text as they come. It keeps only the
unfinished bytes of a character.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

KNOWN_WORDS, KNOWN_PIECES = 1_500_000, 1 << 16
LONG_WORD = 64  # characters; longer words are rarely met again and not remembered
_WIDE_SPACE = re.compile(r"\s (?=\s|$)")
_RARE_PLANES = re.compile("[\U00010000-\U0010FFFF]")
IDS_AT_ONCE = 1 << 20
NEVER = 1 << 60  # rank of a pair that is not merged


def _ranges(characters: list[str]) -> str:
    """Ascending characters as the inside of a regular expression's class."""
    points = [ord(c) for c in characters]
    first = [c for before, c in zip([-2, *points], points) if before != c - 1]
    last = [c for c, after in zip(points, [*points[1:], -2]) if after != c + 1]
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(first, last))


@cache
def pieces(top: int = 0x10FFFF) -> re.Pattern:
    """How texts are cut into pieces that no merge crosses: contractions, words, numbers, marks, white space.

    ``top`` is the last character that the texts may hold; shorter classes are faster. Letters
    and digits of Unicode versions newer than the tokenizers library are marks to it.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, top + 1)]))
    newer = {c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn" and len(split("!" + c)) == 1}
    letters, digits = (_ranges([c for c in regex.findall(kind, every) if c not in newer]) for kind in (r"\p{L}", r"\p{N}"))
    spaces = _ranges(regex.findall(r"\s", every))
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


def cut(text: str) -> list[str]:
    """The pieces of a text."""
    return pieces(0x10FFFF if _RARE_PLANES.search(text) else 0xFFFF).findall(text)


def byte_characters() -> dict[str, int]:
    """The byte behind each character of a vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token's end beyond which nothing can change the token.

    ``ahead[t]`` is how far merges of a token ``t`` with what follows it can look, and
    ``inside[t]`` how far the making of ``t`` could. A merge looks over its right part, and
    from there as far as that part does by the merges listed before.
    """
    ahead: dict[bytes, int] = {}
    inside: dict[bytes, int] = {}
    for left, right in merges:
        beyond = max(ahead.get(right, 0), inside.get(right, 0))
        ahead[left] = max(ahead.get(left, 0), len(right) + beyond)
        inside[left + right] = beyond
    return max([0, *ahead.values(), *inside.values()])


class BytePairCodec(dict):
    """Ids of words after a space, as 32-bit numbers, by the vocabulary and merges of a tokenizer file."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte_of = byte_characters()
        vocabulary = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        merges = [tuple(bytes(byte_of[c] for c in part) for part in pair) for pair in pairs]
        self.single = [vocabulary[bytes([b])] for b in range(256)]
        self.rank = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.joined = [vocabulary[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * (self.lookahead + max(map(len, vocabulary)))
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in content["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings are not supported")
        self.bytes_of = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in [*vocabulary.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.bytes_of[i] = token
        longest_first = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.parts = re.compile("(" + "|".join(longest_first) + ")")
        self.short = lru_cache(KNOWN_PIECES)(self.piece)

    def merge(self, data: bytes) -> list[int]:
        """Token ids of a few bytes: the pair first in the merge list is joined until none is left."""
        ids, rank_of = [self.single[b] for b in data], self.rank.get
        ranks = [rank_of(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) != NEVER:
            at = ranks.index(least)
            ids[at : at + 2] = (token := self.joined[least],)
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], token), NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((token, ids[at + 1]), NEVER)
        return ids

    def stable_ids(self, data: bytes) -> Iterator[int]:
        """Token ids of a piece of any length, each given once no later byte can change it."""
        start = 0
        while len(data) - start > self.window:
            end = start + self.window
            for token in self.merge(data[start:end]):
                if start + len(self.bytes_of[token]) + self.lookahead > end:
                    break
                start += len(self.bytes_of[token])
                yield token
        yield from self.merge(data[start:])

    def piece(self, piece: str) -> bytes:
        """Ids of one piece."""
        return array("i", self.stable_ids(piece.encode())).tobytes()

    def known(self, piece: str) -> bytes:
        """Ids of one piece, remembered like words if it begins with a space."""
        return self[piece[1:]] if piece[0] == " " and len(piece) > 1 else self.short(piece)

    def __missing__(self, word: str) -> bytes:
        found = cut(" " + word)
        ids = self.piece(found[0]) if len(found) == 1 else b"".join(map(self.known, found))
        if len(self) < KNOWN_WORDS and len(word) <= LONG_WORD:
            self[word] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        A single space always begins a piece, unless it lies between other white space.
        """
        if not text or _WIDE_SPACE.search(text):
            return b"".join(map(self.known, cut(text)))
        first, *words = text.split(" ")
        return b"".join([*map(self.known, cut(first)), *map(self.__getitem__, words)])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text. Special tokens written out in it get their own ids."""
        if not any(token in text for token in self.special):
            return self._plain(text)
        parts = self.parts.split(text)
        return b"".join(array("i", [self.special[p]]).tobytes() if p in self.special else self._plain(p) for p in parts)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that form no character become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        text = [
            decoder.decode(b"".join(map(self.bytes_of.__getitem__, ids[at : at + IDS_AT_ONCE].tolist())))
            for at in range(0, len(ids), IDS_AT_ONCE)
        ]
        return "".join(text) + decoder.decode(b"", final=True)


@cache
def codec(path: str) -> BytePairCodec:
    """The codec of a tokenizer file, read once per process."""
    return BytePairCodec(path)


def encoded(text: Column, tokenizer: str) -> Column:
    """Token ids of a text column as an array of integers; a null or empty text has none.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read.
    """

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encode = codec(tokenizer).encode
        found = [encode(text.as_py() or "") for text in texts]
        offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in found])])
        values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(found))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return token_ids(text)


def decoded(ids: Column, tokenizer: str) -> Column:
    """Text of a column of token ids; null for null."""

    @F.arrow_udf("string")
    def text(arrays: pa.Array) -> pa.Array:
        decode = codec(tokenizer).decode
        return pa.array([decode(a.values.to_numpy(zero_copy_only=False)) if a.is_valid else None for a in arrays], pa.string())

    return text(ids)
