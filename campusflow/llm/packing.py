"""Packing of tokenised documents into training sequences along a space-filling curve.

A document's tokens are counted in hashed buckets, and the counts projected to a few
dimensions. Documents are sorted by their place on a Hilbert curve through that space, so
neighbours in a sequence are about similar things. The sorted stream of tokens is cut every
``SEQUENCE`` tokens, which leaves no padding. What remains at the end of a partition is cut
into sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.common import settled

SEQUENCE = 4096
BUCKETS = 256
DIMENSIONS = 4
LEVEL_BITS = 15
KNOWN_WORDS = 500_000
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # ASCII punctuation but for the apostrophe, which can belong to a word
TEXTS_AT_ONCE = 200
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to Python's split(), but characters with ids to tokenizers
_SPACES = re.compile(f"[^\\S{SEPARATORS}]+")


class WordEncoder(dict):
    """Token ids of words, as bytes, for tokenizers that treat letters, marks and white space apart.

    The first ``known_words`` words are remembered, which covers the frequent ones. A word
    with marks at its end or in capitals is put together from the ids of its parts.
    """

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        from tokenizers import Tokenizer

        super().__init__()
        self.known_words = known_words
        self.tokenizer = Tokenizer.from_file(path)
        self.ids = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        lower = self.tokenizer.encode("Aa", add_special_tokens=False).ids == self.tokenizer.encode("aa", add_special_tokens=False).ids
        self.fold = str.lower if lower else str

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        plain = self.fold(letters) if letters.isascii() else letters
        if plain != word and plain.isalpha():
            found = self[plain] + (self[word[len(letters) :]] if len(letters) < len(word) else b"")
        else:
            found = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.ids).tobytes()
        if len(self) < self.known_words:
            self[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        return np.frombuffer(b"".join(map(self.__getitem__, words_of(text))), self.ids)


def words_of(text: str) -> list[str]:
    """The text cut at the white space that tokenizers drop."""
    if any(mark in text for mark in SEPARATORS):
        return [word for word in _SPACES.split(text) if word]
    return text.split()


@cache
def _encoder(path: str, known_words: int) -> WordEncoder:
    return WordEncoder(path, known_words)


def hilbert_index(cells: np.ndarray, bits: int = LEVEL_BITS) -> np.ndarray:
    """Position on the Hilbert curve of rows of grid coordinates of ``bits`` bits each."""
    x = cells.astype(np.int64).T.copy()
    dimensions = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(dimensions):
            turned = (x[i] & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dimensions):
            index = (index << 1) | ((x[i] >> level) & 1)
    return index


def curve_position(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert key of each document, from hashed token counts projected to ``DIMENSIONS``."""
    directions = np.random.default_rng(5).normal(size=(BUCKETS, DIMENSIONS))
    counts = np.array([np.bincount((ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24), minlength=BUCKETS) for ids in documents], float)
    counts = np.sqrt(counts)
    points = counts @ directions / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    return hilbert_index(np.clip((points / 8 + 0.5) * (1 << LEVEL_BITS), 0, (1 << LEVEL_BITS) - 1))


def _pieces(sequence: int, parts: list[tuple], with_ids: bool) -> Iterator[tuple]:
    offset = 0
    for doc, start, ids, total in parts:
        raw = ids.astype("<u4").tobytes()
        yield (doc, start, len(ids), zlib.crc32(raw), total, sequence, offset, *([raw] if with_ids else []))
        offset += len(ids)


def _cut(parts: list[tuple], length: int) -> tuple[list[tuple], list[tuple]]:
    """The first ``length`` tokens of a list of parts, and the rest."""
    taken: list[tuple] = []
    for i, (doc, start, ids, total) in enumerate(parts):
        if len(ids) > length:
            if length:
                taken.append((doc, start, ids[:length], total))
            return taken, [(doc, start + length, ids[length:], total), *parts[i + 1 :]]
        taken.append((doc, start, ids, total))
        length -= len(ids)
    return taken, []


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    sequence: int = SEQUENCE, with_ids: bool = True, known_words: int = KNOWN_WORDS,
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``sequence`` tokens.

    Columns: the id, ``start`` (tokens of the document before the piece), ``length``,
    ``ids_crc32`` and, if asked for, ``ids`` (both over little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Every document ends
    with ``end_id``; a null or empty text is that token alone. Rows that repeat an id are
    documents of their own. ``tokenizer`` is the path of a tokenizer file that every
    executor can read. ``sequence`` must be a power of two. Each worker remembers the ids of
    ``known_words`` words: fewer take less memory and more time, and change no result.

    Equal documents share a place on the curve; their ids then spread them over partitions.
    """
    if sequence & (sequence - 1):
        raise ValueError("sequence must be a power of two")
    id_type = docs.schema[id_col].dataType.simpleString()

    def tokenised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer, known_words)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at : at + TEXTS_AT_ONCE]
                documents = [np.append(encoder.encode(text), encoder.ids.type(end_id)) for text in part["text"]]
                yield pd.DataFrame(
                    {
                        "doc": part["doc"].astype(object),
                        "curve": curve_position(documents),
                        "width": encoder.ids.itemsize,
                        "tokens": [ids.tobytes() for ids in documents],
                    }
                )

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *(["ids"] if with_ids else [])]
        _encoder.cache_clear()  # all texts are encoded by now, and known words take much room
        number = TaskContext.get().partitionId() << 32
        waiting, held = [], 0
        for batch in batches:
            out: list[tuple] = []
            for doc, width, tokens in zip(batch["doc"], batch["width"], batch["tokens"]):
                ids = np.frombuffer(tokens, f"<u{width}")
                waiting.append((doc, 0, ids, len(ids)))
                held += len(ids)
                while held >= sequence:
                    full, waiting = _cut(waiting, sequence)
                    out.extend(_pieces(number, full, with_ids))
                    number, held = number + 1, held - sequence
            yield pd.DataFrame(out, columns=names)
        out = []
        while held:
            length = 1 << (held.bit_length() - 1)
            full, waiting = _cut(waiting, length)
            out.extend(_pieces(number, full, with_ids))
            number, held = number + 1, held - length
        yield pd.DataFrame(out, columns=names)

    # As text, ids keep all their digits where pandas would make missing ones floating-point numbers.
    texts = docs.select(F.col(id_col).cast("string").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tokens = settled(texts.mapInPandas(tokenised, "doc string, curve long, width int, tokens binary"))
    order = ["curve", "doc", F.crc32("tokens")]
    kind = f"`{id_col}` string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    pieces = tokens.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(packed, kind + (", ids binary" if with_ids else ""))
    return pieces.withColumn(id_col, F.col(id_col).cast(id_type))
