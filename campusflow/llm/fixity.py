"""Fixity audit of web archive replicas with hash trees.

Every WARC record is hashed. Records are grouped by ranges of their offset in the file; a
range's hash covers its records in order, and ranges are folded, sixteen at a time, into a
tree per file. Two replicas are equal if their roots are. Where roots differ, only the
branches that differ are followed down, until the damaged records are found.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import settled

RANGE_BYTES = 1 << 20
FAN_OUT = 16
LEVELS = 4  # 16^4 ranges of 1 MiB under one root
PIECE_BYTES = 1 << 16  # compressed bytes read at once
DEFLATE_RATIO = 1032  # no compressed byte stands for more bytes than this
_LENGTH = re.compile(rb"^content-length:\s*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE)
_GAP = b"\r\n\r\n"
_NEXT = _GAP + b"WARC/"
_MEMBER = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")


def _next_member(content: bytes, start: int) -> int:
    """Where the next gzip member that holds a WARC record begins; the file's end if there is none."""
    for found in _MEMBER.finditer(content, start):
        try:
            head = zlib.decompressobj(31).decompress(content[found.start() : found.start() + PIECE_BYTES], 5)
        except zlib.error:
            continue
        if head == b"WARC/":
            return found.start()
    return len(content)


def _rest_of_damaged(member: memoryview, done: int) -> tuple[bytes, int]:
    """What can still be read of a damaged gzip member after its first ``done`` bytes, and its whole size.

    The size is the one that the member states at its end, unless the checksum shows that
    the text is sound and only that number is damaged.
    """
    try:
        text = zlib.decompressobj(-15).decompress(member[10:-8])
    except zlib.error:
        text = b""
    checksum, stated = (int.from_bytes(member[at : at + 4], "little") for at in (len(member) - 8, len(member) - 4))
    if text and zlib.crc32(text) == checksum:
        return text[done:], len(text)
    size = stated if done <= stated <= DEFLATE_RATIO * len(member) else max(done, len(text))
    return text[done:size], size


def _plain_pieces(content: bytes) -> Iterator[tuple[int, bytes | None]]:
    """The uncompressed bytes of a file in pieces, each with its offset, and None where damage ends.

    After a damaged gzip member, reading goes on at the next one. The size that each member
    states at its end tells how many bytes were lost, so later offsets stay right.
    """
    if content.startswith(b"WARC/") or not (_MEMBER.match(content) or _next_member(content, 0) < len(content)):
        yield 0, content
        return
    view, at, place = memoryview(content), 0, 0
    while at < len(content):
        member, start, done = zlib.decompressobj(31), at, 0
        try:
            while at < len(content) and not member.eof:
                piece = member.decompress(view[at : at + PIECE_BYTES])
                at = min(at + PIECE_BYTES, len(content))
                yield place + done, piece
                done += len(piece)
        except zlib.error:
            pass
        if member.eof:
            at -= len(member.unused_data)
        else:
            at = _next_member(content, start + 1)
            rest, size = _rest_of_damaged(view[start:at], done)
            yield place + done, rest
            done = size
            yield place + done, None
        place += done


def _spans(data: bytearray, last: bool) -> Iterator[tuple[int, int, int]]:
    """Start and end of each whole record in ``data``, and where the next one starts.

    A record must be followed by two line ends or by the end. Where it is not, or has no
    readable header, it ends where the next record header is found.
    """
    at = 0
    while at < len(data):
        header = data.find(_GAP, at)
        length = _LENGTH.search(data, at, header + 2) if header >= 0 and data.startswith(b"WARC/", at) else None
        end = header + 4 + int(length[1]) if length else -1
        if length and not last and end + len(_GAP) > len(data):
            return
        if not length or not (data.startswith(_GAP, end) or end == len(data)):
            end = data.find(_NEXT, at)
            if end < 0 and not last:
                return
            end = end if end >= 0 else len(data)
        after = end + 4 if data.startswith(_GAP, end) else end
        yield at, end, after
        at = after


def archive_records(content: bytes) -> Iterator[tuple[int, int, str]]:
    """``(offset, length, sha256)`` of every record of a WARC file, plain or gzip.

    Offsets are positions in the uncompressed file. Damage costs only the records it
    touches: a record with a broken header reaches to the next header, and one in a broken
    gzip member is cut short or missing. Of a file compressed as a single member, what
    follows the damage cannot be read.
    """
    held, start, enough = bytearray(), 0, 0

    def taken(last: bool) -> Iterator[tuple[int, int, str]]:
        nonlocal start
        used = 0
        with memoryview(bytes(held)) as view:
            for at, end, used in _spans(held, last):
                yield start + at, end - at, hashlib.sha256(view[at:end]).hexdigest()
        del held[:used]
        start += used

    for place, piece in _plain_pieces(content):
        if piece is None:
            yield from taken(True)
            start, enough = place, 0
            continue
        held += piece
        if len(held) >= enough:  # a long record is looked at again only when much more of it is there
            yield from taken(False)
            enough = len(held) * 3 // 2
    yield from taken(True)


def read_records(spark: SparkSession, folder: str, file_name: str = r"([^/]+)$") -> DataFrame:
    """``(file, offset, length, hash)`` of the records of all WARC files in a folder.

    ``file`` is what the group of the pattern ``file_name`` finds in a file's path; it must
    name the same file in every replica. Files are read whole, one per row, as archives are
    written in files of about one gigabyte.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                rows = [(file, *record) for record in archive_records(content)]
                texts = pd.DataFrame(rows, columns=["file", "offset", "length", "hash"], dtype=object)
                yield texts.astype({"offset": "int64", "length": "int64"})

    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.regexp_extract("path", file_name, 1).alias("file"), "content").mapInPandas(
        hashed, "file string, offset long, length long, hash string"
    )


def hash_tree(records: DataFrame) -> DataFrame:
    """``(level, file, node, hash)``: range hashes at level 0, up to the roots at ``LEVELS``.

    A node covers its children in order, so moved records show as well as changed ones.
    """

    def fold(children: DataFrame, place: str) -> DataFrame:
        ordered = F.transform(F.sort_array(F.collect_list(F.struct(place, "hash"))), lambda c: F.concat_ws(":", c[place], c["hash"]))
        return children.groupBy("file", "node").agg(F.sha2(F.concat_ws("\n", ordered), 256).alias("hash"))

    level = settled(fold(records.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)), "offset"))
    tree = level.withColumn("level", F.lit(0))
    for number in range(1, LEVELS + 1):
        children = level.withColumnRenamed("node", "child").withColumn("node", F.floor(F.col("child") / FAN_OUT))
        level = fold(children, "child")
        tree = tree.unionByName(level.withColumn("level", F.lit(number)))
    return settled(tree.select("level", "file", "node", "hash"))


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of a full join by ``keys`` whose hashes differ or that one side lacks."""
    right = theirs.select(*keys, *[F.col(c).alias(f"other_{c}") for c in theirs.columns if c not in keys])
    return ours.join(right, keys, "full").where(~F.col("hash").eqNullSafe(F.col("other_hash")))


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records of two replicas that differ: ``(file, offset, length, other_length, hash, other_hash, finding)``.

    Both inputs have the columns of ``read_records``. ``finding`` is ``changed``, ``missing``
    (only ``theirs`` has the record) or ``added`` (only ``ours``). Equal replicas give no
    rows, after comparing one hash per file. Repeated rows of one offset count as one.
    """
    ours, theirs = (settled(r.select("file", "offset", "length", "hash").distinct()) for r in (ours, theirs))
    our_tree, their_tree = hash_tree(ours), hash_tree(theirs)
    branches = None
    for level in range(LEVELS, -1, -1):
        sides = [t.where(F.col("level") == level).drop("level") for t in (our_tree, their_tree)]
        if branches is not None:
            parents = branches.select("file", F.col("node").alias("parent"))
            sides = [
                s.withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(parents, ["file", "parent"], "left_semi").drop("parent")
                for s in sides
            ]
        branches = settled(_differing(*sides, ["file", "node"]).select("file", "node"))
    suspects = [
        r.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(branches, ["file", "node"], "left_semi").drop("node")
        for r in (ours, theirs)
    ]
    finding = F.when(F.col("hash").isNull(), "missing").when(F.col("other_hash").isNull(), "added").otherwise("changed")
    return _differing(*suspects, ["file", "offset"]).select(
        "file", "offset", "length", "other_length", "hash", "other_hash", finding.alias("finding")
    )
