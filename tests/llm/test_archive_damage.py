"""Reading damaged web archives. All records and the damage are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random

from campusflow.llm.fixity import archive_records

GAP = b"\r\n\r\n"


def record(number: int, size: int = 300) -> bytes:
    body = random.Random(number).randbytes(size).hex().encode()
    return b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n" % len(body) + body


def expected(records: list[bytes]) -> list[tuple[int, int, str]]:
    found, at = [], 0
    for r in records:
        found.append((at, len(r), hashlib.sha256(r).hexdigest()))
        at += len(r) + len(GAP)
    return found


def flipped(content: bytes, at: int, bit: int = 0) -> bytes:
    return content[:at] + bytes([content[at] ^ (1 << bit)]) + content[at + 1 :]


def test_sound_files_plain_in_one_member_and_in_many():
    records = [record(n, size) for n, size in enumerate([0, 5, 300, 400_000, 7])]
    plain = b"".join(r + GAP for r in records)
    for content in (plain, gzip.compress(plain), b"".join(gzip.compress(r + GAP) for r in records), plain[: -len(GAP)]):
        assert list(archive_records(content)) == expected(records)
    assert list(archive_records(b"")) == []


def test_one_flipped_bit_costs_one_record_and_keeps_all_offsets():
    records = [record(n) for n in range(10)]
    members = [gzip.compress(r + GAP) for r in records]
    before, want = sum(map(len, members[:3])), expected(records)
    for at in range(len(members[3])):
        found = list(archive_records(flipped(b"".join(members), before + at, at % 8)))
        assert set(want) - set(found) <= {want[3]}, at
    assert list(archive_records(flipped(b"".join(members), 0))) == want  # only the mark of a gzip file is damaged


def test_a_broken_header_in_a_plain_file_costs_one_record():
    records = [record(n) for n in range(10)]
    plain, want = b"".join(r + GAP for r in records), expected(records)
    for at in range(len(records[3])):
        found = list(archive_records(flipped(plain, want[3][0] + at)))
        assert set(want) - set(found) <= {want[3]}, at


def test_many_members_are_read_in_one_pass():
    records = [record(n, 1000) for n in range(4000)]
    assert list(archive_records(b"".join(gzip.compress(r + GAP, 1) for r in records))) == expected(records)
