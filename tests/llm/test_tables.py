"""Operators on vectors, keys and archives."""

from __future__ import annotations

import gzip
import hashlib
import os

import numpy as np

from campusflow.llm.fixity import archive_records, audit, read_records
from campusflow.llm.sharding import claim_slots, place
from campusflow.llm.vector_search import nearest_neighbours


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, size=(600, 1))
    vectors[300:340] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    unusable = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + unusable + rows[:3], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:10]
        hits += len(set(best) & set(group["vec_id"]))
        assert np.allclose(group.sort_values("rank")["score"], scores[group.sort_values("rank")["vec_id"]])
    assert found["query_id"].nunique() == 30 and hits / 300 >= 0.9
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_slots_are_shared_evenly_and_move_little(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = claim_slots(names, 1009), claim_slots([*names, "new"], 1009)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    moved = sum(a != b and b != 10 for a, b in zip(before, after))
    assert moved < 0.15 * 1009
    rows = spark.createDataFrame([(1, 5), (1, 6), (None, 7), (None, 8)], "doc_id long, slot int")
    placed = place(rows, names, slots=1009).collect()
    assert len(placed) == 4 and len({(r.doc_id, r.shard) for r in placed}) == 2


def _archive(bodies: list[bytes]) -> bytes:
    return b"".join(b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in bodies)


def test_audit_finds_damaged_missing_and_added_records(spark, scratch_dir):
    bodies = [b"page %d " % i * 3000 for i in range(150)]
    damaged = list(bodies)
    damaged[70] = damaged[70][:-1] + b"X"  # deliberately corrupted for the test
    for name, content in (("ours", bodies), ("same", bodies), ("theirs", [*damaged, b"extra"])):
        os.makedirs(f"{scratch_dir}/{name}")
        with open(f"{scratch_dir}/{name}/a.warc.gz", "wb") as f:
            f.write(gzip.compress(_archive(content)))
    ours, same, theirs = (read_records(spark, f"{scratch_dir}/{name}") for name in ("ours", "same", "theirs"))
    assert audit(ours, same).count() == 0
    found = {r.finding: r for r in audit(ours, theirs).collect()}
    offset = len(_archive(bodies[:70]))
    assert set(found) == {"changed", "missing"} and found["changed"].offset == offset
    record = _archive([damaged[70]])[:-4]
    assert found["changed"].other_hash == hashlib.sha256(record).hexdigest()


def test_unreadable_archives_count_as_one_record():
    assert list(archive_records(b"")) == []
    assert [r[:2] for r in archive_records(b"no archive")] == [(0, 10)]
