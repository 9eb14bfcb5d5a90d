"""Stages of the corpus pipeline."""

from __future__ import annotations

import random

from corpus_pipeline import one_of_each_group
from tests.llm.test_texts import _text


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(6)
    a, b, c, d, e = (_text(rng, 120) for _ in range(5))
    # Made-up texts: two without an id, two that share one, and copies under other ids.
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (2, d), (3, c), (None, e), (4, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id or 0) for r in kept.collect()) == sorted([(a, 0), (b, 0), (c, 1), (d, 1), (e, 4)])
    assert one_of_each_group(spark, docs.limit(0), "").count() == 0
