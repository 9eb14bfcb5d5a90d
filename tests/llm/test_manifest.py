"""Merkle proofs against a plain tree, spelling variants against all pairs, and token round trips."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from campusflow.llm.bpe import BytePairCodec, decoded, encoded
from campusflow.llm.manifest import fold, leaf_hash, running_totals, siblings_hash, with_proofs
from campusflow.llm.spelling import dropped_letter, spelling_forms, word_counts

# Made-up texts with characters that could be cut differently, and a special token written out.
ODD_TEXTS = ["", " ", "a  b", "\n\n x\t ", "it's we'll 'tis", "a\x1cb\x85c　d", "x<|endoftext|> y", "½²٣ 日本語 𝔘😀", "࢏\U0003fc3b"]


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


def test_proofs_lead_to_the_root_of_a_plain_tree(spark):
    sizes = {None: 1, "": 16, "a": 17, "é": 300, "b": 2}
    rows = [(i * (1 << 40 if group == "a" else 7) - 50, group, f"t{i}") for group, n in sizes.items() for i in range(n)]
    rows.append((None, "b", None))
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, source string, path string").repartition(5)
    found = with_proofs(docs.withColumn("leaf", leaf_hash(F.col("doc_id"), F.col("path"))), "leaf").select(
        "*", fold(F.col("leaf"), F.col("proof.path")).alias("folded"), siblings_hash(F.col("proof.path")).alias("siblings")
    ).collect()
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    order = lambda row: (row[0] is not None, row[0] or 0)
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: _top([_hash(value(i) + value(t)) for i, s, t in sorted(rows, key=order) if s == g]) for g in groups}
    root = _top([subroots[g] for g in groups])
    assert len(found) == len(rows) + 3
    assert {(r.source, r.proof.subroot, r.proof.root, r.folded) for r in found} == {(g, subroots[g], root, root) for g in groups}
    lone = next(r for r in found if r.source is None)
    assert lone.siblings == _hash("".join(subroots[g] for g in groups if g is not None))
    assert fold_of_changed(spark, found[0]) != root


def fold_of_changed(spark, row) -> str:
    changed = spark.createDataFrame([(row.proof,)], "proof struct<subroot: string, root: string, path: array<struct<before: string, after: string>>>")
    return changed.select(fold(F.lit(_hash("changed")), F.col("proof.path"))).first()[0]


def test_rows_in_conflict_are_not_proved(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (2, "a", "z")], "doc_id long, source string, leaf string")
    found = with_proofs(docs, "leaf").select("leaf", (fold(F.col("leaf"), F.col("proof.path")) == F.col("proof.root")).alias("proved"))
    assert {tuple(r) for r in found.collect()} == {("x", True), ("y", False), ("z", True)}
    assert with_proofs(docs.limit(0), "leaf").count() == 0


def test_running_totals_over_many_tasks(spark):
    rows = spark.range(1000).select(((F.col("id") * 37) % 1000).alias("k"), F.lit(2).cast("long").alias("n"))
    assert all(r.before == 2 * r.k for r in running_totals(rows, ["k"], "n", "before").collect())


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def test_variants_equal_all_pairs(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(2, 6))): rng.choice([1, 1, 5, 25, 130]) for _ in range(150)}
    found = {r.word: r for r in spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert set(found) == set(words)
    form = {}
    for word, n in words.items():
        near = sorted((-words[w], w) for w in words if _one_apart(word, w))
        form[word] = near[0][1] if near and -near[0][0] >= 5 * n else None
        assert (found[word].n_near, found[word].form) == (len(near), form[word])
        assert found[word].form_n == words.get(form[word])
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        assert found[word].root == root
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = [(1, "Ärger ÄrGER, straße_x " * 3), (1, None), (None, "x" * 100_000 + " straße"), (2, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    counted = Counter({r.word: r.n for r in word_counts(docs, 5, 1).collect()})
    assert counted == {"Ärger": 6, "straße": 4, "x" * 100_000: 1}
    assert set(r.word for r in word_counts(docs, 1, 1, dropped_letter(1)).collect()) & {"Ärger", "straße"} == set()


@pytest.fixture(scope="module")
def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizers(spark, byte_tokenizer):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(byte_tokenizer)
    rng = random.Random(9)
    made = ["".join(rng.choice(["a", " ", "  ", "\n", "'s", ".", "7", "é", "日", "<|endoftext|>"]) for _ in range(30)) for _ in range(200)]
    long = ["".join(rng.choice(letters) for _ in range(3000)) for letters in ("ab", "etaoinshr", "-=", "ÃÂ€é")]
    texts = [*ODD_TEXTS, *made, *long]
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    tokens = docs.select("text", encoded(F.col("text"), byte_tokenizer).alias("ids"))
    for row in tokens.select("*", decoded(F.col("ids"), byte_tokenizer).alias("back")).collect():
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")
    assert tokens.limit(0).count() == 0


def test_broken_characters_decode_as_the_tokenizers(byte_tokenizer):
    import numpy as np
    from tokenizers import Tokenizer

    ids = np.random.default_rng(3).integers(0, 50257, 5000)  # made-up ids, which break many characters
    assert BytePairCodec(byte_tokenizer).decode(ids) == Tokenizer.from_file(byte_tokenizer).decode(ids.tolist(), skip_special_tokens=False)


def test_stable_tokens_never_change(byte_tokenizer):
    codec = BytePairCodec(byte_tokenizer)
    rng = random.Random(10)
    text = "".join(rng.choice("thereisanation-=") for _ in range(1500)).encode()
    whole = codec.merge(text)
    assert list(codec.stable_ids(text)) == whole and 0 < codec.lookahead < codec.window
