"""Operators on texts: rules, classifiers, near-duplicates, packing, mixing and page text."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from campusflow.llm.html_text import extract_text, main_text
from campusflow.llm.mixing import document_rates, mixed
from campusflow.llm.packing import WordEncoder, hilbert_index, pack
from campusflow.llm.quality_classifier import fit_quality, isotonic
from campusflow.llm.quality_rules import ablation, passes, with_ledger
from campusflow.llm.simhash import fingerprint, near_duplicates
from campusflow.llm.toxicity import _count, fit_toxicity, word_ratios

SCHEMA = "doc_id long, text string, lang string, `text words` string"
WORDS = "river stone window garden music paper winter bridge market silver answer forest".split()


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts with nulls, repeats, ties, an empty and a long text, and a column name that could clash."""
    rng = random.Random(1)
    base = _text(rng, 80)
    rows = [
        (1, base, "en", "x"), (2, base, None, None), (2, base, None, None), (3, base + " end", "en", "x"),
        (4, None, "en", None), (5, "", "de", None), (6, " \t\n", None, None), (None, base, "en", "x"),
        (7, "one two", "de", None), (8, _text(rng, 30_000), "de", None), (9, "a b c x a b c\na b c\na b c", "en", None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_ledger_counts_what_a_plain_loop_counts(odd_docs):
    rows = with_ledger(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= {i, i + 1, i + 2} if seen[w] > 1 else set()
        lines = [line for line in text.split("\n") if line.strip()]
        m = r["quality_ledger"]
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (m.n_lines, m.n_dup_lines) == (len(lines), len(lines) - len(set(lines)))


def test_ablation_adds_up(odd_docs):
    ledger = with_ledger(odd_docs)
    rejected = ledger.where(~passes("v1")).count()
    found = {r.rule: r for r in ablation(ledger, "v1").collect()}
    assert found["few_words"].rejected == 5 and found["few_words"].rejected_alone <= rejected
    assert ablation(ledger.limit(0), "v1").count() == 0


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        words = _text(rng, 150).split()
        for _ in range(6):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.unionByName(odd_docs.select("doc_id", "text"))
    rows = near_duplicates(docs, max_distance=4).collect()
    ids, prints = [r.doc_id for r in rows], np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4):
            group = [group[i] if g == group[j] else g for g in group]
    for i, r in enumerate(rows):
        assert r.component_id == min(x for x, g in zip(ids, group) if g == group[i] and x is not None)
    assert fingerprint(None) == fingerprint(" \n") == 0 and fingerprint("A b") == fingerprint("a  B")
    assert near_duplicates(docs.limit(0)).count() == 0


def test_hilbert_neighbours_touch():
    side = 4
    cells = np.array([(a, b, c) for a in range(side) for b in range(side) for c in range(side)])
    order = cells[np.argsort(hilbert_index(cells, bits=2))]
    assert sorted(hilbert_index(cells, bits=2)) == list(range(side**3))
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()


def test_packing_is_an_exact_round_trip(odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack(odd_docs, path, end_id=2, sequence=1024).toPandas()
    expected = Counter(
        zlib.crc32(np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4").tobytes())
        for r in odd_docs.collect()
    )
    sequences = pieces.groupby("sequence_id")["length"].sum()
    assert ((sequences == 1024) | (sequences & (sequences - 1) == 0)).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    found, open_docs = Counter(), b""
    for piece in ordered.itertuples():
        open_docs = piece.ids if piece.start == 0 else open_docs + piece.ids
        if piece.start + piece.length == piece.doc_tokens:
            found[zlib.crc32(open_docs)] += 1
    assert found == expected
    assert pack(odd_docs.limit(0), path, end_id=2).count() == 0


def test_large_ids_keep_their_digits_beside_a_missing_one(spark):
    ids = [None, (1 << 60) + 1, (1 << 60) + 3]
    docs = spark.createDataFrame([(i, "a text") for i in ids], "doc_id long, text string").coalesce(1)
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2).collect()
    assert {p.doc_id for p in pieces} == set(ids)


def test_every_character_keeps_its_token_ids():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    marks = [chr(i) for i in range(0x3100) if not chr(i).isalnum()]
    for text in [f"a{mark}b {mark} C{mark}" for mark in marks] + ["\x1c", "\x1f\x1e x\x1d\n\x1c y"]:
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_quality_model_on_held_out_texts(spark, odd_docs):
    rng = random.Random(3)
    good = [_text(rng, 90) for _ in range(150)]
    bad = [" ".join(w + "$%#" for w in _text(rng, 90).split()) for _ in range(150)]  # made-up junk
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(docs, docs.where("doc_id % 3 != 0").select("doc_id", "quality"))
    held = docs.where("doc_id % 3 = 0").select("quality", model.score("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in odd_docs.select(model.score("text").alias("score")).collect())
    unlabelled = fit_quality(docs, docs.limit(0))
    assert docs.select(unlabelled.score("text").alias("s")).distinct().collect()[0].s == 0.5
    assert isotonic(np.array([1.0, 0.0, 3.0]), np.array([2.0, 2.0, 3.0])).tolist() == [0.25, 0.25, 1.0]


def test_toxicity_model_on_held_out_texts(spark, odd_docs):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words = _text(rng, 60).split()
        if i % 4 == 0:  # made-up insults, in forms that vary
            words[rng.randrange(60)] = "blorg" + rng.choice(["", "ish", "o", "er", "y"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id % 5 != 0").select("doc_id", "toxic"))
    held = docs.where("doc_id % 5 = 0").select("toxic", model.score("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.3) == (r.toxic == 1) for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in odd_docs.select(model.score("text").alias("score")).collect())
    assert fit_toxicity(docs, docs.limit(0)).probabilities(["any", None]).tolist() == [0.5, 0.5]


def _word_table(spark, rows):
    counted = next(_count(iter([pd.DataFrame(rows, columns=["id", "text", "label"])])))
    return spark.createDataFrame(counted)


def test_toxic_words_are_learned_from_all_labelled_texts(spark):
    rng = random.Random(7)
    insults = ["".join(rng.sample("riverstonwdgamup", 7)) for _ in range(30)]  # made up
    rows = []
    for i in range(1200):
        toxic = i % 4 == 0
        rows.append((i, _text(rng, 40) + (" " + insults[i // 4 % 30] if toxic else ""), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"), max_labelled=100)
    ratios = [model.evidence(f"river {insult}")[1] for insult in insults]
    assert min(ratios) > 1 and model.evidence("river stone")[1] < 1
    assert model.evidence("unheardof")[1] == 0
    counts = Counter((w, label) for _, text, label in rows for w in set(text.split()))
    totals = [sum(n for (_, c), n in counts.items() if c == label) for label in (0, 1)]
    backoff = [sum(min(n, 3) for (_, c), n in counts.items() if c == label) for label in (0, 1)]
    found = word_ratios(_word_table(spark, rows))
    for word in ["river", *insults]:  # the same ratios from a plain count
        shared = (counts[word, 0] + counts[word, 1]) / sum(totals)
        ordinary, toxic = ((max(counts[word, c] - 3, 0) + backoff[c] * shared) / totals[c] for c in (0, 1))
        ratio = np.log(toxic / ordinary)
        assert found.highest(word) == pytest.approx(ratio if ratio >= 1 else 0, rel=1e-5)


def test_mix_reaches_targets_without_dropping_texts(spark, odd_docs):
    rng = random.Random(5)
    rows = [(i, _text(rng, 50) if i % 4 else "qu" + _text(rng, 50).replace("e", "ä"), "en" if i % 4 else "de") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rated = document_rates(docs, docs, {"de": 0.5, "en": 0.5}).toPandas()
    tokens = rated["mix"].map(lambda m: m["tokens"] * m["rate"])
    assert tokens[rated["lang"] == "de"].sum() / tokens.sum() == pytest.approx(0.5, abs=0.03)
    kept = mixed(document_rates(odd_docs, odd_docs, {"de": 0.5, "en": 0.5}))
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in odd_docs.collect()}
    assert mixed(document_rates(docs.limit(0), docs.limit(0), {"de": 1.0})).count() == 0


def test_page_text_keeps_the_article_alone(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<article><h1>A &lt;b&gt; title</h1><p style='overflow:hidden'>First  <b>para</b>graph<br>goes on.<p>Second&nbsp;one."
        "<div class='comments'><p>Nice article, thanks for sharing it</p></div></article><footer>&copy; us</footer>"
    )
    assert main_text(page) == "A <b> title\nFirst paragraph goes on.\nSecond one."
    rows = [(1, page), (2, None), (3, ""), (4, "< 5 & plain")]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id int, html string")).collect()}
    assert texts[2] == texts[3] == "" and len(texts) == 4


def test_wrappers_and_teasers_do_not_hide_the_article():
    story = [" ".join(f"word{i}" for i in range(n)) for n in (80, 120, 90)]
    body = "<h1>A title of five words</h1>" + "".join(f"<p>{p}</p>" for p in story)
    menu = "<nav><a href=/>Home</a></nav>"
    for start, end in (("<form>", "</form>"), ("<div class='has-sidebar'>", "</div>"), ("<div class='page widget'>", "</div>")):
        assert main_text(f"<body>{start}{menu}{body}{end}</body>").split("\n") == ["A title of five words", *story]
    teaser = "<article><a href=/x>Read more here</a></article>"
    found = main_text(f"<body>{menu}<div>{body}</div>{teaser}</body>")
    assert all(p in found for p in story) and "Home" not in found
