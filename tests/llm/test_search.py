"""Ranked search on small built tables, compared with scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from railspark.llm import search

DOCS = "doc_id long, text string, rank int, score string"
ITEMS = "item_id long, text string, doc_id string"
UPPER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def ranked(docs, items, top):
    counted = [(i, Counter(terms(text))) for i, text, *_ in docs]
    n, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * k + 1))) for t, k in df.items()}
    expected = []
    for item, text in {i[:2] for i in items}:
        scores = []
        for doc, count in counted:
            length = 10 + 90 * count.total() * n // total
            score = sum(weight[t] * (10**9 * count[t] // (1000 * count[t] + 8 * length)) for t in set(terms(text)) if t in count)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(expected, key=repr)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over a small vocabulary with common and rare words, and odd rows."""
    rng = random.Random(11)
    vocabulary = [rng.choice("abcdefgé0") * rng.randint(1, 3) + str(i) for i in range(150)]
    word = lambda: vocabulary[int(rng.random() ** 3 * 150)]
    text = lambda most: rng.choice([" ", "-", "\n"]).join(word() for _ in range(rng.randint(1, most)))
    docs = [(i, text(80), 1, "own") for i in range(400)]
    docs += [(400, None, 1, "own"), (401, "", 1, "own"), (402, "?! -", 1, "own"), (None, docs[3][1], 1, "own"), (403, "A0 " * 5000, 1, "own")]
    docs += [docs[5], (404, docs[5][1], 1, "own")]
    items = [(i, text(30), "own") for i in range(25)]
    items += [(25, None, "own"), (26, "nowhere else", "own"), (27, docs[5][1], "own"), (None, "a0", "own"), items[0]]
    return docs, items


@pytest.mark.parametrize(("top", "block", "turn"), [(10, 4 << 20, 10**6), (3, 2000, 60)])
def test_answers_equal_scoring_every_document(spark, rows, monkeypatch, top, block, turn):
    """The second case cuts the documents into many blocks and answers the queries in several turns."""
    monkeypatch.setattr(search, "TERMS_AT_ONCE", turn)
    docs, items = rows
    found = search.best_documents(spark.createDataFrame(docs, DOCS).repartition(2), spark.createDataFrame(items, ITEMS), top, block)
    assert sorted(map(tuple, found.collect()), key=repr) == ranked(docs, items, top)


def test_a_very_long_word_leaves_the_words_beside_it_findable(spark):
    """Made-up texts; the long word is one whole token, as in encoded data."""
    docs = [(1, "rare find", 1, "own"), (2, "rare " + "x" * 600, 1, "own"), (3, "other " + "x" * 600 + "y", 1, "own")]
    items = [(0, "a rare find", "own"), (1, "x" * 600, "own")]
    for block in (4 << 20, 1):  # all documents together, and each by itself
        found = search.best_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 10, block)
        assert sorted(map(tuple, found.collect()), key=repr) == ranked(docs, items, 10)


def test_joint_maxima_tighten_the_bound():
    joint = np.array([[5, 7], [7, 6]])
    assert search.reach([5, 6, 9], [0, 1, -1], joint) == [0, 5, 7, 16]
    assert search.reach([5, 6, 9], [0, -1, 1], joint) == [0, 5, 11, 20]


def test_empty_tables(spark, rows):
    docs, items = spark.createDataFrame(rows[0], DOCS), spark.createDataFrame(rows[1], ITEMS)
    assert search.best_documents(docs.limit(0), items).collect() == []
    assert search.best_documents(docs, items.limit(0)).collect() == []
