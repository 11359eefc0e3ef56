"""Phrase mining on small built tables, compared with counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from railspark.llm import phrases

DOCS = "doc_id long, text string, lang string, count string, length string"
UPPER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, a set phrase that one language repeats, and odd rows."""
    rng = random.Random(3)
    word = lambda: rng.choice(["La", "casa", "É", "été", "of", "the", "a\x01b", "x" * 600, "9"])
    mark = lambda: rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "\r\n", "; "])
    texts = ["".join(word() + mark() for _ in range(rng.randint(1, 60))) for _ in range(120)]
    texts += ["By The Power of rail, by the power of rail"] * 20
    texts += [None, "", " \t\n", "...", "one", "same " * 300]
    langs = ["en", "fr", None, "und", "new lang"]
    return [(i, t, langs[i % 5], "own", "own") for i, t in enumerate(texts)]


def scored(rows, min_count, cover, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    expected = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        longer[p[i:j]] = max(longer[p[i:j]], a)
        best = []
        for p, a in frequent.items():
            if 100 * longer[p] < cover * a:
                cuts = [(1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                best.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            expected.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(expected)


@pytest.mark.parametrize(("min_count", "cover", "top", "sample"), [(6, 100, 2000, 0.5), (4, 80, 15, 0.02)])
def test_scores_equal_a_full_count(spark, rows, min_count, cover, top, sample):
    """A sample of two documents in a hundred proposes next to nothing, so that further passes must find the rest."""
    docs = spark.createDataFrame([*rows, rows[0]], DOCS).repartition(3)
    found = phrases.collocations(docs, min_count, cover, top, sample=sample)
    assert sorted(map(tuple, found.collect())) == scored([*rows, rows[0]], min_count, cover, top)


def test_a_full_table_of_bits_changes_nothing(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    found = phrases.collocations(docs, 6, n_bits=64)
    assert sorted(map(tuple, found.collect())) == scored(rows, 6, 100, 2000)


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []
