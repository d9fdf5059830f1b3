"""Ranked search against scoring every document, on small texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from logscope.llm import search as searching
from logscope.llm.search import best_columns, build_treap, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _ranked(documents, items, best):
    held = [(doc, Counter(_terms(text))) for doc, text in documents if doc is not None and _terms(text)]
    total, length = len(held), sum(sum(terms.values()) for _, terms in held)
    df = Counter(term for _, terms in held for term in terms)
    for item, text in items:
        scores = []
        for doc, terms in held:
            size = 75 + 25 * sum(terms.values()) * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 12 * size))
                for t in _terms(text) if terms[t]
            )
            scores += [(-score, doc)] * (score > 0)
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1))


def test_search_matches_scoring_every_document(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)] + ["É", "İx", "字", "a1"]

    def text(size):
        return rng.choice((" ", "-", "\n", "_")).join(rng.choice(words) for _ in range(size)).title()

    documents = [(n, text(rng.choice((1, 5, 40, 300)))) for n in range(400)]
    documents += [(1000 + n, documents[7][1]) for n in range(30)] + [(2000, None), (2001, ""), (2002, "--- !"), (None, "w1"), (5, "w1 w2")]
    items = [(n, text(rng.choice((1, 8, 60)))) for n in range(12)] + [(90, documents[7][1]), (91, None), (92, "unheard"), (3, "w1 w1 w2")]
    rng.shuffle(documents)
    frame = spark.createDataFrame([(doc, held, 1, "x") for doc, held in documents], "doc_id long, text string, item long, score string")
    asked = spark.createDataFrame([(item, held, 1) for item, held in items], "item_id long, text string, rank int")
    want = Counter(_ranked(documents, items, 20))
    for size, together in ((8192, 10_000), (40, 5)):
        monkeypatch.setattr(searching, "GRID_DOCUMENTS", size)
        monkeypatch.setattr(searching, "ITEMS_TOGETHER", together)
        assert Counter(map(tuple, search(frame, asked, 20).collect())) == want
    assert search(frame.limit(0), asked, 20).count() == 0 and search(frame, asked.limit(0), 20).count() == 0


def test_treap_search_equals_a_full_sum(monkeypatch):
    monkeypatch.setattr(searching, "_OPENED", 4)
    rng = np.random.default_rng(3)
    for size in (1, 2, 70, 1000):
        grid = np.where(rng.random((60, size)) < 0.2, rng.integers(1, 9, (60, size)), 0)
        grid[0, 0] = 1
        treap = build_treap(*np.nonzero(grid), grid[np.nonzero(grid)])
        for _ in range(20):
            terms, repeats = rng.choice(60, 6, replace=False), rng.integers(1, 4, 6)
            scores = repeats @ grid[terms]
            order = [n for n in np.lexsort((np.arange(size), -scores))[:10] if scores[n]]
            found, got = best_columns(treap, terms, repeats, 10)
            assert found.tolist() == order and got.tolist() == scores[order].tolist()
