"""Archives and vector operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from logscope.llm import similar_vectors
from logscope.llm.neighbours import nearest_neighbours
from logscope.llm.similar_vectors import link_similar
from logscope.llm.warc import read_archives, train_dictionary, write_archives

SCHEMA = "vec_id long, embedding array<float>, label int, size string"
ODD_VECTORS = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [1.0, 2.0], []]


def test_archives_give_back_every_page(spark):
    long, longer = "ü" * 600, "<p>page</p>" * 500
    pages = [(1, long), (2, "short"), (3, long), (4, "short"), (5, None), (6, longer), (7, "a\r\n\r\nb"), (9, long)]
    rows = [(page, f"http://example.com/{page} x" if page != 2 else None, html, "p") for page, html in pages]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    found = {row["page_id"]: row for row in read_archives(write_archives(frame)).collect()}
    for page, html in pages:
        payload, row = (html or "").encode(), found[page]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 9) if page in (1, 3) else ("response", None))
    assert read_archives(write_archives(frame.limit(0))).count() == 0


def test_dictionary_learns_whole_records_in_any_row_order(spark):
    rng = np.random.default_rng(6)
    rows = [(n, f"http://example.com/{n}", f"<p>{' '.join(map(str, rng.integers(0, 999, 300)))}</p>") for n in range(1500)]
    schema, now = "page_id long, url string, html string", "2026-01-01T00:00:00Z"
    first, second = (train_dictionary(spark.createDataFrame(part, schema), now) for part in (rows, rows[::-1]))
    assert b"WARC-Payload-Digest" in first and first == second


def _vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 8))
    rows = np.concatenate([centres[n % 6] + rng.standard_normal(8) * 0.25 for n in range(180)]).reshape(-1, 8)
    rows = np.concatenate([rows, rows[:4] * 3]).astype(np.float32)
    held = [(n, row.tolist(), n % 2, "s") for n, row in enumerate(rows)]
    odd = [(1000 + n, row, 1, "s") for n, row in enumerate(ODD_VECTORS)] + [(2000, rows[0].tolist(), None, "s")]
    return rows.astype(float), spark.createDataFrame(held + odd, SCHEMA)


def test_links_match_all_pairs(spark, monkeypatch):
    rows, frame = _vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
    for block in (8192, 20):
        monkeypatch.setattr(similar_vectors, "BLOCK_VECTORS", block)
        found = {row["vec_id"]: tuple(row)[1:] for row in link_similar(frame, 0.93).collect()}
        assert all(found[n] == (linked[n].sum(), group[n], group[n] == n) for n in range(len(rows)))
        assert all(found[n] == (0, n, True) for n in found if n >= 1000)
    assert link_similar(frame.limit(0)).count() == 0


def test_neighbours_are_ranked_by_exact_cosine(spark):
    rows, frame = _vectors(spark)
    found = nearest_neighbours(frame, frame.where("vec_id % 50 = 0"), 5).collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    for query in range(0, len(rows), 50):
        mine = sorted((row["rank"], row["vec_id"], row["score"]) for row in found if row["query_id"] == query)
        scores = unit @ unit[query]
        scores[query] = -2
        # The vector without a label is a copy of the first one and takes part here.
        scores = np.append(scores, unit[0] @ unit[query])
        assert [rank for rank, _, _ in mine] == [1, 2, 3, 4, 5]
        np.testing.assert_allclose([score for _, _, score in mine], -np.sort(-scores)[:5], atol=1e-9)
    assert nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0


def test_most_of_the_nearest_are_found_among_vectors_without_clusters(spark):
    rows = np.random.default_rng(5).standard_normal((6000, 48))
    frame = spark.createDataFrame(pa.table({"vec_id": np.arange(6000), "embedding": pa.array(rows.tolist())}))
    found = nearest_neighbours(frame, frame.where("vec_id % 50 = 0"), 5).collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    scores = unit[::50] @ unit.T
    scores[np.arange(120), np.arange(0, 6000, 50)] = -2
    nearest = {(query * 50, vector) for query, row in enumerate(scores) for vector in np.argsort(-row)[:5].tolist()}
    assert len(found) == 600
    assert len(nearest & {(row["query_id"], row["vec_id"]) for row in found}) >= 0.9 * 600


def test_links_among_hundreds_of_near_copies_match_all_pairs():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((3, 16))
    rows = np.concatenate([centres[n % 3] + rng.standard_normal(16) * 0.3 for n in range(900)]).reshape(-1, 16)
    rows = np.concatenate([rows, rng.standard_normal((600, 16)), rows[:100]])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    linked = rows @ rows.T >= 0.93
    np.fill_diagonal(linked, False)
    tree = similar_vectors.build_tree(rows)
    links, group = similar_vectors.walk(tree, tree, 0.93).totals()
    assert (links == linked[tree.order].sum(axis=1)).all()
    assert (group[:, None] == group)[linked[np.ix_(tree.order, tree.order)]].all()
    halves = [similar_vectors.build_tree(rows[half :: 2]) for half in (0, 1)]
    links, _ = similar_vectors.walk(*halves, 0.93).totals()
    between = linked[::2, 1::2]
    assert (links == np.append(between.sum(axis=1)[halves[0].order], between.sum(axis=0)[halves[1].order])).all()
