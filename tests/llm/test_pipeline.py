"""Stages of the corpus pipeline on small odd rows made up for the tests."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, cut_repeated_passages, encode, keep_good_texts, mix_by_source

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, N_Words string, size string, target int"


def _good(rng):
    return " ".join(rng.choice("the river runs past old mills and quiet farms toward sea towns".split()) for _ in range(40)).capitalize() + "."


def _bad(rng):
    return " ".join("".join(rng.choice("#$%&*0123XQZ") for _ in range(6)) for _ in range(40))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    return [(_good if n % 2 else _bad)(rng) for n in range(240)] + [None, "", "  "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, text, "en", ("a", "b", None)[n % 3], 7, "own", "mine", "large", n) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[1], rows[1], (None, "no id", None, "a", 7, "own", "mine", "large", 0)], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, texts, docs):
    target = tempfile.mkdtemp(prefix="pipeline-")
    docs.write.parquet(f"{target}/documents.parquet")
    labels = [(n, n % 2, 0) for n in range(0, 240) if n % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{target}/labels.parquet")
    return target


def _own_columns_stay(result, docs):
    assert result.columns == docs.columns and result.dtypes == docs.dtypes
    assert all((row["score"], row["N_Words"], row["size"]) == ("own", "mine", "large") for row in result.collect())


def test_only_good_texts_stay(spark, docs, folder, texts):
    kept = keep_good_texts(spark, docs, folder)
    _own_columns_stay(kept, docs)
    found = Counter(row["doc_id"] for row in kept.collect())
    assert all(found[n] == (n % 2) * (3 if n == 1 else 1) for n in range(240))


def test_repeats_are_cut_once_and_odd_rows_stay(spark, docs, folder, texts):
    passage = " ".join(f"w{n}" for n in range(60))
    longer = docs.unionByName(spark.createDataFrame(
        [(1000, passage, "en", "a", 1, "own", "mine", "large", 0), (1001, passage, "en", "a", 1, "own", "mine", "large", 0),
         (1002, f"new words {passage}", "en", "a", 1, "own", "mine", "large", 0)], SCHEMA
    ))
    cut = cut_repeated_passages(spark, longer, folder)
    _own_columns_stay(cut, docs)
    found = {row["doc_id"]: row for row in cut.collect()}
    assert 1001 not in found and found[1000]["text"] == passage
    assert (found[1002]["text"], found[1002]["n_chars"]) == ("new words ", 10)
    assert [found[n]["text"] for n in (240, 241, 242, None)] == [None, "", "  ", "no id"]
    assert cut.count() == longer.count() - 1


def test_mix_repeats_whole_rows(spark, docs, folder):
    mixed = mix_by_source(spark, docs, folder)
    _own_columns_stay(mixed, docs)
    assert set(mixed.collect()) <= set(docs.collect())


def test_every_row_is_encoded(spark, docs, folder, texts):
    rows = encode(spark, docs, folder).collect()
    assert len(rows) == docs.count() and all(row["exact"] for row in rows)
    assert all(not row["token_ids"] for row in rows if row["doc_id"] in (240, 241))


def test_the_whole_pipeline_keeps_one_of_each_good_text(spark, folder, texts):
    assert [stage.__module__ for _, stage in STAGES] == ["corpus_pipeline"] * 5
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {row["doc_id"] for row in rows}
    assert kept and all(row["exact"] for row in rows)
    assert all(doc is None or doc >= 240 or doc % 2 for doc in kept)
