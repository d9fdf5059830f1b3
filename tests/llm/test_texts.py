"""Text operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import tempfile
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from corpus_pipeline import keep_one_of_near_copies
from logscope.llm import bpe, ngram_model
from logscope.llm.mixing import document_copies, mix_sources
from logscope.llm.near_duplicates import near_duplicate_groups
from logscope.llm.ngram_model import score_texts, train_ngram_model
from logscope.llm.quality import score_quality, train_quality
from logscope.llm.repeats import documents_without_repeats, remove_repeats
from logscope.llm.token_counts import count_pieces, count_tokens
from logscope.llm.words import Words

ODD_TEXTS = [None, "", "  ", "one", "\n\n a \n b   c\x1c\n", "don't 's\r\n\r\n", "中文 字　　 三", "x" * 300]
SCHEMA = "doc_id long, text string, source string, digest string, n_words string, size string"


def _documents(spark, texts, sources=("a",)):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(n, text, sources[n % len(sources)], "d", "w", "s") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _words(rng, count):
    return " ".join(f"w{rng.randrange(1000)}" for _ in range(count))


def test_passages_of_earlier_documents_are_cut(spark):
    rng = random.Random(3)
    passage, other = _words(rng, 60), _words(rng, 30)
    texts = [
        f"start\n{passage} end",
        f"{other}\n\n{passage} tail of it",
        " ".join(passage.split()[5:56]),
        " ".join(passage.split()[5:54]),
        "again " * 70,
        "again " * 55 + "differs",
        *ODD_TEXTS,
    ]
    rows = {row["doc_id"]: row for row in remove_repeats(_documents(spark, texts), 50).collect()}
    assert [rows[n]["n_removed"] for n in range(6)] == [0, 60, 51, 0, 0, 55]
    assert rows[1]["text"] == f"{other}\n\ntail of it" and rows[2]["text"] == "" and rows[0]["text"] == texts[0]
    assert [rows[n]["text"] for n in range(6, 14)] == ODD_TEXTS
    assert rows[0]["digest"] == "d"
    assert remove_repeats(_documents(spark, []).limit(0), 50).count() == 0


def test_cut_words_and_digests_match_comparing_all_windows(spark):
    rng = random.Random(13)
    passages = [_words(rng, size).split() for size in (50, 57, 70, 140)] + [["again"] * 90, ["to", "and"] * 40]
    texts = []
    for _ in range(160):
        words = []
        for _ in range(rng.randrange(4)):
            held = rng.choice(passages)
            start = rng.choice((0, 0, rng.randrange(20)))
            words += held[start : len(held) - rng.choice((0, 0, rng.randrange(20)))] + _words(rng, rng.choice((0, 1, 30))).split()
        texts.append(rng.choice((" ", "\n ", "\t")).join(words))
    texts += ODD_TEXTS + texts[:5]
    folder = tempfile.mkdtemp(prefix="repeats-")
    spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = {row["doc_id"]: tuple(row)[1:] for row in documents_without_repeats(spark, folder).collect()}
    seen = set()
    for doc, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[n : n + 50]) for n in range(len(words) - 49)]
        cut = {place for n, window in enumerate(windows) if window in seen for place in range(n, n + 50)}
        seen.update(windows)
        kept = " ".join(word for n, word in enumerate(words) if n not in cut)
        assert found[doc] == (len(words), len(cut), hashlib.sha256(kept.encode()).hexdigest())


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    base = _words(rng, 120).split()
    texts = [*ODD_TEXTS, "one", "One two", "one TWO", " ".join(base), " ".join(base).upper()]
    for edits in (1, 1, 2, 3, 4, 6):
        copy = list(base)
        for at in rng.sample(range(120), edits):
            copy[at] = "changed"
        texts.append(" ".join(copy))

    def runs(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()

    sets, group = [runs(text) for text in texts], list(range(len(texts)))
    for one in range(len(texts)):
        for two in range(one):
            if sets[one] and 100 * len(sets[one] & sets[two]) >= 85 * len(sets[one] | sets[two]):
                low, high = sorted((group[one], group[two]))
                group = [low if name == high else name for name in group]
    found = near_duplicate_groups(_documents(spark, texts), 85).collect()
    assert {tuple(row) for row in found} == {
        (n, len(sets[n]), group[n], group[n] == n) for n in range(len(texts))
    }
    assert near_duplicate_groups(_documents(spark, []).limit(0)).count() == 0


def test_encoding_equals_the_public_library(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(rank_file), special_tokens={})
    texts = [*ODD_TEXTS, "The same words, the same words.", "😀 é <|endoftext|>"]
    rows = bpe.decode_tokens(bpe.encode_texts(_documents(spark, texts), rank_file), rank_file).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = [number for number, in struct.iter_unpack("<I", row["token_ids"])]
        assert ids == library.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


def test_counts_come_from_the_best_of_all_cuts(spark):
    scores = {**{bytes([n]): -9.0 for n in range(256)}, b"ab": -2.0, b"abc": -8.0, b"ca": -3.0, b"bca": -4.5, b" ": -1.0}

    def best(word):
        if not word:
            return 0.0, 0
        ways = [(scores[word[:n]], n) for n in range(1, len(word) + 1) if word[:n] in scores]
        return max(((s + best(word[n:])[0], best(word[n:])[1] - 1) for s, n in ways))

    words = [bytes(random.Random(n).choices(b"abc", k=n % 9)) for n in range(60)]
    assert count_pieces(words, scores) == {word: -best(word)[1] for word in words}
    rows = count_tokens(_documents(spark, ["abca ab", None, ""]), scores).orderBy("doc_id").collect()
    assert [row["n_tokens"] for row in rows] == [-best(b"abca")[1] - best(b" ab")[1], 0, 0]


def test_model_of_three_words_equals_the_formula(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "PART_BYTES", 100)
    rng = random.Random(8)
    vocabulary = [f"w{n}" for n in range(60)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (n + 1) for n in range(60)], k=12)) for _ in range(60)]
    texts += ["w0 w1 w2 " * 300]
    model = train_ngram_model(_documents(spark, texts))
    tokens = [[*text.split(), "</s>"] for text in texts]
    words = Counter(word for text in tokens for word in text)
    triples = Counter(run for text in tokens for run in zip(["<s>", "<s>", *text], ["<s>", *text], text))
    pairs = Counter(run[1:] for run in triples)
    singles = Counter(run[1:] for run in pairs)

    def discounts(counts):
        n = [0, *(sum(count == k for count in counts.values()) for k in range(1, 5))]
        share = n[1] / (n[1] + 2 * n[2])
        steps = [k - (k + 1) * share * n[k + 1] / n[k] for k in (1, 2, 3)]
        return [0, *(min(max(step, 0), k) for k, step in enumerate(steps, 1))]

    levels = {len(next(iter(counts))): (counts, discounts(counts)) for counts in (singles, pairs, triples)}

    def chance(run):
        if not run:
            return 1 / (len(words) + 1)
        counts, off = levels[len(run)]
        after = [count for other, count in counts.items() if other[:-1] == run[:-1]]
        if not after:
            return chance(run[1:])
        left = sum(off[min(count, 3)] for count in after)
        return (counts[run] - off[min(counts[run], 3)] + left * chance(run[1:])) / sum(after)

    assert sum(chance(("w0", "w1", word)) for word in [*words, "unseen"]) == pytest.approx(1)
    asked = ["w0 w1 W0 unseen w2 w55", None, "", texts[0], "w0 w1 w2 w0 w1 w2"]
    for row in score_texts(_documents(spark, asked), model).collect():
        text = [*(asked[row["doc_id"]] or "").lower().split(), "</s>"]
        assert (row["n_tokens"], row["n_known"]) == (len(text), sum(word in words for word in text))
        want = sum(math.log10(chance(run)) for run in zip(["<s>", "<s>", *text], ["<s>", *text], text))
        base = sum(math.log10((words[word] + 1) / (words.total() + len(words) + 1)) for word in text)
        assert (row["score"], row["base_score"]) == pytest.approx((want, base))


def test_unseen_word_is_not_taken_for_one_with_a_similar_hash(spark):
    names = [f"w{n}" for n in range(400_000)]
    hashes = Words(pa.array([" ".join(names)])).hashes() >> np.uint64(32)
    order = np.argsort(hashes)
    at = np.flatnonzero(np.diff(hashes[order]) == 0)[0]
    known, similar = names[order[at]], names[order[at + 1]]
    model = train_ngram_model(_documents(spark, [f"a {known} b", f"c {known} b", "a b", "b c a"]))
    scores = [row["score"] for row in score_texts(_documents(spark, [f"a {similar}", "a unseen"]), model).collect()]
    assert scores[0] == pytest.approx(scores[1])


def test_near_copies_are_judged_by_row_where_ids_repeat(spark):
    rng = random.Random(9)
    text, other = _words(rng, 200), _words(rng, 200)
    rows = [(1, text), (1, text), (5, other), (5, text + " end"), (7, None), (7, None), (None, text)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in keep_one_of_near_copies(spark, documents, "").collect()]
    assert Counter(kept) == Counter([(1, text), (5, other), (7, None), (None, text)])


def test_quality_model_learns_and_survives_odd_rows(spark):
    rng = random.Random(4)
    good = [_words(rng, 30) + "." for _ in range(150)]
    bad = [" ".join(word + "###" for word in _words(rng, 30).split()) for _ in range(150)]
    documents = _documents(spark, [text for pair in zip(good, bad) for text in pair] + ODD_TEXTS)
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = [row["score"] for row in score_quality(documents, train_quality(documents, labels)).orderBy("doc_id").collect()]
    assert all((scores[n] >= 0.5) == (n % 2 == 0) for n in range(200, 300))
    assert all(0 <= score <= 1 for score in scores)
    unlearned = score_quality(documents, train_quality(documents, labels.limit(0)))
    assert {row["score"] for row in unlearned.select("score").collect()} == {0.5}


def test_mixing_meets_targets_and_repeats_itself(spark):
    texts = ["word " * 10] * 900 + [None, ""]
    documents = _documents(spark, texts, ("x", "y", None))
    rows = document_copies(documents).collect()
    sizes, targets, taken = {}, {}, Counter()
    for row in rows:
        sizes[row["source"]], targets[row["source"]] = row["source_size"], row["target"]
        taken[row["source"]] += row["size"] * row["copies"]
    assert sizes == {"x": 3000, "y": 3000, None: 3000}
    assert targets == pytest.approx({"x": 6000, "y": 5000, None: 2500})
    assert taken == pytest.approx(targets, rel=0.1)
    assert sorted(map(str, rows)) == sorted(map(str, document_copies(documents).collect()))
    mixed = mix_sources(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(row["copies"] for row in rows)


def test_mixing_meets_the_targets_of_small_sources_with_long_documents(spark):
    rows = [(n, "word " * (2000 if n % 20 == 0 else 3 + n % 9), f"s{n % 4}") for n in range(160)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for row in document_copies(documents).collect():
        taken[row["source"]] += row["size"] * row["copies"]
        target[row["source"]] = row["target"]
    assert all(abs(taken[source] - target[source]) <= 0.15 * target[source] for source in target if target[source] >= 500)


def test_a_very_long_word_gets_the_ids_of_the_public_library():
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = bpe.read_ranks(rank_file)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = np.random.default_rng(4).choice(list("aeinorst"), 100_000)
    words = ["".join(letters), "a" * 100_001, "".join(letters[:50])]
    batch = pa.record_batch([pa.array(range(3), pa.int64()), pa.array([word.encode() for word in words])], ["key", "piece"])
    (encoded,) = bpe._encode_pieces(iter([batch]), ranks, bpe._merges(ranks), bpe.PATTERN)
    for word, ids in zip(words, encoded.column("ids").to_pylist()):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(word)


def test_decoding_many_ids_takes_little_memory():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = sorted(ranks, key=ranks.get)
    ids = np.random.default_rng(5).integers(0, len(tokens), (40, 50_000)).astype("<u4")
    batch = pa.record_batch([pa.array([row.tobytes() for row in ids])], ["token_ids"])
    tracemalloc.start()
    decoded, start = [], tracemalloc.get_traced_memory()[0]
    for part in bpe._decode(iter([batch]), ranks):
        decoded += part.column("decoded").to_pylist()
    held, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert decoded == [b"".join([tokens[n] for n in row]) for row in ids.tolist()]
    assert peak - held < 40e6
