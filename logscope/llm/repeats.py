"""Removal of passages that an earlier document already holds.

Documents meet on winnowed anchors. Of the short word runs inside a window of
``length`` words, the one with the smallest hash is the window's anchor, so
equal windows always have equal anchors, and neighbouring windows mostly
share theirs. The stretch of windows around one anchor is the match extended
as far as it goes both ways:

1. A stretch that an earlier document holds as a whole is a repeat.
2. Stretches that share an anchor but differ at an end are cut into pieces of
   eight windows, counted from the anchor, and these are compared again.
3. Only in pieces that still differ are single windows compared.

Each step compares hashes, so thousands of copies of a passage meet in a minimum
instead of in pairs.

Overlapping repeats are joined into maximal ones before they are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.llm.tables import sized, spare_name, stored
from logscope.llm.words import (
    Words,
    gram_hashes,
    mix,
    signed,
    slices,
    within_text,
)
from logscope.sources.tables import read_table

ANCHOR_WORDS = 12
PIECE = 8
_STEP = np.uint64(0xA0761D6478BD642F)


def repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Passages of at least ``length`` words that also occur in a document with a smaller id.

    ``documents`` has ``doc_id`` (an integer) and ``text``. Returns
    ``(doc_id, digest, start, stop)``: the words from ``start`` up to ``stop``
    of the text with that 64-bit digest, each passage as long as it goes.
    Rows without text or id hold no passages and are no source of any; rows
    that repeat an id never make each other's text a repeat.
    """
    texts = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text"
    )
    stretches = stored(
        texts.mapInArrow(
            lambda batches: _stretches(batches, length),
            "doc_id long, digest long, anchor long, content long, start int, windows int",
        ),
        "stretches",
    )
    anchors = (
        stretches.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
            (F.min("content") != F.max("content")).alias("varies"),
        )
        .where("first < last")
        .select("anchor", "varies")
    )
    shared = stored(stretches.join(anchors, "anchor"), "shared-stretches")
    stretches = stored(_with_holders(shared, "stretches"), "matched-stretches")
    open_texts = stored(
        stretches.where("varies and not repeated")
        .groupBy("doc_id", "digest")
        .agg(F.sort_array(F.collect_list(F.struct("start", "windows"))).alias("stretches")),
        "open-stretches",
    )
    pieces = stored(
        texts.join(sized(open_texts, lists="stretches"), ["doc_id", "digest"]).mapInArrow(
            lambda batches: _pieces(batches, length),
            "doc_id long, digest long, anchor long, content long, start int, windows int, hashes array<long>",
        ),
        "pieces",
    )
    pieces = stored(_with_holders(pieces, "pieces"), "matched-pieces")
    windows = pieces.where("not repeated").select(
        "doc_id", "digest", "anchor", "start", F.posexplode("hashes").alias("_at", "content")
    )
    windows = stored(windows.withColumn("start", F.expr("start + _at")).withColumn("windows", F.lit(1)).drop("_at"), "windows")
    parts = [
        part.where("repeated").select("doc_id", "digest", "start", "windows")
        for part in (stretches, pieces, _with_holders(windows, "windows"))
    ]
    return _joined(parts[0].union(parts[1]).union(parts[2]), length)


def _with_holders(parts: DataFrame, label: str) -> DataFrame:
    """Add ``repeated`` to stored parts of texts: whether a document with a smaller id has the same content.

    The first holders are stored before they are joined, which lets Spark
    split the rows of a very common passage among tasks.
    """
    holders = (
        parts.groupBy("anchor", "content")
        .agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"))
        .where("holder < last")
        .drop("last")
    )
    marked = parts.join(stored(holders, f"{label}-holders"), ["anchor", "content"], "left")
    return marked.withColumn("repeated", F.expr("coalesce(holder < doc_id, false)")).drop("holder")


def _joined(found: DataFrame, length: int) -> DataFrame:
    """Join overlapping or touching repeats of a text."""
    text = Window.partitionBy("doc_id", "digest")
    before = text.orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    so_far = text.orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)
    return (
        found.select("doc_id", "digest", "start", (F.expr(f"start + windows + {length - 1}")).alias("stop"))
        .distinct()
        .withColumn("_new", F.coalesce(F.col("start") > F.max("stop").over(before), F.lit(True)))
        .withColumn("_passage", F.sum(F.col("_new").cast("int")).over(so_far))
        .groupBy("doc_id", "digest", "_passage")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("_passage")
    )


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """Cut out of each text the passages found by ``repeated_passages``.

    Returns all rows and columns of ``documents``, plus ``n_words`` (words
    before the cut) and ``n_removed``; columns that already have these names
    are replaced. What is kept stays as it was, white space included. A null
    text stays null and counts as no words.
    """
    passages, digest = spare_name(documents, "_passages"), spare_name(documents, "_digest")
    id_name = spare_name(documents, "_id")
    cuts = stored(
        repeated_passages(documents, length)
        .groupBy(F.col("doc_id").alias(id_name), F.col("digest").alias(digest))
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(passages)),
        "passages",
    )
    rows = documents.drop("n_words", "n_removed")
    held = rows.withColumns({id_name: F.col("doc_id").cast("long"), digest: F.xxhash64("text")})
    joined = held.join(sized(cuts, lists=passages), [id_name, digest], "left").select(*rows.columns, passages)
    schema = rows.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return joined.mapInArrow(lambda batches: _cut(batches, passages), schema)


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring windows of a text that share their anchor, as one row with a hash of their words."""
    inner = min(ANCHOR_WORDS, length)
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        at = within_text(words, length)
        if not len(at):
            continue
        hashes = words.hashes()
        anchors = _least(gram_hashes(hashes, inner), length - inner + 1)[at]
        text = np.searchsorted(words.first, at, side="right") - 1
        new = np.ones(len(at), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(at)))
        place = (np.arange(len(at)) - np.repeat(heads, sizes)).astype(np.uint64)
        content = np.add.reduceat(mix(gram_hashes(hashes, length)[at] + place * _STEP), heads)
        owner = text[heads]
        yield pa.record_batch(
            [
                batch.column("doc_id").take(pa.array(owner)),
                batch.column("digest").take(pa.array(owner)),
                signed(anchors[heads]),
                signed(mix(content + sizes.astype(np.uint64))),
                pa.array((at[heads] - words.first[owner]).astype(np.int32)),
                pa.array(sizes.astype(np.int32)),
            ],
            ["doc_id", "digest", "anchor", "content", "start", "windows"],
        )


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The listed stretches in pieces of up to ``PIECE`` windows, with the hashes of the windows.

    Pieces start at fixed distances from the anchor, so that equal passages
    are cut alike whatever stands around them.
    """
    inner = min(ANCHOR_WORDS, length)
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        hashes = words.hashes()
        grams, contents = gram_hashes(hashes, inner), gram_hashes(hashes, length)
        nearest = _least_at(grams, length - inner + 1)
        lists = batch.column("stretches")
        spans = lists.flatten()
        owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        start, sizes = (spans.field(name).to_numpy() for name in ("start", "windows"))
        if not len(start):
            continue
        stretch = np.repeat(np.arange(len(start)), sizes)
        at = words.first[owner[stretch]] + start[stretch] + np.arange(len(stretch)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ahead = nearest[at]
        new = np.ones(len(at), bool)
        new[1:] = (stretch[1:] != stretch[:-1]) | (ahead[1:] != ahead[:-1]) | ((ahead - at)[1:] // PIECE != (ahead - at)[:-1] // PIECE)
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(at)))
        place = (np.arange(len(at)) - np.repeat(heads, sizes)).astype(np.uint64)
        content = np.add.reduceat(mix(contents[at] + place * _STEP), heads)
        row = owner[stretch[heads]]
        yield pa.record_batch(
            [
                batch.column("doc_id").take(pa.array(row)),
                batch.column("digest").take(pa.array(row)),
                signed(grams[ahead[heads]]),
                signed(mix(content + sizes.astype(np.uint64))),
                pa.array((at[heads] - words.first[row]).astype(np.int32)),
                pa.array(sizes.astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(np.append(heads, len(at)).astype(np.int32)), signed(contents[at])),
            ],
            ["doc_id", "digest", "anchor", "content", "start", "windows", "hashes"],
        )


def _least_at(values: np.ndarray, width: int) -> np.ndarray:
    """Where the first smallest of each ``width`` neighbouring values is."""
    places, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        size += step
    return places


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _cut(batches: Iterator[pa.RecordBatch], passages: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        texts, cuts = batch.column("text").to_pylist(), batch.column(passages).to_pylist()
        removed = np.zeros(len(texts), np.int64)
        for row, found in enumerate(cuts):
            if found:
                first, last = words.first[row], words.first[row + 1]
                begin, end = words.offsets[row], words.offsets[row + 1]
                kept, at = [], begin
                for cut in found:
                    after = first + cut["stop"]
                    kept.append(words.data[at : words.starts[first + cut["start"]]].tobytes())
                    at = words.starts[after] if after < last else end
                    removed[row] += cut["stop"] - cut["start"]
                texts[row] = b"".join([*kept, words.data[at:end].tobytes()]).decode("utf-8", "replace")
        columns = {name: batch.column(name) for name in batch.schema.names if name != passages}
        columns["text"] = pa.array(texts, pa.string())
        yield pa.record_batch(columns | {"n_words": pa.array(words.counts), "n_removed": pa.array(removed)})


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words, how many an earlier document already holds, and a digest of the rest.

    Passages count from 50 words on. ``kept_sha256`` is taken over the kept
    words joined by single spaces.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(documents, 50).select(
        "doc_id", "n_words", "n_removed", F.sha2(plain.cast("binary"), 256).alias("kept_sha256")
    )
