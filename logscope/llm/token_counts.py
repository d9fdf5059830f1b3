"""Token counts of texts under a unigram tokenizer, without building the tokens.

The best way to cut a word into tokens is the one whose scores add up to the
most. The best score of each beginning of a word depends only on that
beginning. The distinct words of the corpus are therefore sorted into a trie,
whose nodes are worked out once for all words below them; the end of each word
holds its count.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.bpe import PATTERN, distinct_pieces, read_ranks, text_pieces
from logscope.llm.sorted_files import SortedFiles, write_sorted
from logscope.llm.tables import stored
from logscope.llm.words import slices, span_hashes
from logscope.sources.tables import read_table


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Unigram scores for a vocabulary that only has ranks: the chance of a token falls as one over its rank.

    Single bytes come first in such files whatever their frequency, so they
    score as the last rank.
    """
    last = len(ranks) + 1
    return {token: -math.log(last if len(token) == 1 else rank + 1) for token, rank in ranks.items()}


def count_pieces(words: list[bytes], scores: dict[bytes, float]) -> dict[bytes, int]:
    """The number of tokens in the best cut of each word; of equally good cuts, the one with fewer.

    All single bytes must have a score. Sorted words share the nodes of their
    common beginning, and only the path to the current word is held.
    """
    longest = max(map(len, scores))
    best, counts, before, found = [0.0], [0], b"", {}
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix([before, word]))
        del best[shared + 1 :], counts[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, fewest = -math.inf, 0
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or score == top and counts[start] + 1 < fewest:
                        top, fewest = score, counts[start] + 1
            best.append(top)
            counts.append(fewest)
        found[word], before = counts[-1], word
    return found


def count_tokens(documents: DataFrame, scores: dict[bytes, float], pattern: str = PATTERN) -> DataFrame:
    """Add ``n_tokens``, the tokens in ``text``, whose pattern matches are cut one by one.

    All columns stay; an existing ``n_tokens`` is replaced. A null or empty
    text has none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(scores)
    pieces = (
        documents.select("text")
        .mapInArrow(distinct_pieces, "key long, piece binary")
        .groupBy("key")
        .agg(F.first("piece").alias("piece"))
    )
    counted = stored(
        pieces.mapInArrow(lambda batches: _count(batches, shared.value, pattern), "key long, tokens long"),
        "counted-pieces",
    )
    files = write_sorted(counted, "piece-counts")
    rows = documents.drop("n_tokens")
    schema = rows.withColumn("n_tokens", F.lit(0).cast("long")).schema
    return rows.mapInArrow(lambda batches: _look_up(batches, files), schema)


def _count(batches: Iterator[pa.RecordBatch], scores: dict[bytes, float], pattern: str) -> Iterator[pa.RecordBatch]:
    split = regex.compile(pattern).findall
    for batch in batches:
        pieces = batch.column("piece").to_pylist()
        words = [[word.encode() for word in split(piece.decode("utf-8", "replace"))] for piece in pieces]
        found = count_pieces([word for several in words for word in several], scores)
        tokens = pa.array([sum(found[word] for word in several) for several in words], pa.int64())
        yield pa.record_batch([batch.column("key"), tokens], ["key", "tokens"])


def _look_up(batches: Iterator[pa.RecordBatch], files: list[tuple[int, str]]) -> Iterator[pa.RecordBatch]:
    table = SortedFiles(files)
    for batch in slices(batches, "text"):
        data, starts, ends, first = text_pieces(batch.column("text"))
        keys, where = np.unique(span_hashes(data, starts, ends).view(np.int64), return_inverse=True)
        (tokens,) = table.numbers(keys, ["tokens"])
        running = np.append(0, np.cumsum(tokens[where])).astype(np.int64)
        yield batch.append_column("n_tokens", pa.array(np.diff(running[first])))


def counted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens in each document.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names, scored by rank.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, rank_scores(ranks)).select("doc_id", "n_tokens")
