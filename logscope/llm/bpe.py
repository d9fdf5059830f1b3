"""Byte-level BPE encoding and decoding with a public rank file.

Texts are cut before the white space in front of each word; no match of the
split pattern crosses such a cut. Each distinct piece of the corpus is encoded
once, by a recursive DuckDB query in each partition: rows of token positions
join the merge table, and every word contracts its leftmost pair of lowest
rank until none is left. Further pairs of that rank follow in the same step,
which changes nothing where each token of the file encodes to itself. Words are cut
where no token holds both bytes, so that long ones stay cheap.
The texts then look their pieces up in sorted files.
Decoding gathers the distinct runs of ids between word starts and joins their
bytes by an ordered aggregation.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.sorted_files import SortedFiles, write_sorted
from logscope.llm.tables import stored
from logscope.llm.words import Words, signed, slices, span_hashes, text_bytes
from logscope.sources.tables import read_table

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORDS_A_QUERY = 50_000
_ENCODE = """
with recursive steps as (
    select word, pos, pos + 1 as stop, token, false as done from letters
    union all
    (with now as (select * from steps where not done),
    pairs as (
        select l.word, l.pos, r.pos as gone, r.stop, rank
        from now l
        join now r on l.word = r.word and l.stop = r.pos
        join merges on tokens = (l.token << 32) | r.token
        qualify rank = min(rank) over (partition by l.word)
    ),
    chained as (
        select *, row_number() over w as place, coalesce(lag(gone) over w = pos, false) as follows
        from pairs window w as (partition by word order by pos)
    ),
    chosen as (
        select * from chained
        qualify (place - max(case when not follows then place end) over (partition by word order by pos)) % 2 = 0
    )
    select n.word, n.pos, coalesce(c.stop, n.stop), coalesce(c.rank, n.token), u.word is null
    from now n
    left join chosen c on c.word = n.word and c.pos = n.pos
    left join chosen g on g.word = n.word and g.gone = n.pos
    left join (select distinct word from chosen) u on u.word = n.word
    where g.word is null)
)
select word, list(token::uinteger order by pos) as ids from steps where done group by word order by word
"""
_DECODE = """
select run, list(piece order by pos) as pieces
from tokens join vocabulary using (id)
group by run order by run
"""


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: a token's bytes in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _merges(ranks: dict[bytes, int]) -> pa.Table:
    """All pairs of tokens that join to a token."""
    pairs = [
        (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    tokens, joined = zip(*pairs) if pairs else ((), ())
    return pa.table({"tokens": pa.array(tokens, pa.int64()), "rank": pa.array(joined, pa.int64())})


def _together(ranks: dict[bytes, int]) -> np.ndarray:
    """For each two bytes, whether they follow each other in some token."""
    data, last = np.frombuffer(b"".join(ranks), np.uint8), np.cumsum([len(token) for token in ranks]) - 1
    inside = np.delete(np.arange(len(data)), last)
    found = np.zeros((256, 256), bool)
    found[data[inside], data[inside + 1]] = True
    return found


def encode_texts(documents: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """Encode ``text`` into ``token_ids``: the ids as little-endian unsigned 32-bit integers.

    ``rank_file`` is a path on the driver. All columns stay; an existing
    ``token_ids`` is replaced. A null or empty text gives no ids. No special
    tokens are added or recognised.
    """
    context = documents.sparkSession.sparkContext
    ranks = read_ranks(rank_file)
    shared = context.broadcast((ranks, _merges(ranks)))
    pieces = (
        documents.select("text")
        .mapInArrow(distinct_pieces, "key long, piece binary")
        .groupBy("key")
        .agg(F.first("piece").alias("piece"))
    )
    encoded = stored(
        pieces.mapInArrow(lambda batches: _encode_pieces(batches, *shared.value, pattern), "key long, ids binary"),
        "encoded-pieces",
    )
    files = write_sorted(encoded, "piece-ids")
    rows = documents.drop("token_ids")
    schema = rows.withColumn("token_ids", F.lit(b"")).schema
    return rows.mapInArrow(lambda batches: _look_up(batches, files), schema)


def decode_tokens(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Turn ``token_ids``, as ``encode_texts`` writes them, back into bytes, as ``decoded``.

    All columns stay; an existing ``decoded`` is replaced. Null ids decode to
    no bytes, and unknown ids to none either.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    rows = tokens.drop("decoded")
    schema = rows.withColumn("decoded", F.lit(b"")).schema
    return rows.mapInArrow(lambda batches: _decode(batches, shared.value), schema)


def text_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, start and end of each piece, and the first piece of each text.

    A piece is a word with the white space before it. A word that ends in
    white space beyond ASCII stays joined to the next one, and what follows
    the last word is a piece of its own.
    """
    words = Words(texts)
    data, last = words.data, words.ends - 1
    back = [data[np.maximum(last - n, 0)] for n in range(3)] if len(last) else [np.zeros(0, np.uint8)] * 3
    odd = (back[0] >= 0x1C) & (back[0] <= 0x1F) | (back[0] >= 0x80) & (
        (back[1] == 0xC2) | (back[2] >= 0xE1) & (back[2] <= 0xE3) & _SPACE_ENDS[back[0]]
    )
    ends = np.union1d(words.ends[~odd], words.offsets[1:])
    ends = ends[ends > 0]
    starts = np.append(0, ends[:-1])[: len(ends)]
    return data, starts, ends, np.searchsorted(ends, words.offsets, side="right")


_SPACE_ENDS = np.zeros(256, bool)
_SPACE_ENDS[[*range(0x80, 0x8B), 0x9F, 0xA8, 0xA9, 0xAF]] = True


def distinct_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces that this task has not met before, with their hashes."""
    seen = np.zeros(0, np.uint64)
    for batch in slices(batches, "text"):
        data, starts, ends, _ = text_pieces(batch.column("text"))
        keys, first = np.unique(span_hashes(data, starts, ends), return_index=True)
        new = ~np.isin(keys, seen, assume_unique=True)
        keys, first = keys[new], first[new]
        seen = np.concatenate([seen, keys])
        held = data.tobytes()
        pieces = [held[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        yield pa.record_batch([signed(keys), pa.array(pieces, pa.binary())], ["key", "piece"])


def _encode_pieces(
    batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], merges: pa.Table, pattern: str
) -> Iterator[pa.RecordBatch]:
    split = regex.compile(pattern).findall
    letters = np.array([ranks[bytes([value])] for value in range(256)], np.int64)
    known = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
    together = _together(ranks)
    engine = _engine()
    engine.register("merge_rows", merges)
    engine.execute("create table merges as select * from merge_rows")
    for batch in batches:
        for at in range(0, batch.num_rows, _WORDS_A_QUERY):
            part = batch.slice(at, _WORDS_A_QUERY)
            words = [
                [word.encode() for word in split(piece.decode("utf-8", "replace"))]
                for piece in part.column("piece").to_pylist()
            ]
            new = list({word for several in words for word in several if word not in known})
            found = known | dict(zip(new, _contracted(engine, new, letters, together)))
            ids = [b"".join([found[word] for word in several]) for several in words]
            yield pa.record_batch([part.column("key"), pa.array(ids, pa.binary())], ["key", "ids"])


def _engine() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})


def _contracted(
    engine: duckdb.DuckDBPyConnection, words: list[bytes], letters: np.ndarray, together: np.ndarray
) -> list[bytes]:
    """The ids of each word, as bytes. Words are cut where ``together`` says that no token goes on."""
    if not words:
        return []
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(word) for word in words])
    opens = np.append(True, ~together[data[:-1], data[1:]])
    opens[ends[:-1]] = True
    starts, part = np.flatnonzero(opens), np.cumsum(opens) - 1
    engine.register("letters", pa.table({"word": part, "pos": np.arange(len(data)) - starts[part], "token": letters[data]}))
    ids = engine.sql(_ENCODE).to_arrow_table().column("ids").combine_chunks()
    joined = ids.values.to_numpy().astype("<u4").tobytes()
    cuts = ids.offsets.to_numpy()[np.append(0, part[ends - 1] + 1)] * 4
    return [joined[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def _look_up(batches: Iterator[pa.RecordBatch], files: list[tuple[int, str]]) -> Iterator[pa.RecordBatch]:
    table = SortedFiles(files)
    for batch in slices(batches, "text"):
        data, starts, ends, first = text_pieces(batch.column("text"))
        keys, where = np.unique(span_hashes(data, starts, ends).view(np.int64), return_inverse=True)
        yield batch.append_column("token_ids", _gathered(table.bytes(keys, "ids"), where, first))


def _gathered(values: pa.Array, where: np.ndarray, first: np.ndarray) -> pa.Array:
    """Join the values at ``where`` for each row, whose own start at ``first``."""
    taken = values.take(pa.array(where))
    _, ends, data = taken.buffers()
    bounds = np.frombuffer(ends, np.int64)[: len(taken) + 1][first] if len(taken) else np.zeros(len(first), np.int64)
    offsets = pa.py_buffer(np.ascontiguousarray(bounds))
    whole = pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, offsets, data or pa.py_buffer(b"")])
    return whole.cast(pa.binary())


def _decode(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    engine = _engine()
    vocabulary = pa.table({"id": pa.array(ranks.values(), pa.uint32()), "piece": pa.array(ranks, pa.binary())})
    engine.register("vocabulary_rows", vocabulary)
    engine.execute("create table vocabulary as select * from vocabulary_rows")
    opens = np.zeros(max(ranks.values(), default=0) + 1, bool)
    opens[[rank for token, rank in ranks.items() if token[:1] in (b" ", b"\n")]] = True
    for batch in slices(batches, "token_ids"):
        data, offsets = text_bytes(batch.column("token_ids"))
        ids = data.view("<u4")
        new = opens[np.minimum(ids, len(opens) - 1)]
        bounds = offsets // 4
        new[bounds[bounds < len(ids)]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(ids))[: len(starts)]
        _, one, where = np.unique(span_hashes(data, starts * 4, ends * 4), return_index=True, return_inverse=True)
        runs = _decoded(engine, ids, starts[one], ends[one])
        yield batch.append_column("decoded", _gathered(runs, where, np.searchsorted(starts, bounds)))


def _decoded(engine: duckdb.DuckDBPyConnection, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of each run of ids."""
    sizes = ends - starts
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = {"run": np.repeat(np.arange(len(starts)), sizes), "pos": within, "id": ids[np.repeat(starts, sizes) + within]}
    engine.register("tokens", pa.table(rows))
    found = engine.sql(_DECODE).to_arrow_table().combine_chunks()
    joined = np.zeros(len(starts) + 1, np.int64)
    if not found.num_rows:
        return pa.array([b""] * len(starts), pa.large_binary())
    lists = found.column("pieces").chunk(0)
    pieces = lists.values.cast(pa.large_binary())
    _, piece_ends, data = pieces.buffers()
    cuts = np.frombuffer(piece_ends, np.int64)[pieces.offset :][lists.offsets.to_numpy()]
    joined[found.column("run").to_numpy() + 1] = np.diff(cuts)
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(np.cumsum(joined) + cuts[0]), data]
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all texts and decode them again; for each document the number of tokens and digests of both.

    The rank file is ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), rank_file)
    return decode_tokens(encoded.drop("text"), rank_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
