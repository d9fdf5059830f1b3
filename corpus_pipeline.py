"""From raw documents to encoded training text, as a chain of stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all rows of ``docs`` and
returns a table that is written before the next stage reads it. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.bpe import decode_tokens, encode_texts
from logscope.llm.mixing import mix_sources
from logscope.llm.near_duplicates import near_duplicate_groups
from logscope.llm.quality import score_quality, train_quality
from logscope.llm.repeats import remove_repeats
from logscope.llm.tables import set_aside, stored
from logscope.operators.ranking import number_rows
from logscope.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below one half; it learns from the ``labels`` table.

    Null and empty texts are scored like any other, and equal texts get equal scores.
    """
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    rows, back = set_aside(docs, "score")
    return score_quality(rows, model).where("score >= 0.5").drop("score").withColumnsRenamed(back)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that overlaps by at least 80 %.

    Where ids repeat, rows are judged by id and text together: of rows equal in
    both one is kept, and other texts under the same id are documents of their
    own. Rows without id are all kept.
    """
    named = docs.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        copies = near_duplicate_groups(docs, 80).where("not kept").select("doc_id").distinct()
        return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    key = ["doc_id", "_digest"]
    named = named.withColumn("_digest", F.coalesce(F.sha2("text", 256), F.lit("")))
    numbers = number_rows(named.select(*key).distinct(), [F.col(name) for name in key], "_row")
    rows = stored(named.dropDuplicates(key).join(numbers, key), "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), 80)
    copies = groups.where("not kept").select(F.col("doc_id").alias("_row"))
    kept = rows.join(copies, "_row", "left_anti").select(*docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds; texts left without words go.

    Texts that had no words, null ones included, stay. Rows that repeat an id
    don't cut each other, and rows without id stay as they are.
    """
    rows, back = set_aside(docs, "n_words", "n_removed")
    cut = remove_repeats(rows, 50).where("n_removed = 0 or n_removed < n_words").drop("n_words", "n_removed")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", length).withColumnsRenamed(back)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that each source reaches its share.

    A null source is a source of its own. Null and empty texts have no words
    and come as often as their source is repeated.
    """
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and mark with ``exact`` whether the ids decode to the text again.

    A null text is encoded like an empty one, to no ids. Every row gives one row.
    The ids are stored first, so that a task runs one Python step and not two.
    Of each text only a digest goes with them, which the decoded bytes are compared with.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(docs.select("doc_id", "text", "lang", "source"), rank_file)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    encoded = encoded.select("doc_id", "lang", "source", "token_ids", digest)
    decoded = decode_tokens(stored(encoded, "encoded-texts"), rank_file)
    exact = F.sha2("decoded", 256) == F.col("digest")
    return decoded.select("doc_id", "lang", "source", "token_ids", exact.alias("exact"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_by_source),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
