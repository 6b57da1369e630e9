"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, the documents that the stage before kept and the folder
of all tables, and returns the documents it keeps; the last returns the pieces of the sequences.
:func:`run` stores every stage's result before the next one reads it.

Ids need not be set or unique. Of near duplicates, the document with the least id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilytics.llm.decontamination import benchmark_leaks
from mobilytics.llm.near_duplicates import near_duplicates
from mobilytics.llm.packing import pack_texts
from mobilytics.llm.quality import repetition
from mobilytics.llm.repeated_passages import without_repeats
from mobilytics.llm.storage import Intermediates, stored
from mobilytics.llm.subwords import tokenizer_path

TOKENIZER, END_ID = "word_bpe_49k.json", 2


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the rules on length and repetition."""
    judged = repetition(docs.select(F.struct("*").alias("row"), "text"), id_col="row")
    return judged.where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, and repeated rows once.

    Each distinct pair of id and text has a key of its own in the order of the ids, with those without an id last.
    """
    distinct = docs.dropDuplicates(["doc_id", "text"]).orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    keyed = stored(distinct.select(F.monotonically_increasing_id().alias("key"), F.struct(docs.columns).alias("row")))
    copies = near_duplicates(keyed.select("key", "row.text"), id_col="key").where("not kept").select("key")
    return keyed.join(copies, "key", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand earlier; one of which nothing is left goes.

    A cut inside a character takes the whole character.
    """
    kept = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(kept), kept).otherwise(F.replace(F.make_valid_utf8(kept), F.lit("�"), F.lit("")))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return without_repeats(docs).where("octet_length(kept) > 0").select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    marked = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("text").alias("mark"))
    leaks = benchmark_leaks(marked, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="mark").select("mark").distinct()
    return marked.join(leaks, "mark", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids as pieces of training sequences."""
    return pack_texts(docs, tokenizer_path(TOKENIZER), END_ID)


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = Intermediates()
    for _, stage in STAGES[:-1]:
        kept = Intermediates()
        docs = kept.stored(stage(spark, docs, sf_dir))
        before.remove()  # the next stage reads only what this one kept
        before = kept
    pieces = stored(STAGES[-1][1](spark, docs, sf_dir))
    before.remove()
    return pieces
