"""From raw documents to packed training sequences.

Every stage reads what the one before it kept, as a Parquet table in the shared
checkpoint folder, so a stage can be inspected and a failure costs one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.llm import language, lines, mixing, ngrams, packing, tokens
from cardwright.session import bound_batches, cut_lineage


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_columns(stage: Stage) -> Stage:
    """Put further columns of the documents out of the way of the columns that a
    stage adds, and give all columns back as they were."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        bound_batches(spark)
        own = {c: f"__own{k}" for k, c in enumerate(docs.columns) if c not in COLUMNS}
        found = stage(spark, docs.withColumnsRenamed(own), root)
        return found.withColumnsRenamed({hidden: c for c, hidden in own.items()}).select(docs.columns)

    return run


@keeps_columns
def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter."""
    model = language.train_language_model(docs)
    if not model.families:
        return docs.where(language.has_letter(F.col("text")))
    found = language.predict_language(docs, model, language="__lang", score="__sure")
    return found.where(F.col("__lang") != language.UNDETERMINED).select(docs.columns)


@keeps_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of near-duplicate lines; documents left without any text go."""
    found = lines.dedup_lines(docs, percent=80)
    emptied = (F.col("dropped_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return found.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@keeps_columns
def drop_similar_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word sequences."""
    return ngrams.keep_one_of_each(docs, size=5, percent=80)


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents by source weight; one taken twice becomes two rows."""
    sized = docs.withColumn("__size", mixing.word_count(F.col("text")))
    taken = mixing.take_copies(docs, mixing.source_thresholds(sized, size="__size"))
    return taken.where("copies > 0").withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in training sequences of 512 to 8192 tokens."""
    bound_batches(spark)
    return packing.pack_texts(docs, tokens.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("similar documents", drop_similar_documents),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table under ``root``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root), "corpus")
    return docs
