"""From raw documents to token ids: the training-data pipeline.

Each stage takes (spark, docs, data_dir) and works on everything that the
stage before kept; ``run`` writes every stage's rows as Parquet and reads them
again, so a lost executor repeats one stage at most. All stages but the last
return the columns they were given. Columns beyond those of the documents table
are kept as well. Texts of any length are taken whole, and null texts leave with
the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import bpe, decontaminate, language, neardup, passages
from tarmac.session import fresh_dir
from tarmac.sources.tables import read_table

PASSAGE_WORDS = 50
ITEM_WORDS = 5
ROW = "__row"
# A character of a script written without spaces, or a word of any other.
_SPACELESS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}"
_WORD = rf"[{_SPACELESS}]|[^\s{_SPACELESS}]+"


def _by_row(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with an id for each row. That is the doc_id, unless rows
    repeat one or have none; then rows are numbered and written once, so that
    every later read finds the same numbers."""
    ids = docs.groupBy("doc_id").count()
    if ids.where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id").cast("bigint"))
    folder = fresh_dir(spark, "numbered-documents")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Documents whose row is not among ``rows``."""
    return docs.join(rows.select(ROW).distinct(), ROW, "left_anti").drop(ROW)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text, and drop documents
    without letters or text. When no document has a label to learn from,
    ``lang`` stays as it is."""
    profiles = language.learn_profiles(docs)
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    if not profiles:
        return written
    return language.identify(written, profiles).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: runs of five words,
    similarity of 0.8 or more. It is the one with the smallest id; where ids
    repeat, each row counts as a document and the first one stays."""
    rows = _by_row(spark, docs)
    return _without(rows, neardup.near_duplicates(rows, key=ROW).where("not kept")).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has, and drop
    documents of which nothing but white space is left. Shorter repeats are
    ordinary sentences and stay. Rows that repeat an id are documents of their own."""
    cut = passages.remove_repeats(_by_row(spark, docs).drop("n_chars"), key=ROW, as_text=True, min_words=PASSAGE_WORDS)
    return (cut.withColumn("text", F.col("kept")).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
            .where(F.col("text").rlike(r"\S")).select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of five words or more. Shorter
    items, such as "yes", are part of many clean texts."""
    items = read_table(spark, data_dir, "benchmark").where(F.regexp_count("text", F.lit(_WORD)) >= ITEM_WORDS)
    rows = _by_row(spark, docs)
    return _without(rows, decontaminate.find_items(rows, items, key=ROW)).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to exactly the text. The
    ids are written before they are decoded: in one step, each task would hold
    two Python processes with a vocabulary of their own."""
    folder = fresh_dir(spark, "token-ids")
    bpe.encode(docs, offsets=False).write.parquet(folder)
    coded = bpe.decode(spark.read.parquet(folder))
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", exact.alias("exact"))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = fresh_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
