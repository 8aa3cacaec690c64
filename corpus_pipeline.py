"""From raw documents to token ids: a training corpus in five stages.

Each stage takes what the one before kept, as a table with the columns of `documents`,
and hands on such a table; the last returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotor.llm import byte_pairs, poisson_mixing, suffix_repeats, tensored_minhash, unlabelled_quality
from rotor.llm.queries import GOOD_ENOUGH
from rotor.session import work_root


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    scores = unlabelled_quality.scored(docs, unlabelled_quality.train(docs, labels), "_score")
    return scores.where(F.col("_score") >= GOOD_ENOUGH).drop("_score")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document of smallest id. Rows without
    an id stay, and so do rows that share the kept id."""
    copies = tensored_minhash.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; documents of which nothing is left go."""
    found = suffix_repeats.without_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.make_valid_utf8(F.col("kept_bytes").cast("string"))).otherwise(F.col("text"))
    cut = found.where("n_removed = 0 or n_removed < n_bytes").withColumn("text", text)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources and thin large ones, and shuffle all documents."""
    return poisson_mixing.mixed_sources(docs).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each text."""
    coded = byte_pairs.encoded(docs.select("doc_id", "source", "text"), byte_pairs.rank_file())
    return coded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", balance_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written before the next reads it."""
    root = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
