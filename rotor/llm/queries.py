"""Jobs over a data folder, each from tables to a table of results."""

from __future__ import annotations

import hashlib
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotor.llm import (
    binary_codes, bounded_clusters, byte_pairs, cross_polytope, kneser_ney, merkle, poisson_mixing, string_kernel, suffix_repeats,
    tensored_minhash, token_files, unlabelled_quality, winnowing,
)
from rotor.session import work_root

GOOD_ENOUGH = 0.3


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts as files of token ids, and where in them each document lies."""
    folder = f"{work_root(spark)}/token-ids-{uuid.uuid4().hex}"
    token_files.write_token_files(_read(spark, data_dir, "documents"), folder, token_files.tokenizer_file())
    return token_files.token_file_checksums(spark, folder)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with small sources repeated and large ones thinned, shuffled."""
    return poisson_mixing.mixed_sources(_read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages of 100 bytes leaves of each document."""
    found = suffix_repeats.without_repeats(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, on runs of four words."""
    return tensored_minhash.near_duplicates(_read(spark, data_dir, "documents"), words=4)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every text, encoded and decoded again."""
    return byte_pairs.round_trip_digests(_read(spark, data_dir, "documents"), byte_pairs.rank_file())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every text; each fifth document is held out of the fit."""
    docs, labels = _read(spark, data_dir, "documents").select("doc_id", "text"), _read(spark, data_dir, "labels")
    model = unlabelled_quality.train(docs.where(fold("doc_id", 5) != 0), labels.where(fold("doc_id", 5) != 0))
    found = unlabelled_quality.scored(docs, model)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    return cross_polytope.nearest_neighbours(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate vectors that each vector belongs to."""
    return binary_codes.linked_vectors(_read(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every text; each tenth document is held out of the counts."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    model = kneser_ney.train(docs.where(fold("doc_id", 10) != 0))
    return kneser_ney.scored(docs, model).drop("text").withColumn("held_out", fold("doc_id", 10) == 0)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text; each fourth document is held out of the fit."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    found = string_kernel.identified(docs.drop("lang"), string_kernel.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    rows, sets = winnowing.shared_passages(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    sets = sets.select("item_set", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["first"])
    # documents without an item get a key of their own, so that they don't meet in one task
    rows = rows.withColumn("item_set", F.coalesce("item_set", F.concat(F.lit("-"), F.col("doc_id").cast("string"))))
    return rows.join(sets, "item_set", "left").select(
        "doc_id", "n_words", F.coalesce(n_hit, F.lit(0)).alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), F.col("passages").isNotNull().alias("contaminated"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, after three rounds from 16 drawn centroids."""
    found, centroids = bounded_clusters.clustered(_read(spark, data_dir, "embeddings"), size=64, clusters=16, rounds=3)
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()
    total, long = sum(int(r["sum"]) for r in sums), lambda x: x if x < 1 << 63 else None
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = [(r.cluster, long(int(r["sum"])), long(total), digests[r.cluster]) for r in sums]
    stats = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(stats), "cluster").select("vec_id", "cluster", "distance", *stats.columns[1:])  # a row per cluster


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in the dataset's Merkle trees, and whether a copy of the
    dataset still leads to the root. In the copy every fifth text has lost its capitals."""
    docs, fields = _read(spark, data_dir, "documents"), ["doc_id", "source", "lang", "n_chars"]
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    copy = F.when(fold("doc_id", 5) == 0, merkle.leaf(*fields, changed))
    leaves = docs.select("doc_id", "source", merkle.leaf(*fields, "text").alias("leaf"), copy.alias("copy"))
    found = merkle.proofs(leaves, "source", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", merkle.digest(merkle.proof()).alias("proof_sha256"),
        merkle.folded(F.coalesce("copy", "leaf")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
