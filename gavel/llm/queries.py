"""Whole jobs ``(spark, data_dir)`` over the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gavel.llm import alignment, decontaminate, language_model, licenses, main_text, minhash, mixture, quality, sharding, simhash, token_files
from gavel.session import new_run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and the items they come from."""
    return decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies it belongs to."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def token_file_checksums(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and give place, length and checksum of each document."""
    path = f"{new_run_dir(spark, 'token_files')}/tokens"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer)
    return token_files.checksums(token_files.read_token_files(spark, path))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The doc_ids that people have labelled as good and harmless."""
    return table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, score and verdict of the quality rules for each document."""
    return quality.judged(table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in shards of bounded size, and read the shards back."""
    path = f"{new_run_dir(spark, 'corpus_shards')}/shards"
    docs = table(spark, data_dir, "documents").drop("shard", "shard_bytes")
    sharding.write_shards(docs, path)
    return spark.read.schema(docs.schema.add("shard_bytes", "long").add("shard", "string")).parquet(path)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sources mixed so that small ones are seen more often, in random order."""
    return mixture.mixed(table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each document."""
    return licenses.license_notices(table(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of each document under a model learned from the others."""
    return language_model.scored(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extracted(table(spark, data_dir, "pages"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual its links are in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.link_statistics(table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                     os.path.join(folder, "piece_bpe_32k.model"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least 85 in a hundred of their phrases, as groups of which one document is kept."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"))
