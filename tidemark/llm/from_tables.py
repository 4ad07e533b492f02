"""The text jobs as functions of ``(spark, root)``, where ``root`` holds one Parquet table per name.

Tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding) and ``benchmark`` (item_id, text). Vocabulary files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import bpe, byte_network, decontaminate, lattice, mixing, private_data, rules, set_join, warc, whitening

BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Documents mixed to target weights over domain, language and source."""
    return mixing.mix_by_domain(_read(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    return warc.archive_round_trip(_read(spark, root, "pages"))


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return private_data.span_report(_read(spark, root, "documents"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under the subword lattice model."""
    return lattice.score_texts(_read(spark, root, "documents"), lattice.read_pieces(vocabulary_path(PIECES_FILE)))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality probability of every document by the byte network."""
    return byte_network.score_quality(_read(spark, root, "documents"), _read(spark, root, "labels"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return rules.judge(_read(spark, root, "documents"), _read(spark, root, "labels"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 90 % or more."""
    return set_join.jaccard_groups(_read(spark, root, "documents"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    return bpe.round_trip(_read(spark, root, "documents"), bpe.read_definition(vocabulary_path(BPE_FILE)))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 32 leading components, each scaled to unit variance."""
    return whitening.whiten(_read(spark, root, "embeddings"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontaminate.contamination_digest(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
