"""From raw documents to a tokenised training mix.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept.  Stages are written as Parquet and read again, so that a lost
executor costs one stage at most and each stage can be looked at.  All but the
last return the columns of the document table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.llm.byte_pairs import encode_texts, read_ranks
from paperlens.llm.jaccard_groups import keep_one_of_each_group
from paperlens.llm.quality import keep_good
from paperlens.llm.repeated_passages import strip_repeats
from paperlens.llm.source_mixing import corpus_levels, mix_sources, total_for_all
from paperlens.session import materialise_at, run_folder

LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
#: How often the mix takes a document at most.
EPOCHS = 4


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier, fitted to the quality labels, takes for good."""
    return keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that occur elsewhere too."""
    return strip_repeats(docs, words=51)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, those of smaller languages, forms and sources repeated up to ``EPOCHS`` times to meet the language weights.

    Languages come first in the tree, so that their weights hold for the whole mix.
    """
    tree = corpus_levels()
    levels = {name: tree[name] for name in ("lang", "domain", "source")}
    weights = {"lang": LANGUAGE_WEIGHTS}
    mix = mix_sources(docs, levels, weights, total_for_all(docs, levels, weights, EPOCHS), EPOCHS)
    return mix.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, by the 50k byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("byte-level BPE encoding", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the document table and return the last one's result."""
    root = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialise_at(stage(spark, docs, tables_dir), f"{root}/{i}")
    return docs
