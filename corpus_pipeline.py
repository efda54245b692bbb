"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns the documents
it keeps; the last one returns the packed pieces.  Between stages the
documents are written as Parquet, so a lost executor or a failed stage never
costs the work before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm import exact_dedup, mixing, packing, simhash, toxicity
from ledgerspark.llm.tables import read, version, without
from ledgerspark.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the rejection threshold."""
    labels = toxicity.learnable(read(spark, sf_dir, "labels"))
    rows = docs.select("doc_id", "text", version().alias("version"))
    known = rows.join(labels, "doc_id").select("version", "toxic")
    scores = toxicity.toxicity_scores(rows, known, key="version")
    return without(docs, scores.where(scores["score"] >= toxicity.REJECT_AT))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    rows = docs.select("text", version().alias("version"))
    return without(docs, simhash.near_duplicates(rows, key="version").where("version != component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, placed in full sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{i}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
