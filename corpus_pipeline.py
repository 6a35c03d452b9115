"""Turn a folder of raw documents into token ids ready for training.

The stages run in order, each over all documents that the one before it kept:
reject poor and toxic documents, keep one document of each near-duplicate
group, cut passages that still repeat, mix the sources to their weights, and
encode the texts. Each stage takes (spark, docs, data_dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from givesnap.llm import mixing, pieces, quality, repeats, simhash
from givesnap.llm.tables import read
from givesnap.session import run_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, puts in the top grade."""
    return quality.without_rejected(docs, read(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are at most 3 bits apart."""
    return simhash.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages of 200 bytes or more that occur more than once."""
    return repeats.deduplicated_texts(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as a weighted mix of their sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text in the mix."""
    return pieces.with_checksum(docs)


STAGES = [
    ("keep good documents", keep_good),
    ("drop near-duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeats),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of data_dir, each written as Parquet and read again by the next."""
    folder = run_path(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
