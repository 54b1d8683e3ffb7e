"""Turns the raw documents table into packed training sequences.

Each stage reads what the one before it kept, as Parquet. The stages drop
documents without a language, toxic documents and near-duplicates, choose
documents to match the target weights of the sources, repeating those of small
sources, and pack the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import queries
from quire.llm.language_id import (
    UNDETERMINED, fit_language_filters, language_of, least_share,
)
from quire.llm.mixing import mix_sources
from quire.llm.packing import pack_documents
from quire.llm.simhash import drop_near_duplicates
from quire.llm.toxicity import TOXIC_AT, fit_toxicity, toxicity_of
from quire.session import checkpoint_root
from quire.sources.tables import read_documents, table_path


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the corpus; gibberish and texts without letters go.

    Texts too short to judge stay, and so do all texts with letters if no document
    names its language.
    """
    model = fit_language_filters(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    guess = language_of("text", model)
    return docs.where((guess["lang"] != UNDETERMINED)
                      & F.coalesce(guess["share"] >= least_share(docs), F.lit(True)))


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(toxicity_of("text", model) < TOXIC_AT)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def match_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that bring the sources to their target weights, one row for each use.

    Uses of one document are dealt to different partitions, so that packing seldom
    puts them into the same sequence.
    """
    chosen = mix_sources(docs, queries.mix_levels(), queries.MIX_WEIGHTS)
    uses = chosen.withColumn("epochs", F.explode(F.sequence(F.lit(1), "epochs")))
    return uses.repartition("epochs", "doc_id").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents and their places in the training sequences."""
    return pack_documents(docs, queries.tokenizer_definition())


STAGES = [
    ("language", keep_identified),
    ("toxicity", keep_harmless),
    ("near duplicates", keep_distinct),
    ("source mix", match_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result.

    What each stage keeps is written under the shared checkpoint folder, in a new
    folder for each run.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
