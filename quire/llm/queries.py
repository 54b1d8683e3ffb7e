"""Corpus preparation jobs over the documents, labels, pages and embeddings tables.

Each job reads whole tables from a folder and returns a DataFrame with one row
per document, page or query, or per piece of one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.context_mixing import score_texts
from quire.llm.fingerprints import fingerprint_edits
from quire.llm.knn_join import top_inner_products
from quire.llm.language_id import fit_language_filters, language_of
from quire.llm.mixing import NO_VALUE, mix_sources
from quire.llm.packing import pack_documents
from quire.llm.simhash import near_duplicates
from quire.llm.toxicity import TOXIC_AT, fit_toxicity, toxicity_of
from quire.llm.url_filter import Rule, judge_urls
from quire.llm.vector_dedup import near_vectors
from quire.llm.warc import payload_digest, read_archives, write_archives
from quire.session import checkpoint_root
from quire.sources.tables import read_documents, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Texts from this length on are long-form.
LONG_FORM_CHARS = 8_000
#: Target weights of a training corpus: by form, by language within a form, equal by source.
MIX_WEIGHTS = (
    {"long-form": 0.5, "short-form": 0.5},
    {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, NO_VALUE: 0.02},
    {},
)

URL_RULES = (
    Rule(True, "org", "/"),
    Rule(False, "example.org", "/es/"),
    Rule(False, "example.org", "/en/1"),
    Rule(True, "com", "/fr/"),
    Rule(False, "com", "/de/"),
)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts, by CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold,
                      F.lit(False))


def mix_levels() -> list[Column]:
    """The source tree of the documents: form, language, source."""
    form = F.when(F.length("text") >= LONG_FORM_CHARS, "long-form").otherwise("short-form")
    return [form, F.col("lang"), F.col("source")]


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer's JSON text, from ``folder`` or from the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
              encoding="utf-8") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, tables_dir), shingle_words=3, max_bits=2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from learning."""
    docs = read_documents(spark, tables_dir)
    held_out = in_fold("doc_id", 5, 0)
    model = fit_language_filters(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       language_of("text", model).alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of them is held out from learning."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = fit_toxicity(docs, labels.where(~in_fold("doc_id", 3, 1)))
    scored = docs.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"),
                         toxicity_of("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_AT).cast("int"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents chosen to match the target weights, with how often to use each."""
    return mix_sources(read_documents(spark, tables_dir), mix_levels(), MIX_WEIGHTS)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in the packed training sequences."""
    pieces = pack_documents(read_documents(spark, tables_dir), tokenizer_definition())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out from learning."""
    held_out = in_fold("doc_id", 7, 2)
    scored = score_texts(read_documents(spark, tables_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "bits_per_byte")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all embeddings."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings of each label: links and component of every one."""
    return near_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")), least_cosine=0.93)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by the rules or by what they teach."""
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")), URL_RULES)


def edited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    edits = fingerprint_edits(read_documents(spark, tables_dir))
    return edits.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
                        "kept_chars")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records that these hold.

    The archives go to a new folder under the shared checkpoint folder. Size and
    digest are taken from the payload as read back; a revisit has those of the
    record it refers to.
    """
    path = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), path)
    records = read_archives(spark, path).select(
        "id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("size"),
        payload_digest(F.col("payload")).alias("digest")).checkpoint()
    originals = records.where("record_type = 'response' and id is not null").groupBy("id").agg(
        F.min("size").alias("first_size"), F.min("digest").alias("first_digest"))
    # Only revisits look for another record; the others' null references would meet in one task.
    revisits = (records.where("refers_to is not null").drop("size", "digest")
                .join(originals.withColumnRenamed("id", "refers_to"), "refers_to")
                .withColumnsRenamed({"first_size": "size", "first_digest": "digest"}))
    return records.where("refers_to is null").unionByName(revisits).select(
        F.col("id").alias("page_id"), F.col("size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", "refers_to")
