"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each takes the session and the folder, reads whole tables, and returns one
DataFrame.  The operators they call live beside this module.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.decontamination import find_leaks, leaked_words
from cuvee.llm.language_model import score_texts
from cuvee.llm.licenses import find_licenses
from cuvee.llm.main_text import extract_main_text
from cuvee.llm.near_duplicates import near_duplicate_classes
from cuvee.llm.packing import pack_documents
from cuvee.llm.personal_data import KINDS, find_personal_data
from cuvee.llm.source_divergence import compare_sources
from cuvee.llm.token_counts import token_count
from cuvee.llm.token_matrices import write_token_matrix
from cuvee.llm.toxicity import fit_toxicity, score_toxicity
from cuvee.llm.vector_codes import compress_vectors
from cuvee.session import ensure_checkpoint_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words leaked from test items, and which items."""
    found = find_leaks(_table(spark, data_dir, "documents").select("doc_id", "text"),
                       _table(spark, data_dir, "benchmark")).select("doc_id", "leaks")
    n_hit = leaked_words(F.col("leaks"))
    return found.select(
        "doc_id", F.col("leaks.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def pack_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 4,096 tokens."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(docs, _table(spark, data_dir, "labels"), learn=~held_out)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document whose 3-word shingles are 90 % alike, by links."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"), width=3, percent=90)


def find_private_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("personal", lambda s: s["kind"] != "term")
    return found.select("doc_id", *[count(kind) for kind, _, _ in KINDS],
                        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("personal")).alias("spans"))


def score_document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document, learnt from six sevenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs.withColumn("held_out", held_out), ~held_out)


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"), result="text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses whose notice stands in each document."""
    found = find_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "licenses", F.size("licenses").cast("long").alias("n_licenses"))


def write_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a matrix of token ids; returns what each row holds."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-matrix-{uuid.uuid4().hex}"
    rows = write_token_matrix(_table(spark, data_dir, "documents"), tokenizer_file(), path)
    return rows.select("row_id", "n_tokens", "docs", "starts", "segment_ends", F.crc32("ids").alias("ids_crc32"))


# Longest text, in tokens, that fits a training context.
CONTEXT_TOKENS = 2048


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context."""
    docs = _table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count("text", tokenizer_file()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def compare_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and each source's leading terms."""
    return compare_sources(_table(spark, data_dir, "documents"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the summed error of its label."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, codebooks = compress_vectors(vectors)
    rows = coded.select("vec_id", "label", "compressed.code", "compressed.error")
    per_label = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return rows.join(per_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
