"""The operators applied to a folder of corpus tables, with the settings used in production.

Each function takes the session and the folder, which holds ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as ``<table>.parquet``.  Tokenizer
files lie in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import quality
from tradelake.llm.ann_forest import nearest
from tradelake.llm.collocations import collocations
from tradelake.llm.inner_product import top_inner_products
from tradelake.llm.lexical_search import search
from tradelake.llm.license_scan import scan_licenses
from tradelake.llm.line_dedup import remove_repeated_lines
from tradelake.llm.mixing import mix
from tradelake.llm.near_dedup import near_duplicates
from tradelake.llm.token_counts import count_tokens
from tradelake.llm.toxicity import learn, score
from tradelake.llm.unigram import encode_documents, load_vocabulary
from tradelake.llm.warc import assemble, capture_report, read_archives, write_archives
from tradelake.session import fresh_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of the documents, by a checksum of their id, that no model is fitted on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings found, by cosine, for every fiftieth one."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def unigram_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token ids of every document, and whether they decode to its text."""
    encoded = encode_documents(table(spark, folder, "documents").select("doc_id", "text"), load_vocabulary(tokenizer_file()))
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), "decodes_exactly")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licenses(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and BPE tokens of every document, and whether it exceeds 4096 tokens."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file(), limit=4096)


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty embeddings with the highest whole-number inner product, for every twentieth one."""
    return top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64.0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, from labels outside the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = learn(docs, table(spark, folder, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload size and digest, and what it revisits."""
    archives = fresh_folder(spark, "warc")
    write_archives(table(spark, folder, "pages"), archives)
    return capture_report(assemble(read_archives(spark, archives)))


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document is used in the target mixture, and its sampling probability."""
    mixed = mix(table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "probability", "selected", "mean_repeats", "repeats")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return remove_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"), width=5, percent=75)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, from labels outside the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.learn(docs, table(spark, folder, "labels").where(~held_out()))
    return quality.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words go together most."""
    return collocations(table(spark, folder, "documents"), least=10, top=2000)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that are most about the words of each benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)
