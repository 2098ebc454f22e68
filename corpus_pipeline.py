"""Preparation of a text corpus for training: clean, deduplicate, mix and tokenize.

``run`` applies ``STAGES`` in order to the ``documents`` table of a folder.
Each stage works on what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.common import staged
from tradelake.llm.line_dedup import remove_repeated_lines
from tradelake.llm.mixing import mix
from tradelake.llm.near_dedup import drop_near_duplicates
from tradelake.llm.queries import held_out, table, tokenizer_file
from tradelake.llm.toxicity import learn, score
from tradelake.llm.unigram import encode_documents, load_vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; it is fitted on the labels of the whole corpus."""
    model = learn(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels").where(~held_out()))
    return score(docs, model).where("predicted = 0").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds, and documents that consist of nothing else."""
    cleaned = remove_repeated_lines(docs)
    return cleaned.where((F.col("removed_lines") == 0) | (F.trim("text") != "")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents to the target shares of sources, languages and topics.

    Each stays one row; ``repeats`` says how often training uses it.
    """
    return mix(docs).where("selected").select(*[c for c in docs.columns if c != "repeats"], "repeats")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the unigram token ids of each document."""
    return encode_documents(docs, load_vocabulary(tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_copies),
    ("mixing", sample_mixture),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenized training corpus of the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
