"""Exact SentencePiece BPE token counts, without merging words that are one token.

Merges never cross a white-space marker when no vocabulary piece has a marker
after another character.  A text then splits into pre-tokens (blanks and the
characters after them) whose counts add up.  Before the job starts, every
vocabulary string that could be a pre-token is encoded once; those that
come out as one token are counted by looking them up.  The rest is merged by
the tokenizer, once for each distinct pre-token that a task holds.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
_PRE_TOKEN = re.compile(" *[^ ]+| +")
#: Distinct pre-tokens whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000


def whole_tokens(model_file: str) -> frozenset[str]:
    """Pre-tokens, written with blanks, that the tokenizer encodes as exactly one token.

    Raises ``ValueError`` for vocabularies or settings under which the counts of pre-tokens don't add up.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces):
        raise ValueError("a piece spans two words, so pre-tokens can't be counted on their own")
    if model.encode("  a  b ", out_type=str, add_bos=False, add_eos=False) == model.encode("a b", out_type=str):
        raise ValueError("the tokenizer drops white space; only those that keep it are supported")
    words = [piece.replace(MARKER, " ") for piece in pieces if piece.startswith(MARKER)]
    # The tokenizer itself puts one blank before a text.
    counts = model.encode([word[1:] for word in words], num_threads=1)
    return frozenset(word for word, ids in zip(words, counts, strict=True) if len(ids) == 1)


class _Counts(dict):
    """Token counts of pre-tokens, merged when first asked for."""

    def __init__(self, model_file: str, known: frozenset[str]):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.known = known
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.update(dict.fromkeys(self.known, 1))
        self[" "] = 1  # a blank at the end of a text

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self.model.encode(word[1:], num_threads=1))
        return n


def _count(model_name: str, known: frozenset[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts(SparkFiles.get(model_name), known)
        for batch in batches:
            out = []
            for text in batch.column("text"):
                text = text.as_py()
                words = _PRE_TOKEN.findall(" " + text.replace(MARKER, " ")) if text else ()
                out.append(sum(map(counts.__getitem__, words)))
                if len(counts) > REMEMBERED:
                    counts.restart()
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(out, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    One row per input row.  Null and empty texts have none of either; a null id
    stays null; other columns are ignored.  ``model_file`` is a BPE model of
    the sentencepiece library on the Spark driver; executors get a copy.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(_count(os.path.basename(model_file), whole_tokens(model_file)), "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
