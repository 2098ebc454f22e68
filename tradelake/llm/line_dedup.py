"""Removal of passages that repeat across documents, found as windows of three lines.

Every three consecutive lines that hold words form a window.  Long lines are cut into sentences, and long
sentences into twelve words each, first, so a repeated passage of some fifty words is found whether it
fills many lines or one.  Windows overlap, so a repeated
passage of n lines is n - 2 repeated windows.  The first occurrence of a
window (smallest id, then position) stays; the lines that later occurrences
cover are removed.  Only digests of windows and positions are shuffled until
the affected documents are rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import staged

WINDOW = 3
#: Characters from which on lines and sentences are cut; no passage of fifty words is shorter.
LONG = 100
_SENTENCE_END = r"(?<=[.!?] )"
_WORDS = r"(?:\S*+\s*+){1,12}"
_BLANKS = " \t\r\n"
_LAST = 2**63 - 1


def _materialised(value: Column) -> Column:
    """Compute ``value`` once per row, so that lambdas over it don't compute it per element."""
    return F.explode(F.array(value))


def pieces(text: Column) -> Column:
    """The lines of a text with their ends, long ones cut; put together they are the text and one line end."""
    cut = lambda part, parts: F.when(F.length(part) > LONG, parts).otherwise(F.array(part))
    words = lambda sentence: cut(sentence, F.regexp_extract_all(sentence, F.lit(_WORDS), F.lit(0)))
    sentences = lambda line: cut(line, F.flatten(F.transform(F.split(line, _SENTENCE_END), words)))
    return F.flatten(F.transform(F.transform(F.split(text, "\n"), lambda line: F.concat(line, F.lit("\n"))), sentences))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages removed from ``text_col``, and ``removed_lines``, their number of lines.

    All rows and columns stay; a column ``removed_lines`` is replaced.  Lines end at line feeds; each piece of a
    long line counts as one.  They are compared exactly, apart from white space around them.  Lines without a letter or digit,
    such as blank ones and closing brackets, are not part of windows and go only together
    with the lines on both sides.  A run of equal lines keeps its first three.  Null texts stay null, and texts under three
    lines stay as they are.  Rows without an id come last in the order of
    occurrences.  Rows that agree in id and text are treated alike.
    """
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST))
    key = F.xxhash64(F.col(text_col), order)
    lines = docs.where(F.col(text_col).isNotNull()).select(order.alias("_order"), key.alias("_row"), _materialised(pieces(F.col(text_col))).alias("_lines"))
    hashed = lambda line: F.when(line.rlike(r"[\p{L}\p{N}]"), F.xxhash64(F.btrim(line, F.lit(_BLANKS))))
    numbered = F.filter(F.transform("_lines", lambda line, i: F.struct(i.alias("at"), hashed(line).alias("hash"))), lambda n: n["hash"].isNotNull())
    lines = lines.select("_order", "_row", _materialised(numbered).alias("_lines"))
    lines = lines.select("_order", "_row", F.col("_lines.at").alias("_lines"), F.col("_lines.hash").alias("_hashes"))
    # 128 bits tell windows apart.
    digest = lambda i, seed: F.xxhash64(F.lit(seed), *[F.get("_hashes", i + k) for k in range(WINDOW)])
    window = F.transform(
        F.sequence(F.lit(0), F.size("_lines") - WINDOW),
        lambda i: F.struct(
            F.get("_lines", i).alias("at"), F.get("_lines", i + WINDOW - 1).alias("to"),
            digest(i, 1).alias("a"), digest(i, 2).alias("b"),
        ),
    )
    windows = lines.where(F.size("_lines") >= WINDOW).select("_order", "_row", F.explode(window).alias("_w"))
    windows = staged(windows.select("_order", "_row", *[F.col(f"_w.{c}").alias(f"_{c}") for c in ("at", "to", "a", "b")]))
    first = F.min(F.struct("_order", "_row", "_at", "_to")).alias("_first")
    repeated = staged(windows.groupBy("_a", "_b").agg(first, F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    # Both joins are shuffled at every size, so that what they move grows with the input.
    later = windows.join(repeated.hint("merge"), ["_a", "_b"]).where(F.struct("_order", "_row", "_at", "_to") != F.col("_first"))
    # A later occurrence may overlap the first one, whose lines stay.
    same = (F.col("_order") == F.col("_first._order")) & (F.col("_row") == F.col("_first._row"))
    begin = F.when(same, F.greatest("_at", F.col("_first._to") + 1)).otherwise(F.col("_at"))
    later = later.select("_order", "_row", begin.alias("_at"), "_to").where("_at <= _to")
    covered = F.array_sort(F.array_distinct(F.flatten(F.transform("_spans", lambda s: F.sequence(s["_at"], s["_to"])))))
    removed = (
        later.groupBy("_order", "_row").agg(F.collect_set(F.struct("_at", "_to")).alias("_spans"))
        .select("_order", "_row", _materialised(covered).alias("_covered"))
    )
    # One byte per line up to the last removed one: 1 where the line goes.
    before = lambda k: F.when(k > 0, F.get("_covered", k - 1)).otherwise(-1)
    flags = F.transform("_covered", lambda p, k: F.concat(F.repeat(F.lit("0"), p - before(k) - 1), F.lit("1")))
    mask = F.concat_ws("", flags)
    removed = staged(removed.select("_order", "_row", F.size("_covered").alias("_gone"), mask.cast("binary").alias("_mask")))
    # The row travels as one column, so its columns may have any names.
    row = F.col("_doc")
    kept = F.filter(pieces(row[text_col]), lambda line, i: F.substring("_mask", i + 1, F.lit(1)) != F.lit(b"1"))
    text = F.when(F.col("_mask").isNull(), row[text_col]).otherwise(F.regexp_replace(F.array_join(kept, ""), r"\n\z", ""))
    named = {c: row[c] for c in docs.columns} | {text_col: text, "removed_lines": F.coalesce("_gone", F.lit(0))}
    rows = docs.select(F.struct("*").alias("_doc"), order.alias("_order"), key.alias("_row"))
    return rows.join(removed.hint("merge"), ["_order", "_row"], "left").select(*[value.alias(name) for name, value in named.items()])
