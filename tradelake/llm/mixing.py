"""Sampling of a corpus to target shares of sources, languages and topics.

Token counts are gathered per cell (source, language, topic) and raked by
iterative proportional fitting: the weights are scaled to the target shares
of one dimension after the other until all of them hold.  A cell's weight
times the token budget, over its tokens, says how often each of its documents
is used on average: below 1 some are left out, above 1 they are repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.common import mentions, staged

DIMENSIONS = ("source", "language", "topic")
#: Cells are broadcast to the documents up to this many, and joined by a shuffle beyond.
BROADCAST_CELLS = 50_000
ROUNDS_PER_STEP = 3
#: How far a stated share may be missed, in shares of all tokens.
_UNMET = 0.01

#: Words that give a text its topic when it holds one of them; the first topic that matches counts.
TOPICS: dict[str, list[str]] = {
    "legal": ["license", "licence", "copyright", "reserved"],
    "web": ["http://", "https://", "www.", ".com", ".org"],
}


def topic_of(text: Column) -> Column:
    """The topic of a text by ``TOPICS``; texts without a match, and null ones, are ``general``."""
    out = F.lit("general")
    for name, words in reversed(TOPICS.items()):
        out = F.when(mentions(text, words), F.lit(name)).otherwise(out)
    return out


def rake(cells: DataFrame, temperature: float = 0.8, targets: dict[str, dict[str, float]] | None = None,
         tolerance: float = 0.001, max_steps: int = 10) -> DataFrame:
    """Add ``weight`` to ``cells`` (the dimensions and ``tokens``): token shares that meet the target marginals.

    ``targets`` gives shares by dimension and value.  Values it lacks divide what is left of 1, in proportion
    to their tokens to the power ``temperature``, which lifts small ones.  ``ValueError`` says which shares
    can't be met: they don't add up to 1, name a value without tokens, or contradict each other.
    """
    targets = targets or {}
    stated = lambda name: F.col(name).isin(list(targets.get(name, {})))
    for name in DIMENSIONS:
        share = F.pow(F.sum("tokens").over(Window.partitionBy(name)), F.lit(temperature)) / F.count(F.lit(1)).over(Window.partitionBy(name))
        cells = cells.withColumn(f"_{name}", share)
    free = [F.coalesce(F.sum(F.when(~stated(name), F.col(f"_{name}"))), F.lit(0.0)).alias(name) for name in DIMENSIONS]
    found = [F.collect_set(F.when(stated(name), F.col(name))).alias(f"found_{name}") for name in DIMENSIONS]
    totals = cells.agg(F.count(F.lit(1)).alias("cells"), *free, *found).first()
    if not totals["cells"]:
        return cells.select(*DIMENSIONS, "tokens", F.lit(0.0).alias("weight"))
    for name in DIMENSIONS:  # the target share of the cell's value
        wanted = targets.get(name, {})
        left = 1 - sum(wanted.values())
        if left < -1e-9 or (left > 1e-9 and not totals[name]) or any(v not in totals[f"found_{name}"] for v, share in wanted.items() if share):
            raise ValueError(f"the shares of {name} can't be met: {wanted}")
        share = F.sum(f"_{name}").over(Window.partitionBy(name)) * (max(0.0, left) / (totals[name] or 1.0))
        for value, own in wanted.items():
            share = F.when(F.col(name) == value, F.lit(float(own))).otherwise(share)
        cells = cells.withColumn(f"_{name}", share)
    cells = staged(cells.withColumn("weight", F.col("tokens").cast("double")))
    for _ in range(max_steps):
        for name in DIMENSIONS * ROUNDS_PER_STEP:
            held = F.sum("weight").over(Window.partitionBy(name))
            cells = cells.withColumn("weight", F.when(held > 0, F.col("weight") * F.col(f"_{name}") / held).otherwise(0.0))
        cells = staged(cells)
        gaps = cells.select(*[F.abs(F.sum("weight").over(Window.partitionBy(n)) - F.col(f"_{n}")).alias(n) for n in DIMENSIONS])
        gaps = gaps.agg(*[F.max(n).alias(n) for n in DIMENSIONS]).first()
        if max(gaps) <= tolerance:
            break
    if unmet := [name for name in targets if gaps[name] > _UNMET]:
        raise ValueError(f"the shares of {', '.join(unmet)} can't be met together with the others: {targets}")
    return cells.select(*DIMENSIONS, "tokens", "weight")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        language_col: str = "lang", topic: Column | None = None, budget: float | None = None, **options) -> DataFrame:
    """``docs`` with ``topic``, ``tokens``, ``mean_repeats``, ``repeats``, ``probability`` and ``selected`` added.

    The sample holds about ``budget`` tokens, by default as many as ``docs``, when
    each document is used ``repeats`` times.  That is ``mean_repeats`` rounded up or
    down at random, so the cells that the targets lift are repeated and thin out no
    others.  ``selected`` says whether a document is used at all, and ``probability``
    how likely that was.  Tokens are the runs of characters between blanks, one at
    least.  The rounding follows from a hash of the id and text, so a rerun selects
    the same, and repeated rows go together.  Null sources, languages and texts are values of their
    own (an empty string).  Columns of ``docs`` with the added names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mixing"), F.col(id_col), text), 11) / F.lit(float(1 << 53))
    # The row travels as one column, so its columns may have any names.
    rows = docs.select(
        F.struct("*").alias("_doc"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
        F.coalesce(F.col(language_col), F.lit("")).alias("language"),
        (topic_of(text) if topic is None else F.coalesce(topic, F.lit(""))).alias("topic"),
        (F.length(text) - F.length(F.translate(text, " \n", "")) + 1).alias("tokens"), draw.alias("draw"),
    )
    cells = rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"))
    weights = rake(staged(cells), **options)
    if budget is None:
        budget = weights.agg(F.sum("tokens")).first()[0] or 0
    rates = staged(weights.select(*DIMENSIONS, (F.col("weight") * float(budget) / F.col("tokens")).alias("mean_repeats")))
    if rates.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    mean = F.col("mean_repeats")
    repeats = (F.floor(mean) + (F.col("draw") < mean - F.floor(mean)).cast("int")).cast("long")
    added = {
        "topic": F.col("topic"), "tokens": F.col("tokens"), "mean_repeats": mean, "repeats": repeats,
        "probability": F.least(mean, F.lit(1.0)), "selected": repeats > 0,
    }
    named = {c: F.col("_doc")[c] for c in docs.columns} | added
    return rows.join(rates, list(DIMENSIONS)).select(*[value.alias(name) for name, value in named.items()])
