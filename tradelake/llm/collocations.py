"""Phrases of two and three words that occur oftener than their parts would suggest.

Runs of one to three words are counted in weighted acyclic automata: reading a
language and then words leads to a state, whose weight is how often that run of words occurs.

1. Every task builds such an automaton for each slice of its texts, from the
   sorted words, and cuts it by ranges of phrases (in the order of their words).
2. The parts of one range are united and their weights added up.  Only then are rare runs dropped.
3. A phrase is scored against its first and its last words.  These are looked
   up in the automata of the ranges in which they lie.

Only compressed automata, and what is asked of them, cross the network.
"""

from __future__ import annotations

import pickle
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.common import by_runs, staged
from tradelake.llm.words import BREAK, GAP, WORD, slices, split

LONGEST = 3
#: Text whose phrases one range holds, about.  The limits of all ranges, one phrase each, reach every task.
RANGE_BYTES = 16 * 1024 * 1024
#: Parts that are looked up in one copy of an automaton.
REQUESTS = 500_000
_SLICE_BYTES = 6 * 1024 * 1024
_SAMPLE_BYTES, _SAMPLE_STEP = 64 * 1024, 200

_KINDS = np.full(256, WORD, np.uint8)
_KINDS[[9, 32]] = GAP
_KINDS[list(b".,;:!?\n\v\f\r")] = BREAK


@dataclass
class Level:
    """States that as many words lead to, in the order of these words: the state before, the word after it, the weight."""

    parent: np.ndarray
    label: np.ndarray
    weight: np.ndarray


def _states(parent: np.ndarray, label: np.ndarray, weight: np.ndarray, width: int) -> tuple[Level, np.ndarray]:
    """The distinct states among (parent, label) with their weights added up, and the state of each row."""
    keys = parent * width + label
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    state = np.empty(len(keys), np.int64)
    state[order] = np.cumsum(new) - 1
    total = np.add.reduceat(weight[order], starts) if len(starts) else np.zeros(0, np.int64)
    return Level(keys[starts] // width, keys[starts] % width, total), state


def _sorted(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in byte order, and the place of each given word among them."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return encoded.dictionary.take(pa.array(order)), place[encoded.indices.to_numpy()]


class Automaton:
    """Weights of runs of words.  Level 0 reads a language, whose weight is its number of words; each further one a word."""

    def __init__(self, words: pa.Array, levels: list[Level]):
        self.words, self.levels = words, levels

    @classmethod
    def of_texts(cls, texts: pa.Array, languages: pa.Array) -> Automaton:
        found = split(texts, _KINDS)
        words, place = _sorted(pa.concat_arrays([found.dictionary, languages.cast(pa.large_binary())]))
        codes = place[found.codes]
        one = np.ones(len(codes), np.int64)
        level, state = _states(np.zeros_like(codes), place[len(found.dictionary) + found.text], one, len(words))
        levels, at = [level], np.arange(len(codes))
        for n in range(LONGEST):
            inside = at + n < len(codes)
            at, state = at[inside], state[inside]
            inside = found.piece[at] == found.piece[at + n]
            at, state = at[inside], state[inside]
            level, state = _states(state, codes[at + n], one[: len(at)], len(words))
            levels.append(level)
        return cls(words, levels)

    @classmethod
    def union(cls, automata: list[Automaton]) -> Automaton:
        """One automaton with the weights of all added up."""
        words, place = _sorted(pa.concat_arrays([a.words for a in automata]))
        firsts = np.cumsum([0, *[len(a.words) for a in automata]])
        levels: list[Level] = []
        states = [np.zeros(1, np.int64)] * len(automata)
        for depth in range(LONGEST + 1):
            own = [a.levels[depth] for a in automata]
            parent = np.concatenate([s[level.parent] for s, level in zip(states, own, strict=True)])
            label = np.concatenate([place[first + level.label] for first, level in zip(firsts, own)])
            level, state = _states(parent, label, np.concatenate([level.weight for level in own]).astype(np.int64), len(words))
            levels.append(level)
            states = np.split(state, np.cumsum([len(level.label) for level in own])[:-1])
        return cls(words, levels)

    def pruned(self, least: int) -> Automaton:
        """Without the runs of words that weigh less than ``least``; languages stay."""
        levels, used = [], np.zeros(0, np.int64)
        for depth in range(LONGEST, -1, -1):
            level = self.levels[depth]
            keep = (level.weight >= least) | (depth == 0)
            keep[used] = True
            if levels:
                levels[0].parent = (np.cumsum(keep) - 1)[levels[0].parent]
            used = level.parent[keep]
            levels.insert(0, Level(used, level.label[keep], level.weight[keep]))
        return self._with_words_of(levels)

    def _before(self, limit: tuple[bytes, ...]) -> list[int]:
        """How many states of each level come before the phrase ``limit``."""
        counts, matched = [], 0
        for depth, level in enumerate(self.levels):
            if matched is None or depth >= len(limit):
                counts.append(int(np.searchsorted(level.parent, counts[-1])))
                continue
            word = bisect_left(range(len(self.words)), limit[depth], key=lambda i: self.words[i].as_py())
            first, last = np.searchsorted(level.parent, [matched, matched + 1])
            at = int(first + np.searchsorted(level.label[first:last], word))
            same = at < last and level.label[at] == word and self.words[word].as_py() == limit[depth]
            matched = at if same and depth + 1 < len(limit) else None
            counts.append(at + (matched is not None))
        return counts

    def cut(self, limits: list[tuple[bytes, ...]]) -> Iterator[tuple[int, Automaton]]:
        """The automaton in ranges that begin at ``limits``, with the number of each that is not empty.

        States that lead into a range from outside are in it with weight 0.
        """
        ends = [*[self._before(limit) for limit in limits], [len(level.label) for level in self.levels]]
        for n, (low, high) in enumerate(zip([[0] * len(self.levels), *ends], ends)):
            if low == high:
                continue
            levels: list[Level] = []
            a = b = 0
            for depth in range(LONGEST, -1, -1):
                level = self.levels[depth]
                own = (low[depth], high[depth])
                if levels and len(levels[0].parent):
                    a, b = levels[0].parent[0], levels[0].parent[-1] + 1
                    a, b = (min(a, own[0]), max(b, own[1])) if own[0] < own[1] else (a, b)
                else:
                    a, b = own
                if levels:
                    levels[0].parent = levels[0].parent - a
                at = np.arange(a, b)
                levels.insert(0, Level(level.parent[a:b], level.label[a:b], np.where((at >= own[0]) & (at < own[1]), level.weight[a:b], 0)))
            yield n, self._with_words_of(levels)

    def _with_words_of(self, levels: list[Level]) -> Automaton:
        """An automaton of some of the states, with just the words that these need."""
        used, labels = np.unique(np.concatenate([level.label for level in levels]), return_inverse=True)
        for level, label in zip(levels, np.split(labels, np.cumsum([len(level.label) for level in levels])[:-1]), strict=True):
            level.label = label
        return Automaton(self.words.take(pa.array(used)), levels)

    def pack(self) -> bytes:
        small = lambda values: values.astype(np.min_scalar_type(int(values.max(initial=0))))
        levels = [(small(np.diff(level.parent, prepend=0)), small(level.label), small(level.weight)) for level in self.levels]
        lengths = small(pc.binary_length(self.words).to_numpy())
        return zlib.compress(pickle.dumps((lengths, b"".join(self.words.to_pylist()), levels)), 1)

    @classmethod
    def unpack(cls, data: bytes) -> Automaton:
        lengths, body, levels = pickle.loads(zlib.decompress(data))
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        words = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(body)])
        return cls(words, [Level(np.cumsum(parent, dtype=np.int64), label, weight) for parent, label, weight in levels])

    def phrases(self, depth: int, states: np.ndarray) -> list[pa.Array]:
        """The language and the words that lead to ``states`` of a level, one array for each place."""
        columns = []
        for level in self.levels[depth::-1]:
            columns.insert(0, self.words.take(pa.array(level.label[states])))
            states = level.parent[states]
        return columns

    def weights(self, columns: list[pa.Array]) -> np.ndarray:
        """The weights of phrases given as ``phrases`` gives them; all must be in the automaton."""
        state = np.zeros(len(columns[0]), np.int64)
        for level, column in zip(self.levels, columns):
            label = pc.index_in(column, value_set=self.words).to_numpy()
            state = np.searchsorted(level.parent * len(self.words) + level.label, state * len(self.words) + label)
        return level.weight[state].astype(np.int64)


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", _SLICE_BYTES):
        found = Automaton.of_texts(batch.column("text"), batch.column("lang"))
        states = np.arange(_SAMPLE_STEP // 2, len(found.levels[-1].label), _SAMPLE_STEP)
        yield pa.RecordBatch.from_arrays([c.cast(pa.binary()) for c in found.phrases(LONGEST, states)], names=["lang", "w1", "w2", "w3"])


def _limits(docs: DataFrame) -> list[tuple[bytes, ...]]:
    """Phrases that part all phrases into ranges of about equal size, from a sample of texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES
    if ranges == 1:
        return []
    share = min(1.0, max(16, ranges) * _SAMPLE_BYTES / size)
    found = docs.sample(share, 5).mapInArrow(_sample, "lang binary, w1 binary, w2 binary, w3 binary").collect()
    ordered = sorted({tuple(map(bytes, r)) for r in found})
    return sorted({ordered[i * len(ordered) // ranges] for i in range(1, ranges)}) if ordered else []


def _count(limits: list[tuple[bytes, ...]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            for unit, part in Automaton.of_texts(batch.column("text"), batch.column("lang")).cut(limits):
                yield pa.RecordBatch.from_arrays([pa.array([unit]), pa.array([part.pack()])], names=["unit", "automaton"])

    return run


def _unite(least: int):
    def work(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        united = Automaton.union([Automaton.unpack(data.as_py()) for data in rows["automaton"]]).pruned(least)
        languages = united.words.take(pa.array(united.levels[0].label)).cast(pa.string())
        columns = [rows["unit"][:1].combine_chunks(), pa.array([united.pack()]), pa.array([languages.to_pylist()]), pa.array([united.levels[0].weight])]
        yield pa.RecordBatch.from_arrays(columns, names=["unit", "automaton", "langs", "totals"])

    return work


def _joined(columns: list[pa.Array]) -> pa.Array:
    return pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())


_REQUEST = "unit long, lang string, part string, phrase string, a long, cut int, first boolean"


def _ask(limits: list[tuple[bytes, ...]], least: int):
    """For each phrase, and each place to cut it, its first and its last words, with the range in which they lie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for automaton in (Automaton.unpack(data.as_py()) for batch in batches for data in batch.column("automaton")):
            for depth in range(2, LONGEST + 1):
                states = np.flatnonzero(automaton.levels[depth].weight >= least)
                language, *words = automaton.phrases(depth, states)
                phrase, a = _joined(words), pa.array(automaton.levels[depth].weight[states].astype(np.int64))
                for cut in range(1, depth):
                    for first, part in ((True, words[:cut]), (False, words[cut:])):
                        units = [bisect_right(limits, key) for key in zip(*[c.to_pylist() for c in (language, *part)], strict=True)]
                        same = lambda value, kind: pa.array(np.full(len(states), value), kind)
                        columns = [pa.array(units, pa.int64()), language.cast(pa.string()), _joined(part), phrase, a, same(cut, pa.int32()), same(first, pa.bool_())]
                        yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _REQUEST.split(", ")])

    return run


def _answer(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """The weights of all parts that are looked up in one automaton."""
    automaton = Automaton.unpack(next(data.as_py() for data in rows["automaton"] if data.is_valid))
    rows = rows.filter(pc.is_valid(rows["part"]))
    gaps = pc.count_substring(rows["part"], " ").to_numpy()
    for n in range(LONGEST - 1):
        asked = rows.filter(pa.array(gaps == n)).combine_chunks()
        if len(asked):
            words = pc.split_pattern(asked["part"].combine_chunks(), " ").flatten().cast(pa.large_binary())
            columns = [asked["lang"].combine_chunks().cast(pa.large_binary()), *[words.take(pa.array(np.arange(i, len(words), n + 1))) for i in range(n + 1)]]
            asked = asked.append_column("weight", pa.array(automaton.weights(columns)))
            yield from asked.drop_columns(["run", "unit", "automaton"]).to_batches()


def _look_up(automata: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` with the weight of each part.  Automata that are asked much are copied, so no task gets all requests for one word."""
    copies = requests.groupBy("unit").agg(F.ceil(F.count(F.lit(1)) / REQUESTS).alias("copies"))
    run = lambda copy: F.concat_ws("-", "unit", copy).alias("run")
    held = automata.join(copies, "unit").select("unit", "automaton", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    asked = requests.join(copies, "unit").select(run(F.pmod(F.xxhash64("phrase"), "copies")), *requests.columns)
    rows = asked.unionByName(held.select(run("copy"), "unit", "automaton"), allowMissingColumns=True)
    answer = "lang string, part string, phrase string, a long, cut int, first boolean, weight long"
    return rows.repartition("run").sortWithinPartitions("run").mapInArrow(by_runs(_answer, "run"), answer)


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The best ``top`` phrases of each language in ``docs`` (``text``, ``lang``).

    A-Z count as lower case.  Words end at spaces and tabs; phrases don't reach over ``.,;:!?`` and line ends.
    Phrases occur at least ``least`` times.  With a occurrences, cut into a first part that occurs l times and a last
    one that occurs r times, a phrase scores a * a / (l * r) in millionths; the cut with the lowest
    score counts.  A phrase inside a longer one that has ``covered`` percent of its
    occurrences is left out.  Equal scores go by more occurrences, then by the phrase.

    Columns: ``lang`` (``und`` for null), ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.  Null texts count as empty; repeated rows count each time.
    """
    docs = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    limits = _limits(docs)
    parts = docs.mapInArrow(_count(limits), "unit long, automaton binary").repartition(len(limits) + 1, "unit").sortWithinPartitions("unit")
    automata = staged(parts.mapInArrow(by_runs(_unite(least), "unit"), "unit long, automaton binary, langs array<string>, totals array<long>"))
    requests = staged(automata.mapInArrow(_ask(limits, least), _REQUEST))
    answers = staged(_look_up(automata.select("unit", "automaton"), requests))

    weight = lambda cut, first: F.max(F.when((F.col("cut") == cut) & (F.col("first") == first), F.col("weight")))
    sides = [F.struct(weight(cut, True).alias("l"), weight(cut, False).alias("r"), F.lit(cut).alias("cut")) for cut in range(1, LONGEST)]
    phrases = answers.groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.filter(F.array(*sides), lambda s: s.l.isNotNull()).alias("cuts"))
    # Products may pass 64 bits.
    exact = "cast(1000000 as decimal(7, 0)) * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) div (cast(c.l as decimal(19, 0)) * cast(c.r as decimal(19, 0)))"
    phrases = phrases.withColumn("best", F.expr(f"array_min(transform(cuts, c -> struct({exact} as score, c.cut as cut, c.l as l, c.r as r)))"))
    inside = answers.where(F.col("part").contains(" ") & (100 * F.col("a") >= covered * F.col("weight")))
    phrases = phrases.join(inside.select("lang", F.col("part").alias("phrase")).distinct(), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    phrases = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = automata.select(F.explode(F.arrays_zip("langs", "totals")).alias("t")).groupBy(F.col("t.langs").alias("lang")).agg(F.sum("t.totals").alias("n"))
    return phrases.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
