"""SentencePiece encoding with a unigram vocabulary, and decoding.

The pieces form a double-array trie over their UTF-8 bytes.  A text's blanks become
white-space markers, and its best segmentation is the path with the highest sum
of log scores (Viterbi).  No piece spans two words, so every distinct word of a
batch is segmented once, all words side by side in numpy.  Characters that no
piece covers become byte pieces.  Decoding joins the pieces and turns
markers back into blanks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MARKER = "▁"
_WORD = re.compile(" *[^ ]+| +")
_UNKNOWN_PENALTY = 10.0
_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6
#: Texts are encoded in groups of about this many characters.
GROUP_CHARS = 500_000


@dataclass
class Vocabulary:
    """Pieces with log scores, and their double-array trie: the child of state s by byte c is base[s] + c where check says s."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray  # id of the piece of each byte, or of the unknown piece
    base: np.ndarray
    check: np.ndarray
    piece_at: np.ndarray  # id of the piece that ends at a state, else -1

    @property
    def unknown_score(self) -> float:
        return float(self.scores[np.unique(self.piece_at[self.piece_at >= 0])].min()) - _UNKNOWN_PENALTY


def _double_array(entries: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes: list[dict[int, int]] = [{}]
    ends = {0: -1}
    for piece, number in entries.items():
        node = 0
        for c in piece:
            if c not in nodes[node]:
                nodes[node][c] = len(nodes)
                nodes.append({})
            node = nodes[node][c]
        ends[node] = number
    # Nodes with many children take the first places where all of them fit; single children fill the gaps.
    taken = bytearray(4 * len(nodes) + 1024)
    taken[0] = 1
    slot, offset = [0] * len(nodes), [0] * len(nodes)
    front, gap = 1, 1
    for node in sorted(range(len(nodes)), key=lambda n: -len(nodes[n])):
        codes = list(nodes[node])
        if len(codes) > 1:
            tries, start = 0, max(1, front - min(codes))
            while any(taken[start + c] for c in codes):
                start, tries = start + 1, tries + 1
            if tries > 64:
                front = start + min(codes)
        elif codes:
            gap = taken.index(0, max(gap, codes[0] + 1) if gap <= codes[0] else gap)
            start = gap - codes[0]
        else:
            break
        offset[node] = start
        for c, child in nodes[node].items():
            taken[start + c], slot[child] = 1, start + c
    size = max(slot) + 512
    base, check, piece_at = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    for node, children in enumerate(nodes):
        base[slot[node]], piece_at[slot[node]] = offset[node], ends.get(node, -1)
        for child in children.values():
            check[slot[child]] = slot[node]
    return base, check, piece_at


def load_vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a sentencepiece model.

    A unigram model's scores are used as they are.  A BPE model holds merge
    ranks instead, which become log probabilities by Zipf's law: rank r has
    a probability in proportion to 1 / (r + 1).
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as data:
        model.ParseFromString(data.read())
    scores = np.array([p.score for p in model.pieces])
    if model.trainer_spec.model_type == model.trainer_spec.BPE:
        ranks = np.clip(-scores, 0, len(scores)) + 1
        scores = -np.log(ranks) - np.log(np.log(len(scores)) + 0.5772)
    return build_vocabulary([(p.piece, float(s), p.type) for p, s in zip(model.pieces, scores, strict=True)])


def build_vocabulary(pieces: list[tuple[str, float, int]]) -> Vocabulary:
    """A vocabulary of (piece, log score, type), with the types of the sentencepiece library."""
    if any(re.search(f"[^{MARKER}]{MARKER}", p) for p, _, _ in pieces):
        raise ValueError("a piece spans two words")
    unknown = next((i for i, p in enumerate(pieces) if p[2] == _UNKNOWN), 0)
    byte_ids = np.full(256, unknown, np.int32)
    for i, (piece, _, kind) in enumerate(pieces):
        if kind == _BYTE:
            byte_ids[int(piece[3:5], 16)] = i
    entries = {p.encode(): i for i, (p, _, kind) in enumerate(pieces) if kind in (_NORMAL, _USER)}
    texts = [bytes([int(p[3:5], 16)]) if kind == _BYTE else p.encode() if kind in (_NORMAL, _USER) else b"" for p, _, kind in pieces]
    return Vocabulary(texts, np.array([s for _, s, _ in pieces], np.float32), byte_ids, *_double_array(entries))


def segment(words: list[str], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of ``words``, one word after the other, and the number of ids of each."""
    encoded = [w.encode() for w in words]
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    text = np.frombuffer(b"".join(encoded), np.uint8).astype(np.int64)
    if not len(text):
        return np.zeros(0, np.int32), lengths
    ends = np.cumsum(lengths)
    starts = ends - lengths
    word_end = np.repeat(ends, lengths)
    lead = (text & 0xC0) != 0x80
    at = np.flatnonzero(lead)
    # Characters no piece covers: one edge over all their bytes, at a low score.
    char_end = np.append(at[1:], len(text))
    single = np.zeros(len(at), bool)
    rank = np.cumsum(lead) - 1
    edges, position, state, step = [], at, np.zeros(len(at), np.int64), 0
    while len(position):
        child = v.base[state] + text[position + step]
        fits = v.check[child] == state
        position, state, step = position[fits], child[fits], step + 1
        piece = v.piece_at[state]
        whole = piece >= 0
        begin = position[whole]
        single[rank[begin[begin + step == char_end[rank[begin]]]]] = True
        edges.append((begin, begin + step, piece[whole]))
        inside = position + step < word_end[position]
        position, state = position[inside], state[inside]
    begin, end, piece = (np.concatenate(x) for x in zip(*edges, (at[~single], char_end[~single], np.full((~single).sum(), -1)), strict=True))
    score = np.where(piece >= 0, v.scores[piece], np.float32(v.unknown_score))
    local = begin - np.repeat(starts, lengths)[begin]
    order = np.argsort(local, kind="stable")
    begin, end, piece, score = begin[order], end[order], piece[order], score[order]
    cuts = np.flatnonzero(np.diff(local[order], prepend=-1))
    # best[p]: the highest score of a path to p.  Ends are kept apart from the next word's start.
    shift = np.repeat(np.arange(len(words)), lengths)
    best = np.full(len(text) + len(words), -np.inf, np.float32)
    best[starts + np.arange(len(words))] = 0
    via = np.zeros(len(best), np.int64)
    source, target = begin + shift[begin], end + shift[begin]
    for a, b in zip(cuts, np.append(cuts[1:], len(begin)), strict=True):
        reached = best[source[a:b]] + score[a:b]
        better = reached > best[target[a:b]]
        best[target[a:b][better]] = reached[better]
        via[target[a:b][better]] = a + np.flatnonzero(better)
    # Walk back from every word's end at once.
    here, word, found = ends + np.arange(len(words)), np.arange(len(words)), []
    origin = starts + np.arange(len(words))
    here, word = here[lengths > 0], word[lengths > 0]
    while len(here):
        edge = via[here]
        found.append((word, edge))
        here = source[edge]
        more = here > origin[word]
        here, word = here[more], word[more]
    if not found:
        return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
    word, edge = (np.concatenate(x)[::-1] for x in zip(*found, strict=True))
    order = np.argsort(word, kind="stable")
    word, edge = word[order], edge[order]
    unknown = piece[edge] < 0
    repeats = np.where(unknown, end[edge] - begin[edge], 1)
    ids = np.repeat(piece[edge], repeats)
    spread = np.repeat(unknown, repeats)
    within = np.arange(len(ids)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    ids[spread] = v.byte_ids[text[(np.repeat(begin[edge], repeats) + within)[spread]]]
    return ids.astype(np.int32), np.bincount(word, repeats, len(words)).astype(np.int64)


def encode(texts: list[str | None], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of ``texts``, one after the other, and the number of ids of each; null and empty texts have none."""
    words: list[str] = []
    counts = []
    for text in texts:
        own = _WORD.findall(" " + text.replace(MARKER, " ")) if text else []
        words += own
        counts.append(len(own))
    numbers: dict[str, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    ids, sizes = segment([w.replace(" ", MARKER) for w in numbers], v)
    lengths = sizes[codes]
    firsts = (np.cumsum(sizes) - sizes)[codes]
    out = ids[np.repeat(firsts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())]
    totals = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
    return out, np.diff(totals)


def decode(ids: np.ndarray, v: Vocabulary) -> str:
    """The text of piece ids; bytes that are not UTF-8 become replacement characters."""
    text = b"".join(map(v.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(MARKER, " ")
    return text[1:] if text.startswith(" ") else text


def _groups(texts: pa.Array) -> Iterator[list[str | None]]:
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= GROUP_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _encode_batches(v: Vocabulary, column: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in _groups(batch.column(column)):
                ids, counts = encode(texts, v)
                offsets = np.concatenate(([0], np.cumsum(counts)))
                decoded = [None if t is None else decode(ids[a:b], v) for t, a, b in zip(texts, offsets[:-1], offsets[1:], strict=True)]
                rows = batch.slice(first, len(texts))
                tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                exact = pa.array([d == t for d, t in zip(decoded, texts, strict=True)])
                yield pa.RecordBatch.from_arrays([*rows.columns, tokens, exact], names=schema.names)
                first += len(texts)

    return run


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decodes_exactly``, whether decoding them gives the text again.

    Null and empty texts have no tokens.  Decoding is exact unless a text holds
    the marker character itself, which becomes a blank.  Columns of ``docs``
    with the added names are replaced; all rows and other columns stay.
    """
    docs = docs.drop("token_ids", "decodes_exactly")
    fields = [*docs.schema.fieldNames(), "token_ids", "decodes_exactly"]
    out = docs.select("*", F.array().cast("array<int>").alias("token_ids"), F.lit(True).alias("decodes_exactly")).schema
    return docs.mapInArrow(_encode_batches(vocabulary, text_col, pa.schema([(f, pa.null()) for f in fields])), out)
