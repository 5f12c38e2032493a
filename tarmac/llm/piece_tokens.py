"""Encoding and decoding with a byte-pair vocabulary of SentencePiece.

Merging pair by pair rescans a text for each merge. Here one pass from left to
right finds, for each prefix, the one token that its encoding can end in: of the
tokens that end there, an automaton lists them, the one that may stand after the
last token of the prefix before it. Ids are then read off backwards.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAP = "▁"
#: Latin letters; no piece of the usual vocabularies joins one to another kind of character.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Characters of encoded words that a worker remembers before it starts afresh; longer stretches, such as texts without spaces, are not kept.
REMEMBERED_CHARS = 4_000_000
LONGEST_REMEMBERED = 64
#: Pairs of tokens remembered.
REMEMBERED_PAIRS = 1_000_000

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


@dataclass(frozen=True)
class Vocabulary:
    """What a model file holds, small enough to send along with a task."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: str  # n: normal, b: byte, u: unknown, c: control, by id
    end: int
    whole: frozenset[int]  # normal pieces whose own text is encoded as one token


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a byte-pair model with byte fallback that changes nothing but spaces; others are refused."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    kinds = "".join(
        "b" if model.is_byte(i) else "u" if model.is_unknown(i) else "c" if model.is_control(i) else "n" for i in range(n)
    )
    if kinds.count("b") != 256 or model.normalize("  ﬁ  A ") != GAP * 3 + "ﬁ" + GAP * 2 + "A" + GAP:
        raise ValueError(f"{model_file} lacks byte pieces or rewrites text")
    words = Vocabulary(tuple(map(model.id_to_piece, range(n))), tuple(map(model.get_score, range(n))), kinds, model.eos_id(), frozenset())
    merges = _Merges(words)
    whole = frozenset(i for i, kind in enumerate(kinds) if kind == "n" and merges.of(words.pieces[i]) == [words.pieces[i]])
    return Vocabulary(words.pieces, words.scores, kinds, words.end, whole)


class _Merges:
    """The merges of short strings: the rule that decides which two tokens may be neighbours."""

    def __init__(self, words: Vocabulary):
        self.scores = {p: s for p, s, kind in zip(words.pieces, words.scores, words.kinds) if kind == "n"}

    def of(self, text: str, border: int = 0) -> list[str] | None:
        """The pieces that a text is merged into; None as soon as a merge crosses the border."""
        parts, score = list(text), self.scores.get
        gains = [score(a + b) for a, b in pairwise(parts)]
        while gains and (best := max(gains, key=_gain)) is not None:
            at = gains.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if border and len("".join(parts[:at])) < border < len("".join(parts[: at + 1])):
                return None
            del gains[at]
            if at:
                gains[at - 1] = score(parts[at - 1] + parts[at])
            if at < len(gains):
                gains[at] = score(parts[at] + parts[at + 1])
        return parts


def _gain(score: float | None) -> float:
    return float("-inf") if score is None else score


class PieceCodec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, words: Vocabulary):
        self.words, self.merges = words, _Merges(words)
        self.bytes = [i for i, kind in enumerate(words.kinds) if kind == "b"]
        self.automaton = ahocorasick.Automaton()
        for i in words.whole:
            self.automaton.add_word(words.pieces[i], (i, len(words.pieces[i])))
        self.automaton.make_automaton()
        letter, other = f"[{LETTERS}]", f"[^{LETTERS}{GAP}]"
        mixed = re.compile(f"{letter}{other}|{other}{letter}|[^{GAP}]{GAP}")
        apart = not any(mixed.search(words.pieces[i]) for i in words.whole)
        self.parts = re.compile(f"{GAP}*{letter}+|{GAP}*{other}+|{GAP}+" if apart else "(?s).+").findall
        self.characters = {p for p in self.merges.scores if len(p) == 1}
        self.known = _Known(self)
        self.pairs = _Pairs(self.merges, words.pieces)
        self.surfaces = [
            bytes([self.bytes.index(i)]) if kind == "b" else b"" if kind == "c" else " ⁇ ".encode() if kind == "u"
            else piece.replace(GAP, " ").encode()
            for i, (piece, kind) in enumerate(zip(words.pieces, words.kinds))
        ]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, with an end id; an empty text has only that."""
        parts = self.parts(GAP + text.replace(" ", GAP)) if text else ()
        return np.frombuffer(b"".join(map(self.known.__getitem__, parts)) + np.int32(self.words.end).tobytes(), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; the space that encoding puts first is taken off."""
        text = b"".join(map(self.surfaces.__getitem__, ids))
        first = next((i for i in ids if self.words.kinds[i] != "c"), None)
        lead = first is not None and self.words.kinds[first] == "n" and text.startswith(b" ")
        return text[lead:].decode("utf-8", "each_byte")

    def tokens(self, part: str) -> list[int]:
        """The ids of a stretch of text, from its table of prefixes."""
        last, pairs, n = [-1] * len(part), self.pairs, len(self.words.pieces)
        for end, (token, size) in self.automaton.iter(part):
            if last[end] < 0:
                before = end - size
                if before < 0 or last[before] >= 0 and pairs[last[before] * n + token]:
                    last[end] = token
        ids: list[int] = []
        at = len(part) - 1
        while at >= 0:
            ids.append(last[at])
            at -= len(self.words.pieces[last[at]])
        return ids[::-1]


class _Known(dict):
    """Packed ids of the stretches met before."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec, self.chars = codec, 0

    def __missing__(self, part: str) -> bytes:
        codec, ids = self.codec, array("i")
        if codec.characters.issuperset(part):
            ids.extend(codec.tokens(part))
        else:
            for known, run in groupby(part, codec.characters.__contains__):
                run = "".join(run)
                ids.extend(codec.tokens(run) if known else [codec.bytes[b] for b in run.encode()])
        packed = ids.tobytes()
        if len(part) <= LONGEST_REMEMBERED:
            if self.chars >= REMEMBERED_CHARS:
                self.clear()
                self.chars = 0
            self[part] = packed
            self.chars += len(part)
        return packed


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """All columns of `docs` and a struct `into` of ids (array<int>, with the end id) and decoded (string).

    `model_file` is read on the driver only. A null text counts as empty and has only the
    end id. A column of `docs` named like `into` is replaced.
    """
    words = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(words.value)
        for batch in batches:
            ids = [codec.encode(t or "") for t in batch.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else [], pa.int32()))
            decoded = pa.array([codec.decode(i.tolist()) for i in ids], pa.string())
            yield pa.StructArray.from_arrays([lists, decoded], ["ids", "decoded"])

    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != into], code(F.col(text)).alias(into))


class _Pairs(dict):
    """Whether the text of two tokens is encoded as these two, by first id * size + second id."""

    def __init__(self, merges: _Merges, pieces: tuple[str, ...]):
        super().__init__()
        self.merges, self.pieces = merges, pieces

    def __missing__(self, pair: int) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        a, b = (self.pieces[i] for i in divmod(pair, len(self.pieces)))
        self[pair] = fits = self.merges.of(a + b, len(a)) is not None
        return fits


@cache
def _codec(words: Vocabulary) -> PieceCodec:
    """One codec for each vocabulary in a worker, so that later tasks find its memory filled."""
    return PieceCodec(words)
