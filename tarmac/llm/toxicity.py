"""Toxicity of texts whose writers hide words from filters.

Writing is seen as a noisy channel: letters turn into look-alikes, words are spaced out
or letters repeated. A stretch that shows such traces becomes a lattice of characters, and
a Viterbi search picks the letters that a character model of the corpus finds likeliest.
The restored text is then scored by the words that labels tie to toxicity.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.calibration import fit_isotonic
from tarmac.llm.sums import sum_over_tasks

#: What a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
_SIGNS = re.escape("".join(LOOKALIKES))
_MARK = re.escape("@$!|+*")
#: A word with look-alikes among its letters or a letter three times in a row.
TRACES = re.compile(
    rf"(?<![\w{_MARK}])(?:"
    rf"(?=[\w{_MARK}]{{3}})(?=[{_SIGNS}]*[^\W\d_])(?:[{_SIGNS}]{{1,2}}[^\W\d_][\w{_MARK}]*[^\W_]|[^\W\d_]+[{_SIGNS}]{{1,3}}[^\W\d_][\w{_MARK}]*)"
    rf"|\w*?([^\W\d_])\1\1\w*)",
    re.IGNORECASE,
)
#: Four and more single characters spaced out, and what stands between them.
SPACED = re.compile(rf"(?<![\w{_MARK}])[\w{_MARK}](?:[ ._-]{{1,3}}[\w{_MARK}]){{3,}}(?![\w{_MARK}])")
GAPS = re.compile(r"[ ._-]+")
#: Cheap tests for texts that may hold traces; most texts hold none.
SIGN = re.compile(rf"[{_SIGNS}]")
TRIPLE = re.compile(r"([A-Za-z])\1\1|([^\W\d_A-Za-z])\2\2")
SINGLES = re.compile(rf"(?:[ ._-][\w{_MARK}]){{3}}(?!\w)|(?:[ ._-]{{2,3}}[\w{_MARK}]){{3}}(?!\w)")
WORD = re.compile(r"[^\W\d_]{2,}")
#: Characters of the model: a word's border, a to z, and any other letter.
_SIZE = 28
_CODE = np.zeros(256, np.int64)
_CODE[[*range(97, 123)]] = np.arange(1, 27)
_CODE[[*range(65, 91)]] = np.arange(1, 27)
_CODE[128:] = 27
#: Stretches up to this length are remembered once decoded.
REMEMBERED = 60
#: Shortest word that is looked for inside spaced-out writing, where no borders show.
SHORTEST_INSIDE = 4


def learn_characters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log chances of each character after two others, from all words of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(_SIZE**3)
        for batch in batches:
            for value in batch["text"].cast(pa.large_binary()).to_pylist():
                code = _CODE[np.frombuffer(b"  " + (value or b"") + b" ", np.uint8)]
                total += np.bincount(code[:-2] * _SIZE**2 + code[1:-1] * _SIZE + code[2:], minlength=_SIZE**3)
        return total

    counts = sum_over_tasks(docs.select(F.col(text).alias("text")), count, _SIZE**3).reshape(_SIZE, _SIZE, _SIZE)
    single = (counts.sum((0, 1)) + 1) / (counts.sum() + _SIZE)
    double = (counts.sum(0) + 5 * single) / (counts.sum(0).sum(-1, keepdims=True) + 5)
    return np.log((counts + 5 * double[None]) / (counts.sum(-1, keepdims=True) + 5))


class Restorer:
    """Restores hidden words with a character model."""

    def __init__(self, chances: np.ndarray):
        self.chances = chances.tolist()
        self._short = lru_cache(200_000)(self._decode)

    def decode(self, stretch: str) -> str:
        return self._short(stretch) if len(stretch) <= REMEMBERED else self._decode(stretch)

    def restore(self, text: str) -> str:
        """The text with its hidden words spelled out; all else is as it was."""
        return self._read(text)[0]

    def _read(self, text: str) -> tuple[str, list[str]]:
        """The restored text, and what its spaced-out stretches read without their gaps."""
        joined: list[str] = []

        def join(found: re.Match) -> str:
            letters = GAPS.sub("", found[0].lower())
            if sum(c.isalpha() for c in letters) * 2 < len(letters):
                return found[0]
            joined.append(self.decode(letters))
            return joined[-1]

        if SINGLES.search(text):
            text = SPACED.sub(join, text)
        if SIGN.search(text) or TRIPLE.search(text):
            text = TRACES.sub(lambda found: self.decode(found[0].lower()), text)
        return text, joined

    def words(self, text: str | None, known: Collection[str] = ()) -> set[str]:
        """The different words of the restored text, in lower case, and the `known` words inside spaced-out writing.

        Such writing hides where words end, as in `s u c h a f o o l`, so each place in it may begin one.
        """
        restored, joined = self._read(text or "")
        longest = max(map(len, known), default=0) if joined else 0
        inside = {s[i:j] for s in joined for i in range(len(s)) for j in range(i + SHORTEST_INSIDE, min(i + longest, len(s)) + 1)}
        return set(WORD.findall(restored.lower())) | {w for w in inside if w in known}

    def _lattice(self, stretch: str) -> list[list[tuple[str, float]]]:
        """For each run of a character, what it may stand for and at what cost."""
        steps = []
        for run in re.finditer(r"(.)\1*", stretch):
            char, n = run[1], len(run[0])
            options = [(c, 1.0) for c in LOOKALIKES.get(char, "")] or [(char, 0.0)]
            steps.append([(c * k, cost + (1.5 if k != n else 0.0)) for c, cost in options for k in ((1, 2) if n > 1 else (1,))])
        return steps

    def _decode(self, stretch: str) -> str:
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for options in [*self._lattice(stretch), [(" ", 0.0)]]:
            best: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (loss, read) in paths.items():
                for letters, cost in options:
                    x, y, total = a, b, loss + cost
                    for c in letters:
                        code = 0 if c == " " else ord(c) - 96 if "a" <= c <= "z" else 27
                        total -= self.chances[x][y][code]
                        x, y = y, code
                    if (x, y) not in best or total < best[x, y][0]:
                        best[x, y] = total, (read, letters)
            paths = best
        parts, read = [], min(paths.values(), key=lambda path: path[0])[1]
        while read:
            read, letters = read
            parts.append(letters)
        return "".join(reversed(parts)).strip()


def some_labels(labels: DataFrame, label: str, key: str = "doc_id", most: int = 100_000) -> DataFrame:
    """About `most` rows of each label at the most, picked by a hash of the key, so that they can be sent to all executors.

    Toxicity is learned from these; null labels are passed over.
    """
    known = labels.where(F.col(label).isNotNull())
    counts = known.groupBy(label).agg(F.count("*").alias("n"))
    place = F.pmod(F.xxhash64(F.lit("label"), key), F.lit(1 << 40)) / float(1 << 40)
    return F.broadcast(known.join(F.broadcast(counts), label).where(place * F.col("n") < most).drop("n"))


def learn_words(rows: DataFrame, label: str, chances: np.ndarray, least: int = 5) -> dict[str, float]:
    """Words of restored texts that labels tie to toxicity, with their log odds.

    `rows` has text and a label of 0 or 1; null labels are passed over. Kept are words in
    `least` toxic texts or more whose share there is at least ten times that in others.
    The driver gets them all; as each needs `least` texts, bounded `rows` bound them.
    """
    rows = rows.where(F.col(label).isNotNull()).select("text", F.col(label).cast("long").alias("label"))
    sent = rows.sparkSession.sparkContext.broadcast(chances)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, found = Restorer(sent.value), {}
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                for word in restorer.words(text):
                    seen = found.setdefault(word, [0, 0])
                    seen[1 - label] += 1
            if len(found) > 500_000:
                yield _counts(found)
                found = {}
        yield _counts(found)

    n = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    counted = rows.mapInArrow(count, "word string, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    odds = F.log(((F.col("t") + 0.5) / (toxic + 1)) / ((F.col("c") + 0.5) / (clean + 1)))
    top = counted.where(F.col("t") >= least).withColumn("odds", odds).where(F.col("odds") >= log(10))
    return {r.word: r.odds for r in top.select("word", "odds").collect()}


def _counts(found: dict[str, list[int]]) -> pa.RecordBatch:
    toxic, clean = zip(*found.values()) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())], ["word", "toxic", "clean"])


def weigh_words(docs: DataFrame, chances: np.ndarray, words: dict[str, float], text: str = "text", into: str = "evidence") -> DataFrame:
    """All columns of `docs` but the text, and the log odds of the three most telling words of its restored text together.

    Null and empty texts get 0. Three words are proof enough; more would only tell long texts from short ones.
    """
    sent = docs.sparkSession.sparkContext.broadcast((chances, words))

    @F.arrow_udf("double")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chances, words = sent.value
        restorer = Restorer(chances)
        for texts in batches:
            yield pa.array([sum(sorted(words[w] for w in restorer.words(t, words) & words.keys())[-3:]) for t in texts.to_pylist()], pa.float64())

    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, into)], weigh(F.col(text)).alias(into))


def score_toxicity(weighed: DataFrame, labelled: DataFrame, label: str, into: str = "score") -> DataFrame:
    """`weighed` with the probability of toxicity, calibrated on `labelled` rows of evidence and label."""
    at, chances = fit_isotonic(labelled.where(F.col(label).isNotNull()), "evidence", label)
    steps = F.lit(float(chances[0]))
    for low, chance in zip(at[::2], chances[::2]):
        steps = F.when(F.col("evidence") >= float(low), float(chance)).otherwise(steps)
    return weighed.withColumn(into, steps)
