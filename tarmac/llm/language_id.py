"""Language identification by compression.

A text is compressed once with each language's dictionary, raw text of that language;
the language whose dictionary leaves least wins. A narrow win is marked as not sure.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Texts are compressed in stretches of so many bytes, so that the dictionary counts throughout a long text.
STRETCH = 4096
LEVEL = 3


def language_samples(docs: DataFrame, lang: str = "lang", text: str = "text", texts: int = 100, chars: int = 2000) -> dict[str, bytes]:
    """Raw content for each language's dictionary, from `texts` different documents (all if there are fewer), `chars` characters of each.

    The documents, and where in them the characters start, are picked by hash, so copies of a text
    count once. That sample bounds what the driver gets, at any size of the corpus. Rows with a
    null language or text are passed over.
    """
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    known = known.withColumn("hash", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    picked = known.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= texts).drop("place")
    start = F.pmod("hash", F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    pieces = known.join(F.broadcast(picked), ["lang", "hash"]).select("lang", "hash", F.col("text").substr(start.cast("int"), F.lit(chars)).alias("text"))
    rows = pieces.dropDuplicates(["lang", "hash"]).select("lang", "text").collect()
    samples: dict[str, list[str]] = {r["lang"]: [] for r in rows}
    for r in sorted(rows):
        samples[r["lang"]].append(_plain(r["text"]))
    return {name: " ".join(parts).encode() for name, parts in samples.items()}


def _plain(text: str) -> str:
    """Lower-case letters and single spaces: what tells languages apart."""
    return re.sub(r"[\W\d_]+", " ", text.lower()).strip()


@cache
def _compressors(samples: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for _, sample in samples:
        content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False))
    return made


def identify_language(docs: DataFrame, samples: dict[str, bytes], text: str = "text", margin: float = 0.02, into: str = "language") -> DataFrame:
    """All columns of `docs` and a struct `into`: lang, score (0 to 1) and sure (boolean).

    `score` grows with the share of bytes that the best dictionary saves over the next;
    below `margin` the text isn't `sure`, though `lang` still names the best. A null text,
    one without a letter, and any text if there are no samples is `und` with score 0. Ties
    go to the first language by name. A column named like `into` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(sorted((k, v) for k, v in samples.items() if v)))

    @F.arrow_udf("struct<lang: string, score: double, sure: boolean>")
    def classify(texts: pa.Array) -> pa.Array:
        names, tools = [name for name, _ in sent.value], _compressors(sent.value)
        langs, scores, sure = [], [], []
        for value in texts.to_pylist():
            plain = _plain(value or "").encode()
            if not names or not any(map(str.isalpha, value or "")):
                langs.append("und"), scores.append(0.0), sure.append(False)
                continue
            parts = [plain[i : i + STRETCH] for i in range(0, len(plain), STRETCH)]
            sizes = np.array([sum(len(tool.compress(p)) for p in parts) for tool in tools], float)
            best = int(sizes.argmin())
            gain = 1 - sizes[best] / np.delete(sizes, best).min() if len(sizes) > 1 else 1.0
            langs.append(names[best]), scores.append(float(1 - np.exp(-gain / 0.05))), sure.append(bool(gain >= margin))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())], ["lang", "score", "sure"])

    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != into], classify(F.col(text)).alias(into))
