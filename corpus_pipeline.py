"""From raw documents to token ids, one written table after another."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.corpus_queries import piece_model
from tarmac.llm.line_dedup import drop_shared_lines
from tarmac.llm.mixing import mix_sources
from tarmac.llm.near_duplicates import drop_near_duplicates
from tarmac.llm.piece_tokens import encode_texts
from tarmac.llm.quality_rules import clean_by_line
from tarmac.operators.store import checkpoint_dir
from tarmac.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    judged = clean_by_line(docs, into="__verdict").where("__verdict.kept")
    return _with_text(docs, judged, "__verdict.cleaned")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten documents or more share."""
    return _with_text(docs, drop_shared_lines(docs, min_docs=10, into="__lines"), "__lines.kept")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of the mix; those of small sources come up to twice."""
    mixed = mix_sources(docs, into="__mix").repartitionByRange("__mix.place").sortWithinPartitions("__mix.place")
    return mixed.select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    coded = encode_texts(docs, piece_model(), into="__tokens")
    return coded.select("doc_id", "source", F.size("__tokens.ids").cast("long").alias("n_tokens"), F.col("__tokens.ids").alias("ids"))


def _with_text(docs: DataFrame, changed: DataFrame, text: str) -> DataFrame:
    """The columns of `docs` with a new text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(F.col(text)).cast("long")}
    return changed.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_to_weights),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`; each writes a table below spark.checkpoint.dir that the next one reads."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
