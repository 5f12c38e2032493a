"""The operators at work on whole tables of a corpus, as functions of (spark, folder)."""

from __future__ import annotations

import os
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.byte_vocabulary import byte_encoding, read_byte_vocabulary
from tarmac.llm.calibration import held_out
from tarmac.llm.centroid_clusters import cluster_vectors
from tarmac.llm.html_text import extract_text
from tarmac.llm.language_id import identify_language, language_samples
from tarmac.llm.line_dedup import drop_shared_lines
from tarmac.llm.mixing import mix_sources
from tarmac.llm.near_duplicates import near_duplicate_classes
from tarmac.llm.piece_tokens import encode_texts
from tarmac.llm.quality_classifier import fit, score, text_statistics
from tarmac.llm.quality_rules import clean_by_line
from tarmac.llm.stretch_codes import StretchEncoder
from tarmac.llm.token_files import read_documents, write_token_files
from tarmac.llm.token_links import Tokenizer, link_tokens
from tarmac.llm.toxicity import learn_characters, learn_words, score_toxicity, some_labels, weigh_words
from tarmac.llm.vector_search import nearest
from tarmac.sources.tables import read_table


def piece_model() -> str:
    """The tokenizer's model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_tokenizer() -> str:
    """The byte-level tokenizer's file in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def judge_by_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and the verdict of the line rules for each document."""
    judged = clean_by_line(read_table(spark, base_dir, "documents"), into="verdict")
    return judged.select("doc_id", "verdict.*").drop("cleaned")


def tokenize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for each document."""
    coded = encode_texts(read_table(spark, base_dir, "documents"), piece_model(), into="tokens")
    ids = F.array_join(F.col("tokens.ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents"))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each copy of a document that the mix deals, with its place in the mix."""
    return mix_sources(read_table(spark, base_dir, "documents"), into="mix").select("doc_id", "source", "mix.*")


def dedup_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and a digest of what stays when lines of ten documents or more are dropped."""
    cleaned = drop_shared_lines(read_table(spark, base_dir, "documents"), min_docs=10, into="lines")
    return cleaned.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learned from four fifths of the labels."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    measured = text_statistics(docs).withColumn("held_out", held_out(F.col("doc_id"), 5, 0)).checkpoint()
    labels = read_table(spark, base_dir, "labels").select("doc_id", "quality")
    model = fit(measured.where("not held_out").join(labels, "doc_id"), "quality")
    return score(measured, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    samples = language_samples(docs.where("not held_out"))
    found = identify_language(docs.select("doc_id", "held_out", "text"), samples)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.sure")


def find_toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that each document is toxic, learned from four fifths of the labels."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", held_out(F.col("doc_id"), 5, 0).alias("held_out"))
    labels = some_labels(read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id"), 5, 0)).select("doc_id", "toxic"), "toxic")
    chances = learn_characters(docs)
    words = learn_words(docs.join(labels, "doc_id"), "toxic", chances)
    weighed = weigh_words(docs, chances, words).checkpoint()
    scored = score_toxicity(weighed, weighed.join(labels, "doc_id"), "toxic")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def extract_page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible text of each web page."""
    return extract_text(read_table(spark, base_dir, "pages")).select("page_id", "url", "text")


def search_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest vectors of each twentieth one."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def cluster_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen clusters of the vectors in steps of 1/64, after three rounds from hashed starting points."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = read_table(spark, base_dir, "embeddings").where(F.size("embedding") == 64).where(sound)
    steps = kept.select("vec_id", F.transform(wide, lambda x: F.floor(64 * x)).alias("vector"))
    start = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = [r.vector for r in steps.orderBy(start.asc_nulls_last(), "vector").limit(16).collect()]
    found, centroids = cluster_vectors(steps, np.array(first, np.int64).reshape(-1, 64), rounds=3)
    sums = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    rows = [(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in enumerate(digests)]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def write_and_read_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens stand in the token files of the corpus, read back from these files."""
    return read_documents(write_token_files(read_table(spark, base_dir, "documents"), byte_tokenizer(), end_id=2))


@cache
def byte_and_piece_tokenizers(byte_file: str, piece_file: str) -> tuple[Tokenizer, Tokenizer]:
    """Both tokenizers, without special tokens, for texts that begin with a space; made once for each worker."""
    from sentencepiece import SentencePieceProcessor

    encoding, (ranks, special) = byte_encoding(byte_file), read_byte_vocabulary(byte_file)
    pieces = SentencePieceProcessor(model_file=piece_file)
    named = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}
    spelled = [pieces.id_to_piece(i) for i in range(len(pieces))]
    as_bytes = [bytes.fromhex(p[3:5]) if pieces.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(spelled)]
    return (
        Tokenizer(StretchEncoder(lambda parts: [encoding.encode_ordinary(p) for p in parts]), pa.array([named[i] for i in range(len(named))], pa.binary())),
        # This tokenizer puts the space before a text itself.
        Tokenizer(StretchEncoder(lambda parts: pieces.encode([p[1:] for p in parts], num_threads=1)), pa.array(as_bytes, pa.binary())),
    )


def align_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up on each document."""
    files = os.path.abspath(byte_tokenizer()), os.path.abspath(piece_model())
    return link_tokens(read_table(spark, base_dir, "documents"), lambda: byte_and_piece_tokenizers(*files))
