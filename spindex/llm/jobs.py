"""End-to-end jobs over a folder of tables: each takes ``(spark, data_dir)`` and covers its whole table."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindex.llm.embeddings import link_embeddings
from spindex.llm.lines import remove_repeated_lines
from spindex.llm.mixing import mix_sources
from spindex.llm.neardup import near_duplicates
from spindex.llm.packing import pack_documents
from spindex.llm.pieces import encode_checked, load_pieces
from spindex.llm.quality import fit_quality, quality_score
from spindex.llm.ranked import ranked_search
from spindex.llm.rules import apply_rules, words_of
from spindex.llm.substrings import remove_repeats
from spindex.llm.toxicity import fit_toxicity, toxicity_score
from spindex.llm.warc import read_packages, write_packages
from spindex.llm.whitening import covariance, fit_whitening, squared_deviation, sums, usable_vectors, whiten
from spindex.session import materialize, scratch_path

WHITENED_SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
# Weight curves of the sources, dealt out in turn: 5, 2 and 1 on average. The first fades, and the others gain what it loses.
CURRICULUM = [(6.0, 5.0, 4.0), (1.5, 2.0, 2.5), (0.5, 1.0, 1.5)]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): toxicity of every document; labels of fold 0 of 5 are held out."""
    docs, held_out = _table(spark, data_dir, "documents"), fold("doc_id", 5) == 0
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score("text", model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): quality of every document; labels of fold 2 of 4 are held out."""
    docs, held_out = _table(spark, data_dir, "documents"), fold("doc_id", 4) == 2
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score("text", model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts, distances to the language's histograms and the verdict for every document."""
    return apply_rules(_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as part of an earlier document's 50-word passage, and the SHA-256 of the kept words."""
    cut = remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.array_join(words_of(F.coalesce("text", F.lit(""))), " ")
    return cut.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, Jaccard similarity of 0.75 or more."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def find_near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings: equal labels, cosine of 0.98 or more."""
    return link_embeddings(_table(spark, data_dir, "embeddings"))


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 512 to 4,096 tokens that hold every word of all documents once."""
    return pack_documents(_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC packages, read these back and list every record."""
    folder = scratch_path(spark, "warc")
    packages = write_packages(_table(spark, data_dir, "pages"), folder)
    return read_packages(spark, packages, folder, with_payload=False).drop("payload", "url")


def remove_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text, removed_lines): all documents without the lines that nearly repeat an earlier one."""
    return remove_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def encode_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, tokens, round_trip): SentencePiece ids of every document, and whether they decode to its text.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    pieces = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = _table(spark, data_dir, "documents").select("doc_id", encode_checked("text", pieces).alias("encoded"))
    return rows.select("doc_id", F.size("encoded.tokens").alias("n_tokens"), "encoded.tokens", "encoded.round_trip")


def rank_benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item_id, rank, doc_id, score): the ten documents that match each benchmark item's words best, out of all documents."""
    return ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def whiten_embeddings(spark: SparkSession, data_dir: str, most_components: int = 32) -> DataFrame:
    """One row per embedding and component: the embedding's whitened value, and how good the whitening is.

    Numbers are read in steps of 1/64, so that their sums are exact. ``deviation`` is the embedding's squared distance from the
    mean in these steps, times n squared; ``explained`` is the component's share of the variance, and ``identity_error`` the largest
    difference between the covariance of all whitened values and the identity.
    """
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    rows = materialize(usable_vectors(_table(spark, data_dir, "embeddings"), "embedding").select("vec_id", steps.alias("x")), "vectors")
    fitted = fit_whitening(rows, "x", most_components)
    if fitted is None:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    whitened = materialize(rows.select("vec_id", squared_deviation("x", fitted).alias("deviation"), whiten("x", fitted).alias("values")), "whitened")
    spread = covariance(whitened, "values", sums(whitened, "values", len(fitted.variances)), fitted.n)
    explained = F.array(*[F.lit(float(e / fitted.total_variance)) for e in fitted.variances])
    return whitened.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(float(np.abs(spread - np.eye(len(spread))).max())).alias("identity_error"))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a training run reads every document when the sources, by name, weigh 5, 2 and 1 in turn; sorted by first position in the run."""
    docs = _table(spark, data_dir, "documents")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    curves = F.array(*[F.array(*map(F.lit, curve)) for curve in CURRICULUM])
    schedules = docs.select("source").distinct().select("source", F.get(curves, (F.row_number().over(by_name) - 1) % len(CURRICULUM)).alias("weights"))
    return mix_sources(docs, schedules)
