"""The operators of this package applied to the tables of a data folder.

Every function takes the session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``pages.parquet``, and returns one row for each document
or page of the whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffmart.llm import (
    collocations,
    importance,
    language,
    mixing,
    ngram_join,
    passages,
    pieces,
    quality,
    succession,
    toxicity,
    warc,
    whitening,
)
from staffmart.llm.compression import held_out
from staffmart.operators.ranking import ensure_checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _verdict(scored: DataFrame, folds: int, fold: int, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; one fifth of the ids is kept from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(~held_out("doc_id", 5, 0)))
    return _verdict(toxicity.score(docs, model), 5, 0, 0.5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; one fifth of the ids is kept from learning."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs, ~held_out("doc_id", 5, 0))
    return language.predict(docs, model).select("doc_id", held_out("doc_id", 5, 0).alias("held_out"),
                                                "lang_pred", "score")


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality; one quarter of the ids is kept from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.train(docs, labels.where(~held_out("doc_id", 4, 2)))
    return _verdict(quality.score(docs, model), 4, 2, 0.7)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of each document, at weights 5, 2, 1, ... of all words."""
    mixed = mixing.mix(_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.0, max_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def rule_checked_documents(spark: SparkSession, folder: str, threshold: float = -0.04) -> DataFrame:
    """Word and repetition counts of each document, and whether it reads like those labelled good."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    ratio = importance.train(docs, labels.where(F.col("quality") == 1))
    scored = importance.score(docs, ratio).withColumn("base_failed", importance.base_failed())
    return scored.select("doc_id", *importance.COUNTS, "base_failed",
                         (~F.col("base_failed") & (F.col("log_ratio") >= threshold)).alias("kept"), "log_ratio")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, compared with an edited copy and with the next document."""
    return succession.compare_edits(_table(spark, folder, "documents"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of each document, and the number of its near copies."""
    return ngram_join.near_copies(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives in the shared checkpoint folder and read back from there."""
    archives = f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4()}"
    pages = _table(spark, folder, "pages")
    warc.write_archives(pages, archives)
    records = warc.read_records(spark, archives)
    slim = records.withColumn("payload", F.when(F.col("record_type") == "metadata", F.col("payload")))
    kind = pages.schema["page_id"].dataType
    return warc.assemble(slim).select(
        warc.metadata_field("page-id").cast(kind).alias("page_id"), "response.payload_bytes", "response.payload_digest",
        "response.record_type", warc.metadata_field("same-as-page-id").cast(kind).alias("refers_to"))


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Pieces of each document with its two best alternatives, and whether decoding gives the text back."""
    docs = _table(spark, folder, "documents")
    vocabulary = pieces.load_vocabulary(model or default_vocabulary())
    return pieces.encode(docs, vocabulary, n_best=3, verify=True)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many of them repeat passages of earlier ones, and a digest of the others."""
    rest = passages.drop_repeated_passages(_table(spark, folder, "documents"), window=13)
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "factors")


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand strongest phrases of two to four words in each language."""
    return collocations.collocations(collocations.frequent_phrases(_table(spark, folder, "documents")))


def whitened_embeddings(spark: SparkSession, folder: str, n_components: int = 8) -> DataFrame:
    """The embeddings, in steps of 1/1024, along their directions of greatest variance."""
    steps = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    rows = (whitening.rows_of_one_length(_table(spark, folder, "embeddings"), "embedding")
            .select("vec_id", steps.alias("x")))
    model = whitening.fit(rows, "x", n_components)
    if model is None:
        return spark.createDataFrame([], rows.select("vec_id").schema.add("component", "int").add("n", "long")
                                     .add("deviation", "long").add("whitened", "double").add("explained", "double")
                                     .add("identity_error", "double"))
    error = whitening.identity_error(rows, "x", model)
    totals = F.array(*(F.lit(int(t)) for t in model.totals))
    apart = F.zip_with("x", totals, lambda x, total: x * model.n - total)
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return (whitening.whiten(rows, "x", model)
            .select("vec_id", F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d).alias("deviation"),
                    F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
