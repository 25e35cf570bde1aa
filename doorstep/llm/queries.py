"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    sha2,
    size,
    transform,
    when,
)

from doorstep.llm import (
    decontamination,
    jaccard_join,
    language,
    line_dedup,
    packing,
    quality,
    toxicity,
)
from doorstep.llm.tokenizing import tokenize_into_pieces
from doorstep.llm.top_k import top_k
from doorstep.sources.tables import read_table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    """Flag the 20% of documents that are held out from training."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    return packing.pack_sequences(
        tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return one row per piece."""
    return build_packing_manifest(_read_documents(spark, data_dir))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for every 50th one, with components quantized to 1/256."""
    scaled = transform("embedding", lambda value: value.cast("double") * 256)
    # Doubles of magnitude 2**52 or more are already integers, and NaN and infinities must be preserved.
    quantized = transform(
        scaled,
        lambda value: when(F.abs(value) < 2.0**52, floor(value)).otherwise(value),
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    queries = vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k(vectors, queries, k=5).withColumn(
        "score", col("score").try_cast("long")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained without the held-out documents."""
    docs = _read_documents(spark, data_dir)
    model = language.fit_language_model(docs.filter(~_is_held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id", _is_held_out(), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's toxicity score and toxic spans, using a model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    scored = toxicity.score_toxicity(docs, toxicity.fit_on_documents(docs, labels))
    predicted = (col("score") >= toxicity.MIN_PROBABILITY).cast("int")
    return scored.select(
        "doc_id", _is_held_out(), "score", predicted.alias("predicted"), "toxic_spans"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its duplicate lines removed, along with the removed line numbers."""
    return line_dedup.dedup_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's quality score and ``keep`` flag, using a model trained without manual labels."""
    docs = _read_documents(spark, data_dir)
    scored = quality.score_quality(docs, quality.fit_quality_model(docs))
    return scored.select(
        "doc_id",
        "quality_score",
        (col("quality_score") >= quality.MIN_SCORE).alias("keep"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: the matched word count, the matched items and the spans to remove."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's near-duplicate group, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )
