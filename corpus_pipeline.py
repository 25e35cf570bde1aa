"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is checkpointed as
Parquet in ``spark.checkpoint.dir`` and read back by the next stage, so executor loss never recomputes an earlier stage.

Every stage processes texts without truncation and returns empty output for empty input. The logic depends only on
``doc_id`` and ``text``. All stages but the last pass the other columns through, regardless of their names or nulls.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorstep.llm import decontamination, jaccard_join, line_dedup, quality, queries
from doorstep.sources.tables import read_table
from doorstep.sources.workspace import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rated low quality by a weakly supervised classifier trained on the same documents.

    Null and blank texts are dropped. IDs are ignored, duplicate rows are treated alike, and a score of exactly 0.5
    is kept.
    """
    return quality.filter_by_quality_score(docs, quality.fit_quality_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents that are left with no words.

    The document with the smallest ID keeps each line, and ``n_chars`` is updated when the text changes. Rows with the
    same ID and text count as one document. Null and blank texts, and rows with a null ID, are left unchanged.
    """
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group with a Jaccard similarity of at least 0.8 on five-word shingles.

    All rows with the group's smallest ID are kept, as are rows with a null or blank text or a null ID.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and blank texts are kept. IDs are ignored, and duplicate rows are treated alike.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 1,024-token sequence.

    A null or empty text yields only the EOS token. Every row is packed, even with a null or duplicate ID.
    """
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packing manifest.

    Each stage's temporary tables are deleted when it finishes. Checkpoints between stages are deleted after the run.
    """
    *filter_stages, final_stage = (stage for _, stage in STAGES)

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for stage in filter_stages:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, apply_stages)
