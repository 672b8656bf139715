"""Training data pipeline: filter toxic documents, deduplicate lines and documents, mix sources, and tokenize.

Each stage takes a Spark session, the previous stage's output, and the warehouse directory. All stages but the last
preserve the input columns, including extra columns of any name. Any value may be null, and null text is treated as
empty. Text is never truncated, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from ringplan.llm.jaccard_join import drop_near_duplicates
from ringplan.llm.line_dedup import remove_repeated_lines, recover_original_texts
from ringplan.llm.queries import (
    tokenize_with_digests,
    load_vocabulary,
    sample_documents,
    toxicity_model,
)
from ringplan.llm.toxicity import drop_toxic
from ringplan.operators.columns import named
from ringplan.sources.tables import read_table
from ringplan.staging import run_stages
from ringplan.workspace import new_scratch_path, compute_source_fingerprint


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the warehouse labels. Duplicate rows get the same outcome."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and update `n_chars` for modified documents.

    A document is dropped only if deduplication leaves it blank. Rows with the same id and text get the same result.
    """
    metadata = struct(*(named(name) for name in docs.columns if name != "text")).alias(
        "others"
    )
    is_unchanged = col("n_removed_lines") == 0
    deduped = remove_repeated_lines(docs.select("doc_id", "text", metadata)).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    updated_columns = {
        "text": col("text"),
        "n_chars": when(is_unchanged, col("others.n_chars")).otherwise(length("text")),
    }
    return deduped.select(
        *(
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each cluster of exact and near duplicates.

    Line deduplication strips the content that near duplicates share, so documents that had lines removed are also
    compared on their original warehouse text. Only documents that passed the earlier stages are compared.
    """
    return drop_near_duplicates(
        docs,
        earlier=recover_original_texts(docs, read_table(spark, sf_dir, "documents")),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target mix of sources, languages and learned topics. Duplicate rows get the same outcome."""
    return sample_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of packed token ids per input row, with digests to verify the encode/decode round trip."""
    return tokenize_with_digests(docs, load_vocabulary())


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the pipeline on the warehouse's `documents` table, checkpointing between stages as Parquet in `folder`.

    `folder` defaults to a new directory in the shared scratch space. Pass the folder of an interrupted run to resume
    after its last completed stage, provided the warehouse is unchanged. Only the final stage's input is retained.
    """
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    *filter_stages, (_, final_stage) = STAGES
    stages = {
        name: partial(stage, spark, sf_dir=sf_dir) for name, stage in filter_stages
    }
    input_fingerprint = f"documents: {compute_source_fingerprint(docs)}; labels: {compute_source_fingerprint(labels)}"
    return final_stage(
        spark,
        run_stages(
            docs,
            stages,
            folder or new_scratch_path(spark, "pipeline"),
            input_fingerprint,
        ),
        sf_dir,
    )
