"""Five-stage pipeline that turns raw documents into training tokens.

Each stage has the signature ``stage(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. It consumes the previous stage's full output; all but the last preserve the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from gaugeworks.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    language_id,
    secret_scan,
)
from gaugeworks.llm.queries import RANK_FILE, read_table, read_texts
from gaugeworks.llm.tasks import clean_text_column
from gaugeworks.sources.scratch import ScratchSpace, new_scratch_folder

MIN_LANGUAGE_SCORE = 0.9


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low language score or no letters, including null and empty texts.

    The model is trained on documents with a ``lang`` label and scores unlabelled ones the same way.
    If no document is labelled, only those without letters are dropped.
    """
    return language_id.filter_by_language_score(
        docs, language_id.train(docs), MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster of exact and near duplicates.

    Rows with blank text or a null id are not clustered and are always kept.
    """
    return jaccard_join.keep_one_per_class(docs, jaccard_join.similarity_classes(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document, returning (doc_id, n_tokens, ids, round_trip).

    ``round_trip`` is true if the ids decode back to the text. Null and empty texts have no tokens.
    """
    codec = byte_bpe.BytePairCodec.from_rank_file(RANK_FILE)
    encoded_df = byte_bpe.encode(
        docs.select("doc_id", clean_text_column()), codec, ["ids", "decoded_bytes"]
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded_bytes") == col("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materialising each stage as Parquet for the next to read.

    The final result is written to ``output``, which must not already exist and defaults to a new
    directory under ``spark.checkpoint.dir``. Intermediate tables are deleted afterwards.
    """
    output = output or new_scratch_folder(spark, "tokens").path
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_texts(spark, sf_dir)
    with ScratchSpace(spark) as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir), name)
        final_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)
