"""Jobs that apply each operator to a full table, called as ``job(spark, source)``.

``source`` is a directory with ``documents`` (doc_id, text, lang, ...), ``benchmark`` (item_id,
text), ``labels`` (doc_id, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding), each stored as ``<name>.parquet``. Jobs that train a model hold out one fold of the
documents and flag it for evaluation. Long outputs are reported as SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from gaugeworks.llm import (
    byte_bpe,
    decontamination,
    html_extraction,
    jaccard_join,
    language_id,
    lm_scoring,
    secret_scan,
    substring_dedup,
    top_k,
    toxicity,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def read_texts(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read a text table, repartitioning a single small file because text processing is expensive."""
    df = read_table(spark, source, name)
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) == 1 and df.rdd.getNumPartitions() <= parallelism:
        return df.repartition(parallelism)
    return df


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return documents containing exact or fuzzy benchmark matches, with the item and alignment."""
    benchmark = read_table(spark, source, "benchmark")
    return decontamination.find_contamination(read_texts(spark, source), benchmark)


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 80% of the corpus."""
    return lm_scoring.score_texts(read_texts(spark, source), learn_from=~in_fold(1, 5))


def toxicity_scores(
    spark: SparkSession, source: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity with a classifier trained on 75% of the corpus.

    Only toxic labels are used as training examples. The other labels help estimate the class prior.
    """
    held_out = in_fold(2, 4)
    labels = read_table(spark, source, "labels").filter(~held_out)
    n_toxic, n_labelled = labels.agg(
        count_if(col("toxic") == 1), count("toxic")
    ).first()
    classifier = toxicity.train(
        read_table(spark, source, "documents").filter(~held_out),
        confirmed=labels.filter("toxic = 1"),
        prior=(n_toxic + 0.1) / (n_labelled + 1),
    )
    return toxicity.score_toxicity(read_texts(spark, source), classifier).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for known patterns."""
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return secret_scan.find_secrets(read_texts(spark, source)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeats_removed(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents; return word counts and a digest of the rest."""
    return substring_dedup.remove_repeats(
        read_table(spark, source, "documents")
    ).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    labeller = html_extraction.train(read_table(spark, source, "pages"))
    return html_extraction.extract_main_text(
        read_texts(spark, source, "pages"), labeller
    ).select("page_id", "url", "text", length("text").cast("long").alias("n_chars"))


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's class and link count at Jaccard >= 0.8 on five-word shingles."""
    return jaccard_join.similarity_classes(read_texts(spark, source))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a classifier trained on two thirds of the corpus."""
    docs = read_texts(spark, source)
    held_out = in_fold(1, 3)
    return language_id.identify_language(
        docs, language_id.train(docs.filter(~held_out))
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(
    spark: SparkSession, source: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the top ``k`` inner-product neighbours of vectors with ids divisible by ``every``."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", top_k.quantise(col("embedding")).alias("vector")
    )
    return top_k.top_k(vectors.filter(col("vec_id") % every == 0), vectors, k)


def token_round_trips(
    spark: SparkSession, source: str, rank_file: str = RANK_FILE
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    codec = byte_bpe.BytePairCodec.from_rank_file(rank_file)
    encoded = byte_bpe.encode(
        read_texts(spark, source), codec, ["packed_ids", "decoded_bytes"]
    )
    return encoded.select(
        "doc_id",
        expr("octet_length(packed_ids) DIV 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )
