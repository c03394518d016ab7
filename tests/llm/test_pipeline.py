"""Tests for the five pipeline stages on synthetic documents targeting each. The password is fake."""

import pytest

import corpus_pipeline
from gaugeworks.llm.byte_bpe import BytePairCodec, decode
from gaugeworks.llm.queries import RANK_FILE
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support.comparing import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, ITEM, OTHER = (generate_text(seed, 80) for seed in range(3))
LONG_TEXT = generate_text(3, 60_000)

ROWS = [
    (1, CLEAN, "aa", "web", len(CLEAN)),
    (1, CLEAN, "aa", "web", len(CLEAN)),
    (2, CLEAN + " more", "aa", "web", None),
    (3, None, "aa", None, None),
    (4, "", None, "web", 0),
    (5, "12 + 3", "aa", "web", 6),
    (6, f"{OTHER} {ITEM}", "aa", "web", None),
    (7, f"password: hunter22 {OTHER}", None, None, None),
    (8, "тока ми тока", "bb", "web", 12),
    (None, LONG_TEXT, "aa", "web", len(LONG_TEXT)),
]
RETAINED_IDS_BY_STAGE = {
    "language_id": [1, 1, 2, 6, 7, 8, None],
    "jaccard_join": [1, 3, 4, 5, 6, 7, 8, None],
    "decontamination": [1, 1, 2, 3, 4, 5, 7, 8, None],
    "secret_scan": [row[0] for row in ROWS],
    "byte_bpe": [row[0] for row in ROWS],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("corpus")
    table(spark, ROWS, DOCUMENTS_SCHEMA).write.parquet(
        f"{source_dir}/documents.parquet"
    )
    benchmark_df = table(spark, [(0, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{source_dir}/benchmark.parquet")
    return str(source_dir)


def test_tokenized_output_reflects_all_stages(spark, source):
    decoded_df = decode(
        corpus_pipeline.run(spark, source), BytePairCodec.from_rank_file(RANK_FILE)
    )
    expected = [
        (1, CLEAN),
        (7, f"[SECRET] {OTHER}"),
        (8, "тока ми тока"),
        (None, LONG_TEXT),
    ]
    assert_same_rows(
        decoded_df.filter("round_trip").select("doc_id", "decoded_text"), expected
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, source, name, stage):
    df = with_conflicting_columns(
        table(spark, ROWS, DOCUMENTS_SCHEMA),
        "score",
        "class_id",
        "found",
        "masked",
        "ids",
    )
    result_df = stage(spark, df, source)
    assert_same_rows(
        result_df.select("doc_id"),
        [(doc_id,) for doc_id in RETAINED_IDS_BY_STAGE[name]],
    )
    if name != "byte_bpe":
        assert result_df.dtypes == df.dtypes and set(result_df.first()[5:]) == {"mine"}
    assert stage(spark, df.limit(0), source).isEmpty()
