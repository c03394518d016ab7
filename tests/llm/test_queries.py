"""Tests for the jobs on sample tables against reference SQL, plain Python or held-out labels."""

import hashlib
import html
import re
import struct
import zlib

import pytest

from gaugeworks.llm import queries, queries_sql
from gaugeworks.llm.__main__ import parse
from gaugeworks.llm.byte_bpe import BytePairCodec
from tests.support.comparing import (
    assert_same_rows,
    assert_same_table,
    to_sorted_rows,
    run_sql,
)
from tests.support.feeding import load


@pytest.fixture(scope="module")
def source(sample):
    return str(sample.with_name("sf0.01"))


@pytest.fixture(scope="module")
def texts(source):
    return dict(to_sorted_rows(load(source, "documents").select(["doc_id", "text"])))


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def held_out(result_df, fold, num_folds):
    rows = result_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % num_folds == fold)
        for row in rows
    )
    return [row for row in rows if row.held_out]


@pytest.mark.parametrize(
    "name", ["repeats_removed", "near_duplicate_classes", "nearest_embeddings"]
)
def test_job_matches_reference_sql(spark, source, name):
    expected = run_sql(getattr(queries_sql, name.upper()), source)
    assert_same_table(getattr(queries, name)(spark, source), expected)


def test_reports_all_verbatim_benchmark_leaks(spark, source, texts):
    items = to_sorted_rows(load(source, "benchmark"))
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items
        if item in text
    }
    actual = set(
        to_sorted_rows(
            queries.benchmark_leaks(spark, source).select("doc_id", "item_id")
        )
    )
    assert verbatim and verbatim <= actual and len(actual) < 1.5 * len(verbatim)


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(spark, source):
    rows = held_out(queries.language_model_scores(spark, source), 1, 5)
    assert sum(row.score for row in rows) > 0.95 * sum(row.base_score for row in rows)


def test_predicts_held_out_toxicity_labels(spark, source):
    labels = dict(to_sorted_rows(load(source, "labels").select(["doc_id", "toxic"])))
    rows = held_out(queries.toxicity_scores(spark, source), 2, 4)
    toxic_ids = {row.doc_id for row in rows if labels.get(row.doc_id)}
    flagged_ids = {row.doc_id for row in rows if row.predicted and row.doc_id in labels}
    assert 2 * len(toxic_ids & flagged_ids) / (len(toxic_ids) + len(flagged_ids)) > 0.7


def test_predicts_held_out_languages(spark, source):
    labels = dict(to_sorted_rows(load(source, "documents").select(["doc_id", "lang"])))
    rows = held_out(queries.document_languages(spark, source), 1, 3)
    assert sum(row.lang_pred == labels[row.doc_id] for row in rows) > 0.99 * len(rows)


def test_secret_counts_and_hashes_match_reference(spark, source, texts):
    def build_expected_row(doc_id, text):
        assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        matches = {
            "assign": [m for m in re.finditer(assign_pattern, text) if len(m[2]) >= 6],
            "access": [
                m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
            ],
            "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
        }
        spans = sorted(
            ((k, *m.span()) for k in matches for m in matches[k]), key=lambda s: s[1]
        )
        spans_str = ",".join("{}:{}:{}".format(*span) for span in spans)
        return (
            doc_id,
            *map(len, matches.values()),
            sha256_hex(spans_str.encode()),
            spans_str,
        )

    assert_same_rows(
        queries.secret_findings(spark, source),
        map(build_expected_row, texts, texts.values()),
    )


def test_extracts_article_text_from_each_page(spark, source):
    expected = []
    for page_id, url, page_html in to_sorted_rows(load(source, "pages")):
        article = re.search("(?s)<article>.*</article>", page_html)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, source), expected)


def test_token_hashes_match_and_text_round_trips(spark, source, texts):
    tokenizer = BytePairCodec.from_rank_file(queries.RANK_FILE).tokenizer
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text).ids
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        expected.append(
            (doc_id, len(token_ids), sha256_hex(packed), sha256_hex(text.encode()))
        )
    assert_same_rows(queries.token_round_trips(spark, source), expected)


def test_cli_resolves_job_by_function_name():
    args = parse(["secret_findings", "--input", "in", "--output", "out"])
    assert vars(args) == {
        "job": queries.secret_findings,
        "input": "in",
        "output": "out",
    }
