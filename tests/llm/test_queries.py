"""Tests for the built-in corpus queries and the pipeline on the sample tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import (
    SHUFFLE_JOIN_CONF,
    assert_rows,
    losing_shuffle_output,
    sorted_rows,
    session_settings,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    sha256,
    split_on_whitespace,
)
from tests.llm.test_exact_dedup import expected_groups
from tests.llm.test_importance import expected_ranks
from tests.llm.test_jaccard import expected_components
from tests.llm.test_mixing import assert_near_targets, cycled_weights
from tests.llm.test_periodic_runs import expected_summary
from tests.llm.test_substring_dedup import expected_dedup_rows
from tritally.llm import queries, queries_sql
from tritally.llm.__main__ import main
from tritally.llm.pieces import read_tokenizer


def run_all_queries(spark, data_dir):
    """Run all queries and return a function that maps each query to its Arrow result table.

    The queries spend most of their time waiting, so they run concurrently.
    """

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {query: pool.submit(run_query, query) for query in queries.QUERIES}
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def outcome(spark, sample_data):
    return run_all_queries(spark, sample_data)


@pytest.fixture(scope="module")
def disturbed_outcome(spark, sample_data):
    with session_settings(spark, SHUFFLE_JOIN_CONF), losing_shuffle_output(spark):
        return run_all_queries(spark, sample_data)


@pytest.fixture(scope="module")
def documents(sample_data):
    return pq.read_table(f"{sample_data}/documents.parquet")


def reference_encode(documents, tokenizer_name):
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_name))
    return tokenizer, {
        row[0]: tokenizer.encode(row[1] or "").ids for row in sorted_rows(documents)
    }


@pytest.mark.parametrize("query", [queries.exact_copies, queries.near_copy_components])
def test_query_matches_reference_sql(outcome, documents, query):
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert outcome(query).column_names == expected.column_names
    assert outcome(query).schema.types == expected.schema.types
    assert_rows(outcome(query), sorted_rows(expected))


def test_bpe_round_trip_digests_match_reference(outcome, documents):
    tokenizer, ids_by_doc = reference_encode(documents, queries.WORD_TOKENIZER)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_rows(outcome(queries.bpe_round_trip), expected)


def test_token_file_offsets_and_checksums_match_reference(outcome, documents):
    _, ids_by_doc = reference_encode(documents, queries.BYTE_TOKENIZER)
    ids_with_eos = [np.array([*ids, 0], "<u4") for ids in ids_by_doc.values()]
    lengths = list(map(len, ids_with_eos))
    expected = zip(
        ids_by_doc, [0, *accumulate(lengths)], lengths, map(zlib.crc32, ids_with_eos)
    )
    assert_rows(outcome(queries.token_file_round_trip), expected)


def test_source_mix_approximates_targets(outcome, documents):
    mixed_pdf = outcome(queries.source_mix).join(documents, "doc_id").to_pandas()
    assert (mixed_pdf["taken"] == mixed_pdf["size"] * mixed_pdf["copies"]).all()
    assert_near_targets(
        mixed_pdf.itertuples(), cycled_weights(set(mixed_pdf["source"]))
    )


def test_importance_ranks(outcome, documents, sample_data):
    target_texts = pq.read_table(f"{sample_data}/benchmark.parquet")["text"].to_pylist()
    assert_rows(
        outcome(queries.importance_ranks),
        expected_ranks(sorted_rows(documents), target_texts),
    )


def test_repeated_passages(outcome, documents):
    deduped_rows = expected_dedup_rows(sorted_rows(documents))
    expected = [
        (doc_id, n_words, n_removed, sha256(text))
        for doc_id, text, n_words, n_removed, *_ in deduped_rows
    ]
    assert_rows(outcome(queries.repeated_passages), expected)


def test_periodic_runs(outcome, documents):
    expected = [
        expected_summary(row[0], split_on_whitespace(row[1]))
        for row in sorted_rows(documents)
    ]
    assert_rows(outcome(queries.periodic_runs), expected)


def test_keeps_all_dissimilar_embeddings(outcome, sample_data):
    ids = pq.read_table(f"{sample_data}/embeddings.parquet")["vec_id"].to_pylist()
    assert_rows(
        outcome(queries.embedding_near_duplicates),
        [(vec_id, 0, vec_id, True, None) for vec_id in ids],
    )


@pytest.mark.parametrize(
    ("query", "folds", "guess", "truth", "accuracy"),
    [
        (queries.document_languages, (4, 2), "lang_pred", "lang", 0.98),
        (queries.quality_scores, (5, 0), "predicted", "quality", 0.97),
        (queries.toxicity_scores, (5, 0), "predicted", "toxic", 0.95),
    ],
)
def test_held_out_accuracy(
    outcome, documents, sample_data, query, folds, guess, truth, accuracy
):
    labels = pq.read_table(f"{sample_data}/labels.parquet")
    rows = outcome(query).join(documents, "doc_id").join(labels, "doc_id").to_pylist()
    assert len(rows) == len(documents)
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(b"%d" % row["doc_id"]) % folds[0] == folds[1]
        )
    held_out_rows = [row for row in rows if row["held_out"] and row[truth] is not None]
    assert np.mean([row[guess] == row[truth] for row in held_out_rows]) >= accuracy


@pytest.mark.parametrize("query", queries.QUERIES)
def test_results_are_unaffected_by_salted_joins_and_lost_shuffle_output(
    outcome, disturbed_outcome, query
):
    assert_rows(disturbed_outcome(query), sorted_rows(outcome(query)))


def test_cli_runs_query_by_name_and_writes_parquet(
    spark, sample_data, outcome, tmp_path
):
    main(["bpe_round_trip", sample_data, f"{tmp_path}/out"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        sorted_rows(outcome(queries.bpe_round_trip)),
    )


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, sample_data, outcome, monkeypatch
):
    stage_inputs = []

    def record_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(sorted_rows(docs))
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, record_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokenized_df = corpus_pipeline.run(spark, sample_data)
    raw, filtered, exact_deduped, near_deduped, mixed = stage_inputs

    predictions = sorted_rows(outcome(queries.quality_scores))
    assert filtered == [
        row for row, prediction in zip(raw, predictions) if prediction[-1]
    ]
    assert exact_deduped == [
        row for row, group in zip(filtered, expected_groups(filtered)) if group[3]
    ]
    component_ids = {
        component_id for *_, component_id in expected_components(exact_deduped)
    }
    assert near_deduped == [row for row in exact_deduped if row[0] in component_ids]
    assert len(raw) > len(filtered) > len(exact_deduped) > len(near_deduped)
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.WORD_TOKENIZER))
    expected = [(doc_id, tokenizer.encode(text).ids) for doc_id, text, *_ in mixed]
    assert_rows(tokenized_df.select("doc_id", "token_ids"), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_quality_filter_and_tokenize_stages_handle_edge_cases(spark, sample_data, rows):
    docs = create_corpus_df(spark, rows)
    filtered_df = corpus_pipeline.keep_good_documents(spark, docs, sample_data)
    assert filtered_df.dtypes == docs.dtypes
    assert set(sorted_rows(filtered_df.select(docs.columns[:4]))) <= set(rows)
    assert len(corpus_pipeline.tokenize(spark, docs, sample_data).collect()) == len(
        rows
    )
