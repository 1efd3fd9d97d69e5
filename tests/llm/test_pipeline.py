import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from statlake.llm import queries
from statlake.llm.tokens import default_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import submit_selected_cases, tuples

BENCHMARK_SCHEMA = "item_id long, text string"
PASSAGE = generate_text(100, 30)
SMALLEST, GREATEST = -(2**63), 2**63 - 1
ALL_EDGE_CASE_IDS = sorted(
    (doc_id for doc_id, _ in EDGE_CASE_ROWS),
    key=lambda doc_id: (doc_id is not None, doc_id),
)
RETAINED_EDGE_CASE_IDS = {
    "quality_rules": [None, 6, 7, 7, 7],
    "near_duplicates": [None, None, SMALLEST, 1, 2, 3, 4, 5, 6, 7, 7, GREATEST],
    "decontamination": ALL_EDGE_CASE_IDS,
    "secret_redaction": ALL_EDGE_CASE_IDS,
}
QUERIES = [
    queries.host_quality,
    queries.pseudonymised_documents,
    queries.hidden_markov_scores,
    queries.main_texts,
    queries.license_labels,
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.power_of_two_pieces,
    queries.jaccard_components,
    corpus_pipeline.run,
]


def test_sequences_decode_to_clean_documents_only(spark, folder_of):
    clean_docs = {
        1: generate_text(1, 900),
        2: generate_text(2, 60),
        3: generate_text(3, 200),
    }
    # The password is a fake test value.
    dirty_docs = {
        10: "buy now " * 30,
        11: clean_docs[1],
        12: f"{clean_docs[3]} and a little more",
        13: f"{generate_text(13, 80)} {PASSAGE.title()}",
        14: f"{generate_text(14, 80)} password = made-up-for-the-test",
        15: None,
    }
    benchmark_df = spark.createDataFrame([(1, PASSAGE)], BENCHMARK_SCHEMA)
    data_dir = folder_of(
        documents=create_documents_df(spark, (clean_docs | dirty_docs).items()),
        benchmark=benchmark_df,
    )
    token_ids_by_doc = {}
    for doc_id, _, chunk in tuples(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "start", "ids")
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(chunk, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    decoded_docs = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_docs == clean_docs | {
        14: f"{generate_text(14, 80)} password = [REDACTED]"
    }


@pytest.mark.parametrize("name", RETAINED_EDGE_CASE_IDS)
def test_filter_stage_handles_edge_cases_and_preserves_schema(spark, folder_of, name):
    documents_df = with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    data_dir = folder_of(
        benchmark=spark.createDataFrame([(1, PASSAGE)], BENCHMARK_SCHEMA)
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, data_dir)
    assert result_df.dtypes == documents_df.dtypes
    assert [
        doc_id for (doc_id,) in tuples(result_df.select("doc_id"))
    ] == RETAINED_EDGE_CASE_IDS[name]


def test_packing_stage_handles_edge_cases(spark):
    sequences_df = corpus_pipeline.packing(
        spark,
        with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
        "unused",
    )
    assert [
        doc_id
        for (doc_id,) in tuples(sequences_df.filter("start = 0").select("doc_id"))
    ] == ALL_EDGE_CASE_IDS


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    create_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    for name, schema in {
        "benchmark": BENCHMARK_SCHEMA,
        "pages": "page_id long, url string, html string",
    }.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return submit_selected_cases(
        request,
        "test_empty_tables_give_no_rows",
        "query",
        lambda query: query(spark, data_dir).collect(),
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_no_rows(empty_results, query):
    assert empty_results[query].result() == []
