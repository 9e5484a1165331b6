"""End-to-end tests for the production queries and pipeline stages. The added rows are synthetic."""

import re
import struct
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyward.llm import queries, queries_sql
from tallyward.runtime import stored
from tests.llm.support import EDGE_CASE_TEXTS, prose, table, token_ids
from tests.support.archives import assert_same_rows
from tests.support.jobs import losing_shuffle_output, get_physical_plan, run_selected

TABLES = ["documents", "embeddings", "pages"]
COLUMNS = {
    "embedding_duplicates": "vec_id n_links component_id kept",
    "quality_verdicts": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    "near_duplicate_classes": "doc_id n_links class_id kept",
    "repeated_passage_removal": "doc_id n_words n_removed kept_sha256",
    "page_main_text": "page_id url text n_chars",
    "stored_token_digests": "doc_id start n_tokens ids_crc32",
    "sequence_packing": "doc_id piece start length ids_crc32 sequence_id offset",
    "document_token_counts": "doc_id n_bytes n_tokens over_limit",
    "source_mix": "doc_id size source_size target taken",
    "repeated_line_removal": "doc_id n_lines n_dropped kept_sha256",
}
SORT_OR_ROW_NUMBER_QUERIES = [
    "near_duplicate_classes",
    "repeated_passage_removal",
    "stored_token_digests",
    "sequence_packing",
    "source_mix",
    "repeated_line_removal",
]


@pytest.fixture(scope="module")
def corpus(samples, tmp_path_factory):
    """Write the smallest sample plus edge-case texts and near-duplicate vectors, and return its directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    sample_tables = {
        name: pq.read_table(samples / "sf0.001" / f"{name}.parquet") for name in TABLES
    }
    vectors = [
        [x + 0.005 * step for x in sample_tables["embeddings"]["embedding"][0].as_py()]
        for step in range(20)
    ]
    extra_rows = {
        "documents": [
            {"doc_id": -i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
        ],
        "embeddings": [
            {"vec_id": -i, "embedding": vector}
            for i, vector in enumerate([None, *vectors], 1)
        ],
        "pages": [{"page_id": -1}],
    }
    for name, sample_table in sample_tables.items():
        extra_table = pa.Table.from_pylist(extra_rows[name], sample_table.schema)
        pq.write_table(
            pa.concat_tables([sample_table, extra_table]),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(request, spark, corpus):
    return run_selected(
        request, spark, lambda name: getattr(queries, name)(spark, corpus).toArrow()
    )


@pytest.mark.parametrize(
    "name", [name for name in COLUMNS if hasattr(queries_sql, name.upper())]
)
def test_query_matches_reference_sql(corpus, outputs, name):
    with duckdb.connect() as connection:
        for view in TABLES:
            connection.register(view, pq.read_table(f"{corpus}/{view}.parquet"))
        assert_same_rows(
            outputs[name].result(),
            pa.table(connection.sql(getattr(queries_sql, name.upper()))),
        )


@pytest.mark.parametrize("name", ["stored_token_digests", "sequence_packing"])
def test_checksums_match_crc32_of_little_endian_token_ids(corpus, outputs, name):
    documents = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    ids_by_doc = {row["doc_id"]: [*token_ids(row["text"]), 2] for row in documents}
    for row in outputs[name].result().to_pylist():
        ids = (
            ids_by_doc[row["doc_id"]][row["start"] :][: row["length"]]
            if "length" in row
            else ids_by_doc[row["doc_id"]]
        )
        assert row["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.fixture(scope="module")
def outputs_despite_losses(request, spark, corpus):
    """Run the queries while repeatedly dropping all shuffle output for up to 15 seconds."""
    with ThreadPoolExecutor(1) as pool:
        with losing_shuffle_output(spark, every_seconds=1.5):
            future = pool.submit(
                run_selected,
                request,
                spark,
                lambda name: getattr(queries, name)(spark, corpus).toArrow(),
            )
            wait([future], timeout=15)
        return future.result()


@pytest.mark.parametrize("name", SORT_OR_ROW_NUMBER_QUERIES)
def test_results_are_deterministic_under_stage_retries(
    outputs, outputs_despite_losses, name
):
    assert_same_rows(
        outputs_despite_losses[name].result(), outputs[name].result(), tolerance=0
    )


@pytest.fixture(scope="module")
def of_nothing(request, spark, corpus, tmp_path_factory):
    empty_corpus_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{corpus}/{name}.parquet")[:0],
            empty_corpus_dir / f"{name}.parquet",
        )

    def run_query(name):
        result_df = (
            corpus_pipeline.run if name == "pipeline" else getattr(queries, name)
        )(spark, str(empty_corpus_dir))
        return result_df, result_df.collect()

    return run_selected(request, spark, run_query)


@pytest.mark.parametrize("name", [*COLUMNS, "pipeline"])
def test_empty_input_returns_no_rows_with_expected_columns(of_nothing, name):
    result_df, rows = of_nothing[name].result()
    expected_columns = COLUMNS.get(name, COLUMNS["sequence_packing"]).split()
    assert (rows, result_df.columns[: len(expected_columns)]) == ([], expected_columns)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(result_df),
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark):
    articles = {doc_id: prose(doc_id, 200) for doc_id in range(10, 40)}
    footer = "A footer that two documents share."
    texts = {
        **articles,
        **dict(enumerate(EDGE_CASE_TEXTS)),
        10: f"Home | News\n{articles[10]}\n{footer}",
        11: f"{articles[11]}\n{footer}",
        40: articles[12] + " And a little more.",
        **dict.fromkeys([42, 43], articles[13]),
        41: " | ".join(prose(41, 90).split()),
    }
    rows = [
        (doc_id, text, [None, "a", "b"][doc_id % 3], -1)
        for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, prose(99, 70), "a", -1)]
    documents_df = table(
        spark, rows, "doc_id long, text string, source string, n_chars int"
    )
    schema, stage_outputs = documents_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == schema
        documents_df = stored(stage(spark, documents_df, "unused"), name)
        stage_outputs[name] = documents_df.collect()

    assert Counter(row.doc_id for row in stage_outputs["quality_rules"]) == Counter(
        [*articles, 40, 42, 43, 15, None]
    )
    expected_articles = {**articles, 10: f"{articles[10]}\n{footer}"}
    duplicates = [(40, texts[40]), (42, ""), (43, "")]
    assert sorted(row[:2] for row in stage_outputs["line_dedup"]) == [
        *expected_articles.items(),
        *duplicates,
    ]
    assert sorted(row[:2] for row in stage_outputs["near_duplicates"]) == [
        *expected_articles.items(),
        (42, ""),
    ]
    assert all(
        (row.n_chars, row.kept) == (len(row.text), "x")
        for row in stage_outputs["source_mixing"]
    )
    # The word budget equals 45 articles. Source "a" is capped at 20, and the other sources split the rest 2:1.
    source_counts = Counter(
        row.source for row in stage_outputs["source_mixing"] if row.text
    )
    assert source_counts == {"a": 20, "b": 17, None: 8}

    token_count_diffs = Counter()
    for row in stage_outputs["source_mixing"]:
        token_count_diffs[row.doc_id] += len(token_ids(row.text)) + 1
    for row in stage_outputs["best_fit_packing"]:
        token_count_diffs[row.doc_id] -= row.length
    assert not any(token_count_diffs.values())
