"""Tests for the jobs (against reference SQL) and the pipeline. Edge-case tables are synthetic."""

from hashlib import sha256

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from duecast.cli import main
from duecast.llm import jobs, statements
from duecast.llm.licenses import LicenseScanner
from duecast.llm.token_counts import count_tokens
from duecast.sources.scratch import materialize_as_parquet
from tests.llm.support import EDGE_CASE_TEXTS, make_document_table, make_text, run_sql
from tests.support import (
    assert_loads_without_the_package,
    assert_same_rows,
    write_input_file,
    read_table,
    get_selected_param_values,
)

SQL_BY_JOB = {
    "nearest_vectors": statements.NEAREST_VECTORS_SQL,
    "license_report": statements.LICENSE_MENTIONS_SQL,
    "curriculum_mix": statements.SOURCE_SIZES_SQL,
    "near_duplicate_groups": statements.NEAR_DUPLICATE_GROUPS_SQL,
    "archive_pages": statements.ARCHIVE_RECORDS_SQL,
}
ORIGINAL_TEXT = make_text(1, 300)
INJECTED_DOCUMENTS = {
    -1: f"{ORIGINAL_TEXT} and more",
    -2: ORIGINAL_TEXT,
    -3: "you pathetic idiot, you worthless moron",
    -4: "Anna Quillfeather is at anna@example.com",
}


@pytest.fixture(scope="module")
def odd_corpus(small_tables, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    texts = [*INJECTED_DOCUMENTS.values(), *EDGE_CASE_TEXTS]
    ids = [-1 - i for i in range(len(texts))]
    vectors = [None, [None], [float("nan")], [float("inf")], [], [0.5] * 64, [0.5] * 64]
    extra_rows = {
        "documents": make_document_table(texts, ids, [None] * len(texts)).to_pylist(),
        "labels": [{"doc_id": -5}],
        "pages": [
            {"page_id": -1 - i, "html": html} for i, html in enumerate(texts * 2)
        ],
        "embeddings": [
            {"vec_id": -50 * i, "embedding": vec} for i, vec in enumerate(vectors, 1)
        ],
    }
    for name, rows in extra_rows.items():
        write_input_file(folder, name, table := read_table(small_tables, name))
        write_input_file(folder, name, pa.Table.from_pylist(rows, table.schema))
    return str(folder)


@pytest.fixture(scope="module", params=["tables", "odd_corpus"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder, in_background):
    def run_job(job: str):
        return getattr(jobs, job)(spark, folder).toArrow()

    return {
        job: in_background(run_job, job)
        for job in get_selected_param_values(request, "job")
    }


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(folder, results, job):
    expected = run_sql(folder, SQL_BY_JOB[job])
    assert_same_rows(results[job].result().select(expected.column_names), expected)


def test_curriculum_mix_meets_capped_targets(spark, folder):
    sources = read_table(folder, "documents").select(["doc_id", "source"]).to_pandas()
    mix = jobs.curriculum_mix(spark, folder).toPandas().merge(sources)
    assert (mix.taken <= 2 * mix["size"]).all()
    totals = mix.groupby("source", dropna=False).agg(
        words=("size", "sum"),
        largest=("size", "max"),
        target=("target", "max"),
        taken=("taken", "sum"),
    )
    weights = [(3, 1, 2)[rank % 3] for rank in range(len(totals))]
    scale = (totals.target / weights).max()
    expected = [
        min(scale * weight, 2 * words) for weight, words in zip(weights, totals.words)
    ]
    assert totals.target.tolist() == pytest.approx(expected)
    assert totals.target.sum() == pytest.approx(1.5 * totals.words.sum())
    assert ((totals.taken - totals.target).abs() <= totals.largest / 2).all()


@pytest.mark.parametrize(
    "command", ["token_counts", "fingerprints", "toxicity_scores", "pii_surrogates"]
)
def test_command_saves_one_row_per_document(spark, odd_corpus, tmp_path, command):
    main([command, odd_corpus, "--save", str(tmp_path / "result.parquet")], jobs.JOBS)
    ids = read_table(odd_corpus, "documents")["doc_id"].to_pylist()
    assert sorted(read_table(tmp_path, "result")["doc_id"].to_pylist()) == sorted(ids)


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, odd_corpus):
    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path("byte_bpe_50k.json"))
    expected = []
    for row in read_table(odd_corpus, "documents").to_pylist():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (row["doc_id"], len(ids), digest(",".join(map(str, ids))), digest(decoded))
        )
    assert sorted(jobs.bpe_round_trip(spark, odd_corpus).collect()) == sorted(expected)


def test_each_pipeline_stage_takes_effect(spark, odd_corpus):
    conflicting_cols = ["row", "size", "kept", "toxic", "position", "n_mentions", "ids"]
    docs = jobs.read_table(spark, odd_corpus, "documents")
    docs = input_df = docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in conflicting_cols)
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize_as_parquet(stage(spark, docs, odd_corpus))
        outputs[name] = docs.orderBy(
            "_metadata.file_name", "_metadata.row_index"
        ).collect()

    ids = {name: [row.doc_id for row in rows] for name, rows in outputs.items()}
    assert INJECTED_DOCUMENTS.keys() & ids["toxicity"] == {-1, -2, -4}
    assert INJECTED_DOCUMENTS.keys() & ids["near_duplicates"] == {-2, -4}
    assert sorted(ids["pii"]) == sorted(ids["near_duplicates"])
    (pii_row,) = (row for row in outputs["pii"] if row.doc_id == -4)
    assert "nna" not in pii_row.text.replace("Hannah", "") and pii_row.n_chars == len(
        pii_row.text
    )
    assert set(outputs["mixing"]) < set(outputs["pii"]) and len(ids["mixing"]) > len(
        ids["pii"]
    )
    encoded = sorted(outputs["bpe"], key=lambda row: row.stream_order)
    assert [(row.doc_id, row.decoded_sha256) for row in encoded] == [
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in outputs["mixing"]
    ]


def test_pipeline_runs_on_empty_tables(spark, small_tables, tmp_path):
    for name in ("documents", "labels"):
        write_input_file(tmp_path, name, read_table(small_tables, name).slice(0, 0))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_executor_code_loads_without_installed_package():
    assert_loads_without_the_package([LicenseScanner, count_tokens])
