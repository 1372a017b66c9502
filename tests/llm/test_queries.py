"""Tests for the named corpus queries and the pipeline. All addresses and corrupted texts are synthetic."""

import base64
import hashlib
import os
import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hazeline.llm import queries
from hazeline.llm.tables import DOCUMENT_COLUMNS, load
from hazeline.llm.tokens import DEFAULT_TOKENIZER
from hazeline.workspace import materialize_to_parquet
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    sorted_column_values,
)
from tests.llm.corpus import (
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_pii import reference_matches


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def read(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize("name", ["text_near_duplicates", "embedding_near_duplicates"])
def test_near_duplicates_match_sql_definition(spark, folder, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.register(table, pq.read_table(f"{folder}/{table}.parquet"))
    assert_matches_definition(getattr(queries, name)(spark, folder), connection, name)


def test_token_counts_match_tokenizers_library(spark, folder):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    counts = (
        (row, len(tokenizer.encode(row["text"], add_special_tokens=False)))
        for row in read(folder, "documents")
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 512)
        for row, count in counts
    ]
    assert_same_rows(queries.token_counts(spark, folder), expected)


def test_personal_data_matches_reference_regexes(spark, folder):
    texts = {row["doc_id"]: row["text"] for row in read(folder, "documents")}
    result_rows = queries.personal_data(spark, folder).collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        expected_spans = [
            ":".join(map(str, span)) for span in reference_matches(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert not row.spans or any(map(str.isdigit, texts[row.doc_id]))


def test_language_and_quality_accuracy_on_held_out_documents(spark, folder):
    held_out_df = queries.document_languages(spark, folder).filter("held_out")
    languages_df = held_out_df.join(load(spark, folder, "documents"), "doc_id")
    assert all(
        zlib.crc32(str(doc_id).encode()) % 4 == 2
        for doc_id in sorted_column_values(languages_df, "doc_id")
    )
    assert languages_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
    quality_df = (
        queries.quality_scores(spark, folder)
        .join(load(spark, folder, "labels"), "doc_id")
        .filter("held_out")
    )
    assert quality_df.selectExpr("avg(int(quality = predicted))").first()[0] > 0.97


def test_benchmark_leaks_flags_all_verbatim_matches_and_few_others(spark, folder):
    items = [row["text"] for row in read(folder, "benchmark")]
    verbatim_ids = {
        row["doc_id"]
        for row in read(folder, "documents")
        if any(item in row["text"] for item in items)
    }
    flagged_ids = set(
        sorted_column_values(
            queries.benchmark_leaks(spark, folder).filter("contaminated"), "doc_id"
        )
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )


def test_archive_payload_digests_match_source_html(spark, folder):
    payloads = {row["page_id"]: row["html"].encode() for row in read(folder, "pages")}
    expected = [
        (page_id, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        for page_id, html in payloads.items()
    ]
    assert_same_rows(
        queries.archive_round_trip(spark, folder).select(
            "page_id", "payload_bytes", "payload_digest"
        ),
        expected,
    )


def write_corpus(
    data_dir: Path,
    doc_rows: list[tuple],
    labels: dict[int, int],
    benchmark_items: list[str],
) -> str:
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            [
                (doc_id, text, None, "web", text and len(text) or None)
                for doc_id, text in doc_rows
            ],
            dict(
                zip(
                    DOCUMENT_COLUMNS,
                    (long_type, string_type, string_type, string_type, long_type),
                )
            ),
        ),
        "labels": (labels.items(), {"doc_id": long_type, "quality": pa.int32()}),
        "benchmark": (
            enumerate(benchmark_items),
            {"item_id": long_type, "text": string_type},
        ),
    }
    for name, (rows, columns) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_pipeline_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = random.Random(28)
    clean_rows = [
        *((doc_id, generate_prose(rng, 150)) for doc_id in range(40)),
        (40, None),
        (41, ""),
        (42, generate_prose(rng, 20_000)),
    ]
    benchmark_item = generate_prose(rng, 30)
    injected_rows = [
        *((doc_id, generate_junk_text(rng, 150)) for doc_id in range(100, 130)),
        *(
            (200, clean_rows[0][1]),
            (201, clean_rows[1][1] + " More."),
            clean_rows[2],
            (None, generate_prose(rng, 150)),
        ),
        (300, f"{generate_prose(rng, 80)} {benchmark_item} {generate_prose(rng, 80)}"),
        (400, f"{generate_prose(rng, 150)} ann@example.org {generate_prose(rng, 150)}"),
    ]
    labels = dict.fromkeys(range(43), 1) | dict.fromkeys(range(100, 125), 0)
    data_dir = write_corpus(
        tmp_path, clean_rows + injected_rows, labels, [benchmark_item]
    )

    results = [load(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_to_parquet(
                stage(spark, with_conflicting_columns(results[-1]), data_dir)
            )
        )
    _, filtered_df, deduplicated_df, decontaminated_df, masked_df, plan_df = results
    assert all(tuple(result.columns) == DOCUMENT_COLUMNS for result in results[:-1])
    assert sorted_column_values(filtered_df, "doc_id") == [
        None,
        0,
        1,
        2,
        *range(2, 43),
        200,
        201,
        300,
        400,
    ]
    assert sorted_column_values(deduplicated_df, "doc_id") == [
        None,
        *range(43),
        300,
        400,
    ]
    assert (
        sorted_column_values(decontaminated_df, "doc_id")
        == sorted_column_values(plan_df.filter("piece_no = 0"), "doc_id")
        == [None, *range(43), 400]
    )
    (changed_row,) = (
        masked_df.exceptAll(decontaminated_df).filter("doc_id != 41").collect()
    )
    assert changed_row.text == injected_rows[-1][1].replace(
        "ann@example.org", "<EMAIL>"
    ) and changed_row.n_chars == len(changed_row.text)


def test_empty_corpus_returns_empty_plan_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(tmp_path, [], {}, [])
    assert corpus_pipeline.run_pipeline_stages(
        spark, data_dir, f"{data_dir}/stages"
    ).isEmpty()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        "sequence_id"
        in corpus_pipeline.run_pipeline_stages(
            spark, data_dir, f"{data_dir}/stages"
        ).columns
    )
