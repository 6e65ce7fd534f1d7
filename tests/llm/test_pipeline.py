import pytest

import corpus_pipeline
from loanloom.workspace import materialize
from tests.llm.corpus import build_edge_case_rows, generate_text
from tests.llm.test_packing import encode_document, sequence_lengths
from tests.support import rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
QUESTION = generate_text(99, 14, "bb")


@pytest.fixture
def folder(table, tmp_path):
    benchmark_df = table("item_id bigint, text string", (1, QUESTION), (2, None))
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus, folder):
    docs_df = corpus(
        [
            (1, generate_text(1, 200), "aa"),
            (1, generate_text(1, 200), "aa"),
            (2, generate_text(2, 200, "bb"), "bb"),
            (3, None, "aa"),
            (4, "404 --- 500", None),
            (5, generate_text(2, 200, "bb") + "\n", "bb"),
            (6, generate_text(1, 200).upper(), None),
            (7, f"{generate_text(7, 50, 'bb')} {QUESTION}!", "bb"),
            (None, generate_text(8, 3000, "cc"), "cc"),
        ],
        LABELLED_SCHEMA,
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append([doc_id for (doc_id,) in rows(docs_df.select("doc_id"))])
    assert ids_by_stage == [
        [1, 1, 2, 5, 6, 7, None],
        [1, 5, 6, 7, None],
        [1, 5, 7, None],
        [1, 5, None],
    ]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [900, 901, 902, 906, None]),
        ("exact_dedup", [900, 901, 904, None, None]),
        ("near_dedup", [901, 902, 904, 2**62, None, None]),
        ("decontamination", []),
    ],
)
def test_each_filter_handles_edge_cases_in_isolation(
    spark, corpus, folder, name, dropped
):
    docs_df = corpus(
        [(i, text, i and f"l{i}") for i, text in build_edge_case_rows()],
        LABELLED_SCHEMA,
    )
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows(docs_df.exceptAll(filtered_df).select("doc_id")) == [
        (doc_id,) for doc_id in dropped
    ]


def test_pipeline_packs_edge_case_rows_into_sequences(spark, corpus, folder):
    documents = [
        (doc_id, text, f"l{doc_id}") for doc_id, text in build_edge_case_rows()
    ]
    corpus(documents, LABELLED_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    chunks = corpus_pipeline.run(spark, folder).collect()
    assert max(sequence_lengths(chunks)) == 2048
    assert {900, 901, 902, 906, 2**62}.isdisjoint(chunk.doc_id for chunk in chunks)
    distinct_texts = {text for doc_id, text in build_edge_case_rows() if doc_id == 904}
    n_tokens = sum(len(encode_document(text)) for text in distinct_texts)
    assert sum(chunk.length for chunk in chunks if chunk.doc_id == 904) == n_tokens


def test_pipeline_handles_empty_input(spark, corpus, folder):
    corpus([], LABELLED_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, folder)) == []
