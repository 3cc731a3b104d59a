"""End-to-end tests: each stage is applied and clean documents pass. Insults and credentials are fake."""

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.llm.test_decontamination import QUESTION, make_items_df
from tests.llm.test_toxicity import make_labelled_texts, make_labels_df
from tests.support import assert_same_rows, snapshot
from tillworks.llm.piece_sampling import decode_pieces
from tillworks.llm.queries import SENTENCEPIECE_VOCABULARY
from tillworks.llm.tokenizer import resolve_vocabulary_path
from tillworks.workspace import stored

LABELLED_TEXTS = make_labelled_texts(range(1000, 1600))


def write_tables(
    spark, data_dir, rows, labelled=LABELLED_TEXTS, items=((1, QUESTION),)
):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_labels_df(spark, [(n, int(n % 5 == 0)) for n, _ in labelled]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_items_df(spark, items).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_removes_injected_bad_content_and_encodes_remaining_documents(spark, tmp_path):
    article = generate_text(3000, 7)
    injected_rows = [
        (1, f"{article} {'grubnik ' * 150}"),
        (2, article),
        (3, article.upper().replace("É", "é")),
        (4, f"{article} more"),
        (5, f"{generate_text(30, 8)} {QUESTION}"),
        (6, f"{generate_text(30, 9)} password=vT9#kq2L"),
    ]
    encoded_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, LABELLED_TEXTS + injected_rows)
    )
    expected = [row for row in LABELLED_TEXTS if row[0] % 5] + [
        (2, article),
        (6, f"{generate_text(30, 9)} password=[SECRET]"),
    ]
    assert_same_rows(
        decode_pieces(encoded_df, resolve_vocabulary_path(SENTENCEPIECE_VOCABULARY)),
        expected,
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [], labelled=EDGE_CASE_ROWS[:15])
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    stage_dfs = [
        stored(stage(spark, docs_df, data_dir), name)
        for name, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    # Only four redundant texts with no words, two duplicate texts and one duplicate row may be dropped.
    assert [len(EDGE_CASE_ROWS) - df.count() for df in stage_dfs] == [0, 7, 0, 0, 0]


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_and_all_null_tables(spark, tmp_path, rows):
    encoded_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, labelled=[], items=[])
    )
    assert_same_rows(encoded_df, [(None, [], 0, True)] * len(rows))


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    data_dir = write_tables(spark, tmp_path, [(1, "a b"), (2, "A B")])
    output_dir = f"{tmp_path}/out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "drop_contaminated", interrupt)
        corpus_pipeline.run(spark, data_dir, output_dir)
    completed_files = snapshot(output_dir)
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, data_dir, output_dir).collect()
    ] == [1]
    assert completed_files and completed_files.items() <= snapshot(output_dir).items()
