import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows
from tillflow.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def data_dir(spark, tmp_path):
    create_df(
        spark, [(1, generate_text("item", 25))], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    texts_by_id = {
        1: generate_text(1, 80),
        2: generate_text(1, 81),
        3: f"{generate_text(3, 40)} {generate_text('item', 12)}",
        # Dummy password, not a real credential.
        4: f"{generate_text(4, 40)} password=hunter22",
        5: "東京 大阪 京都",
    }
    texts = [
        *texts_by_id.items(),
        *(row for row in make_edge_case_rows() if row[0] not in (9005, 9007)),
    ]
    rows = [
        (doc_id, text, None if doc_id in (1, 5) else "xx", None, len(text or ""))
        for doc_id, text in texts
    ]
    docs = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    input_columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        assert name == "byte_bpe" or docs.columns == input_columns
        ids_by_stage.append([doc_id for doc_id, in collect_rows(docs, "doc_id")])
    edge_case_ids = [9006, 9008, 9009, 9009, None]
    assert ids_by_stage == [
        [1, 2, 3, 4, 9006, 9008, *edge_case_ids[1:]],
        [1, 3, 4, *edge_case_ids],
        *[[1, 4, *edge_case_ids]] * 3,
    ]
    digests = collect_rows(docs.filter("doc_id < 5"), "doc_id", "decoded_sha256")
    assert digests == [
        (1, sha256(texts_by_id[1])),
        (4, sha256(texts_by_id[4].replace("hunter22", "[SECRET]"))),
    ]


def test_empty_corpus_produces_empty_output(spark, data_dir):
    create_df(spark, [], SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    result_df = corpus_pipeline.run(spark, data_dir)
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_tokens", "token_ids", "decoded_sha256"],
        0,
    )
