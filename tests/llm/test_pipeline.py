"""Tests for each stage of the corpus pipeline."""

import pytest

import corpus_pipeline
from candlelake.llm.queries import read_table
from candlelake.workspace import pin
from tests.llm.samples import make_documents_df, with_conflicting_columns
from tests.support.bars import make_df, collect_tuples


@pytest.fixture(scope="module")
def stages(spark, data_folder):
    """Return each stage's output for the documents table plus edge-case rows and columns."""
    folder = f"{data_folder}/sf0.01"
    long_text = " ".join(f"w{i}" for i in range(40_000))
    edge_cases_df = make_documents_df(
        spark,
        [(-1, None), (-2, ""), (-3, "w"), (-3, "w"), (None, "w"), (-4, long_text)],
    )
    results = {
        "input": with_conflicting_columns(
            read_table(spark, folder, "documents").union(edge_cases_df)
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = pin(stage(spark, [*results.values()][-1], folder))
    return results


def test_stages_before_packing_preserve_schema_and_reduce_text_size(stages):
    *document_dfs, _ = stages.values()
    assert all(df.dtypes == stages["input"].dtypes for df in document_dfs)
    sizes = [df.selectExpr("sum(length(text))").first()[0] for df in document_dfs]
    assert sizes == sorted(set(sizes), reverse=True)
    assert stages["mixing"].filter("n_chars != length(text)").isEmpty()


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(
    spark, data_folder, stages
):
    labels_df = read_table(spark, f"{data_folder}/sf0.01", "labels")
    before, after = (
        dict(df.groupBy("toxic").count().collect())
        for df in (labels_df, labels_df.join(stages["toxicity"], "doc_id", "left_semi"))
    )
    assert after[0] > 0.98 * before[0] and after.get(1, 0) < 0.3 * before[1]


def test_filters_remove_duplicates_and_keep_edge_case_rows(stages):
    texts_df = stages["near_duplicates"].filter("doc_id >= 0").select("text")
    assert texts_df.count() == texts_df.distinct().count()
    edge_cases_df = stages["repeated_passages"].filter("doc_id < 0 OR doc_id IS NULL")
    assert collect_tuples(edge_cases_df, "doc_id") == [
        (None,),
        (-4,),
        (-3,),
        (-2,),
        (-1,),
    ]


def test_every_mixed_document_is_packed(stages):
    first_pieces_df = stages["packing"].filter("start = 0")
    assert collect_tuples(first_pieces_df, "doc_id") == collect_tuples(
        stages["mixing"], "doc_id"
    )


def test_mixing_leaves_unlabelled_corpus_unchanged(spark, tmp_path):
    labels_df = make_df(spark, "doc_id long, quality int, toxic int", [])
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    corpus_df = make_documents_df(spark, [(i, f"text {i}") for i in range(200)])
    assert collect_tuples(
        corpus_pipeline.mixed(spark, corpus_df, str(tmp_path))
    ) == collect_tuples(corpus_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = make_df(spark, "doc_id long, quality int, toxic int", [])
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
