"""Test each stage on synthetic cases and the pipeline end to end on the sample corpus."""

from pathlib import Path

import pytest

import corpus_pipeline
from scoreloom.llm.queries import fit_quality_classifier
from scoreloom.runtime import create_local_df, get_checkpoint_dir
from scoreloom.sources.tables import read_table
from tests.llm.support import (
    assert_clashing_columns_kept,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support import sample_dir

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
GOOD_TEXTS_SQL = """
SELECT DISTINCT text FROM documents d JOIN labels USING (doc_id)
WHERE quality = 1 AND n_chars BETWEEN 1500 AND 3000
  AND NOT EXISTS (FROM benchmark b WHERE contains(d.text, b.text))
ORDER BY md5(text) LIMIT 5
"""


def test_each_stage_produces_expected_output(spark, out):
    data_dir = sample_dir("sf0.01")
    a, b, c, d, e = run_corpus_sql(GOOD_TEXTS_SQL, data_dir)["text"].to_pylist()
    benchmark_text = run_corpus_sql(
        "SELECT min(text) AS text FROM benchmark", data_dir
    )["text"][0].as_py()
    passage = " ".join(b.split()[10:70])
    # Synthetic cases: spam, an exact duplicate, a near duplicate, a repeated passage and
    # benchmark contamination.
    texts = [
        a,
        b,
        "WIN!! " * 50_000,
        a,
        f"{a} The end.",
        f"{c}\n{passage}",
        f"{d} {benchmark_text}",
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    rows += [rows[0], (None, e, None, None, None)]
    docs = with_clashing_columns(create_local_df(spark, rows, SCHEMA))
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = (out / name).write_table(stage(spark, docs, data_dir))
        ids_by_stage.append([row.doc_id for row in docs.orderBy("doc_id").collect()])
    assert ids_by_stage[:2] == [[None, 0, 0, 1, 3, 4, 5, 6], [None, 0, 1, 5, 6]]
    assert ids_by_stage[2:] == [[None, 0, 1, 5, 6], [None, 0, 1, 5], [None, 0, 1, 5]]
    assert_clashing_columns_kept(rows := docs.orderBy("doc_id").collect())
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in (e, a, b, c)
    ]
    assert all(
        row.n_tokens == len(row.ids) == len(row.decoded.split(" ")) for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_tables_and_null_rows(spark, name, stage):
    data_dir = sample_dir("sf0.001")
    assert stage(spark, create_local_df(spark, [], SCHEMA), data_dir).collect() == []
    result_df = stage(
        spark,
        create_local_df(spark, [(None,) * 5, (1, "", "", "", 0)], SCHEMA),
        data_dir,
    )
    expected_count = 1 if name == "near_duplicates" else 2
    if name == "quality":
        empty_text_df = create_local_df(spark, [(1, "")], "doc_id BIGINT, text STRING")
        expected_count *= (
            fit_quality_classifier(spark, data_dir)
            .score(empty_text_df)
            .first()
            .predicted
        )
    assert len(result_df.collect()) == expected_count


def test_run_cleans_up_intermediate_outputs(spark):
    data_dir = sample_dir("sf0.001")
    runs_dir = Path(get_checkpoint_dir(spark), "scoreloom")
    existing_paths = set(runs_dir.glob("*"))
    rows = corpus_pipeline.run(spark, data_dir).collect()
    n_documents = read_table(spark, data_dir, "documents").count()
    assert (
        0.6 * n_documents < len({row.text for row in rows}) == len(rows) < n_documents
    )
    assert len(set(runs_dir.glob("*")) - existing_paths) == 1
