"""End-to-end tests that chain CLI commands through their output folders, using synthetic data."""

import pytest

from scoreloom.llm.bpe.vocabulary import tokenizer_path
from scoreloom.llm.cli import main, read_rows
from scoreloom.llm.token_files.dataset import read_token_files
from scoreloom.runtime import create_local_df
from tests.llm.support import make_documents, random_text

TOKENIZER_ARG = f"--tokenizer {tokenizer_path('byte_bpe_50k.json')}"


@pytest.fixture
def run(spark, out):
    """Return a function that runs a CLI command, expanding ``~`` to the test's output folder."""
    return lambda command: main(command.replace("~", out.path).split(), spark)


def read_published_rows(out, name, *columns):
    return sorted(read_rows(out.spark, (out / name).path).select(*columns).collect())


def test_pipeline_from_pages_to_token_files(spark, out, run):
    a, b, c, d = (random_text(seed, 120) for seed in range(4))
    benchmark_text = random_text(9, 12)
    shared_passage = " ".join(a.split()[:60])
    texts = [a, f"{a} again", f"{b} {shared_passage}", f"{c} {benchmark_text}", d]
    pages = [
        (i, f"http://{'aaaab'[i]}.test/", f"<p>{text}") for i, text in enumerate(texts)
    ]
    (out / "pages").write_table(
        create_local_df(spark, pages, "page_id LONG, url STRING, html STRING")
    )
    (out / "items").write_table(
        create_local_df(spark, [(1, benchmark_text)], "item_id LONG, text STRING")
    )

    run("filter-urls ~/pages --rule block b.test / --out ~/allowed")
    run("extract ~/allowed --out ~/texts")
    run("deduplicate ~/texts --out ~/unique")
    run("cut-passages ~/unique --out ~/cut")
    run("decontaminate ~/cut --benchmark ~/items --out ~/clean")
    assert read_published_rows(out, "clean", "doc_id", "text", "n_chars") == [
        (0, a, len(a)),
        (2, b, len(b)),
    ]

    run(f"encode ~/clean {TOKENIZER_ARG} --out ~/ids")
    run(f"decode ~/ids {TOKENIZER_ARG} --out ~/decoded")
    run(f"token-files ~/clean {TOKENIZER_ARG} --end-id 50256 --out ~/files")
    assert read_published_rows(out, "decoded", "doc_id", "decoded") == [(0, a), (2, b)]
    token_counts_df = read_token_files((out / "files").current()).selectExpr(
        "doc_id", "n_tokens - 1"
    )
    assert sorted(token_counts_df.collect()) == read_published_rows(
        out, "ids", "doc_id", "n_tokens"
    )


def test_saved_classifier_filters_documents_and_rerun_overwrites_output(
    spark, out, run
):
    texts = [
        (doc_id, random_text(doc_id, 80) if doc_id % 2 else "WIN!! " * doc_id)
        for doc_id in range(40)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)]
    (out / "docs").write_table(make_documents(spark, texts))
    (out / "labels").write_table(
        create_local_df(spark, labels, "doc_id LONG, quality INT")
    )
    run("fit-quality ~/docs --labels ~/labels --out ~/model")
    run("keep-good ~/docs --model ~/model --min-score 0 --out ~/good")
    assert len(read_published_rows(out, "good", "doc_id")) == 40
    run("keep-good ~/docs --model ~/model --out ~/good")
    run("fingerprint ~/good --out ~/prints")
    assert read_published_rows(out, "prints", "doc_id") == [
        (doc_id,) for doc_id in range(1, 40, 2)
    ]


def test_builds_preference_pairs(spark, out, run):
    schema = "conv_id LONG, turn INT, role STRING, text STRING"
    for response in ("yes", "no"):
        turns = [(1, 0, "user", "Well?"), (1, 1, "assistant", response)]
        (out / response).write_table(create_local_df(spark, turns, schema))
    run("preferences ~/yes --rejected ~/no --out ~/pairs")
    [(n_prompt_turns, rejected)] = read_published_rows(
        out, "pairs", "n_prompt_turns", "rejected"
    )
    assert (n_prompt_turns, rejected) == (1, "<|im_start|>assistant\nno<|im_end|>\n")


def test_collapses_runs_deduplicates_and_whitens_embeddings(spark, out, run):
    rows = [(1, "go " * 9, [1.0, 5.0]), (2, "GO", [2.0, 5.0]), (3, "stay", [6.0, 5.0])]
    schema = "doc_id LONG, text STRING, embedding ARRAY<DOUBLE>"
    (out / "docs").write_table(create_local_df(spark, rows, schema))
    run("collapse-runs ~/docs --out ~/plain")
    run("drop-copies ~/plain --out ~/unique")
    run("whiten ~/unique --components 1 --out ~/white")
    assert read_published_rows(out, "white", "doc_id", "whitened") == [
        (2, [-1.0]),
        (3, [1.0]),
    ]
