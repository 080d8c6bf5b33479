"""Text corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.llm.bpe.columns import encode
from scoreloom.llm.bpe.vocabulary import Vocabulary, tokenizer_path
from scoreloom.llm.decontamination import drop_contaminated
from scoreloom.llm.near_duplicates.classes import drop_near_duplicates
from scoreloom.llm.queries import TOKENIZER, fit_quality_classifier
from scoreloom.llm.repeated_passages import drop_repeated_passages
from scoreloom.sources.folders import Folder
from scoreloom.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return fit_quality_classifier(spark, sf_dir).keep_good(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, including duplicate rows and texts with no words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, drop documents left empty, and recompute ``n_chars``.

    Null and empty texts pass through unchanged.
    """
    return drop_repeated_passages(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ``ids``, ``n_tokens`` and ``decoded`` columns. Null text yields no tokens."""
    return encode(
        docs, Vocabulary.from_file(tokenizer_path(TOKENIZER)), with_decoded=True
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result below ``spark.checkpoint.dir``."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Folder.scratch(spark, "corpus-stages") as scratch_dir:
        for name, stage in filter_stages:
            docs = (scratch_dir / name).write_table(stage(spark, docs, sf_dir))
        return Folder.for_run(spark, "corpus").write_table(
            final_stage(spark, docs, sf_dir)
        )
