"""Predefined queries that take ``(spark, data_dir)`` and read a directory of corpus tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``. Each query
applies one operator, with its default settings, to a whole table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, posexplode, sha2

from scoreloom.llm.bpe.columns import encode
from scoreloom.llm.bpe.vocabulary import Vocabulary, tokenizer_path
from scoreloom.llm.decontamination import flag_contaminated
from scoreloom.llm.exact_duplicates import ExactDeduplicator
from scoreloom.llm.extraction.pages import extract_main_text
from scoreloom.llm.near_duplicates.classes import cluster_near_duplicates
from scoreloom.llm.quality.classifier import QualityClassifier
from scoreloom.llm.repeated_passages import remove_repeated_passages
from scoreloom.llm.token_files.dataset import read_token_files, write_token_files
from scoreloom.llm.url_filter import Rule, TemplateTree, generate_weak_labels
from scoreloom.llm.whitening import QuantizationGrid, WhiteningModel, identity_error
from scoreloom.runtime import checkpoint_to_shared_dir
from scoreloom.sources.folders import Folder
from scoreloom.sources.tables import read_table, table_path

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
EMBEDDING_GRID = QuantizationGrid(scale=1024, offset=100_000)
N_COMPONENTS = 8
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# DuckDB reference query for each page's verdict based on the URL rules alone.
RULE_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, verdict
FROM parsed LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict
    FROM rules r
    WHERE ends_with('.' || parsed.host, '.' || r.host) AND starts_with(parsed.path, r.path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""

# DuckDB reference query that compares every benchmark item with every document.
# Only covers items of at least five words.
CONTAMINATED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS w FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, len(w) - 3)]) AS shingle
    FROM words
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), shares AS (
    SELECT d.id AS doc_id, i.id AS item_id, count(*) / any_value(i.size) AS share
    FROM shingles d JOIN items i USING (shingle) WHERE NOT d.is_item GROUP BY ALL
)
SELECT doc_id, max(share) AS containment, list(item_id ORDER BY item_id) AS item_ids
FROM shares WHERE share >= 0.8 GROUP BY doc_id
"""

# DuckDB reference query for the exactly computed columns of ``whitened_embeddings``.
# Assumes that all vectors have the same length.
EMBEDDING_DEVIATIONS_SQL = """
WITH cells AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
           floor(1024 * unnest(embedding)::DOUBLE)::BIGINT + 100000 AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda c: isfinite(c))) = len(embedding)
), centred AS (
    SELECT vec_id, count(*) OVER whole AS n, n * x - sum(x) OVER whole AS scaled
    FROM cells WINDOW whole AS (PARTITION BY dimension)
)
SELECT vec_id, unnest(range(1, 9))::INTEGER AS component, n, deviation
FROM (SELECT vec_id, n, sum(scaled * scaled)::BIGINT AS deviation FROM centred GROUP BY ALL)
"""

# DuckDB reference query for ``exact_copy_groups`` that groups by text instead of by digest.
# Assumes unique ids.
EXACT_COPY_GROUPS_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM folded WINDOW copies AS (PARTITION BY text)
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return the token count and digests of both results."""
    vocabulary = Vocabulary.from_file(tokenizer_path(TOKENIZER))
    return encode(
        _texts(spark, data_dir), vocabulary, packed=True, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that already occur earlier in the corpus."""
    return remove_repeated_passages(_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    scored_df = fit_quality_classifier(spark, data_dir).score(_texts(spark, data_dir))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to weakly supervised templates."""
    pages_df = read_table(spark, data_dir, "pages")
    tree = TemplateTree.fit(generate_weak_labels(pages_df, URL_RULES))
    return tree.judge(pages_df.select("page_id", "url"), URL_RULES).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(_texts(spark, data_dir), benchmark_df).drop("text")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(_texts(spark, data_dir))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset and checksum."""
    output_dir = Folder.for_run(spark, "token-files")
    version = write_token_files(
        _texts(spark, data_dir), output_dir, tokenizer_path(TOKENIZER), EOS_TOKEN_ID
    )
    return read_token_files(version).withColumn("ids_crc32", crc32("ids")).drop("ids")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid embedding and principal component, with the whitening error."""
    embeddings_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    model = WhiteningModel.fit(embeddings_df, N_COMPONENTS, EMBEDDING_GRID)
    whitened_df = checkpoint_to_shared_dir(
        model.transform(embeddings_df).drop("embedding")
    )
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.centre.n_rows).cast("long").alias("n"),
        col("deviation").try_cast("long"),
        col("col").alias("whitened"),
        lit(model.explained).cast("ARRAY<DOUBLE>")[col("pos")].alias("explained"),
        lit(identity_error(whitened_df)).alias("identity_error"),
        # Beyond a few million rows the deviation overflows 64 bits, and only this column has it.
        col("deviation").cast("string").alias("deviation_digits"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    input_dir = Folder(spark, table_path(data_dir, "documents"))
    deduplicator = ExactDeduplicator(input_dir, Folder.for_run(spark, "exact-copies"))
    deduplicator.catch_up()
    verdicts_df = deduplicator.verdicts()
    return verdicts_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize ``find_runs`` per document: the first longest run and digests of the full output."""
    longest_expr = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    lines_expr = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || chr(10))"
    return runs_df.selectExpr(
        "doc_id", "runs", "collapsed", f"{longest_expr} AS longest"
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier on the labels that are not held out."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return QualityClassifier.fit(_texts(spark, data_dir), train_labels_df)


def _is_held_out() -> Column:
    """Return a predicate that is true for about a third of the ids and false for a null id."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
