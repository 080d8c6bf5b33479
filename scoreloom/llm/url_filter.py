"""URL filtering with explicit rules and per-host path templates learned from labelled URLs.

Each host's paths form a prefix tree, which is generalised top-down:

- Numbers are replaced with ``{n}`` and hexadecimal identifiers with ``{id}``.
- Infrequent segments, such as slugs, are replaced with the wildcard ``*``.
- Siblings whose bad-URL rates do not differ significantly are merged into one branch, ``{good}``
  or ``{bad}``, along with their descendants.

A template is blocked if its ``purity`` (its bad-URL rate, smoothed towards the host's) is high.

A subtree whose distinct path patterns fit in one task is built in that task, regardless of depth
or fan-out. The *hot* nodes above those subtrees form the trunk, which is built with one aggregation
per level, so no task holds the whole tree of a large host. Trunk branches are path-compressed: each
includes the *run* of frequent segments below it that have no siblings. The boundary between trunk
and subtrees does not affect the resulting templates.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import count
from math import sqrt
from statistics import fmean, median
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    regexp_replace,
    split,
    struct,
    try_divide,
    when,
)

from scoreloom.llm.documents import unwrap_rows
from scoreloom.llm.page_labels import SPAM_WORDS, count_words, label_junk_pages
from scoreloom.llm.url_subtrees import (
    NODE_KEY,
    UrlCounts,
    find_hot_nodes,
    build_subtrees,
    match_subtrees,
)
from scoreloom.llm.urls import url_host, url_path
from scoreloom.llm.workspace import Materializer, workspace
from scoreloom.operators.joins import lookup_join
from scoreloom.runtime import checkpoint_to_shared_dir, create_local_df, union_all
from scoreloom.sources.folders import Folder

_IDENTIFIER_PATTERN = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}"
_PATH_PATTERN_KEY = ["host", "shape"]
_BRANCH_KEY = ["host", "template", "segment"]
_MODEL_TABLES = ("crowded", "branches", "subtrees", "templates")
_HOT_NODE_SCHEMA = "host STRING, template STRING, n_shapes BIGINT, depth INT"
_BRANCH_SCHEMA = "depth INT, host STRING, template STRING, segment STRING, branch STRING, run ARRAY<STRING>"
# Bad-URL rates are quantized to this many steps to bound the memory used by the median.
_RATE_STEPS = 10_000


class Rule(NamedTuple):
    """An allow or block rule matching ``host``, its subdomains, and the path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for generalising paths and blocking templates."""

    # Segments with fewer URLs than this become wildcards.
    min_urls: int = 5
    # Merge branches with at least ``min_labels`` labels whose bad-URL rate is within
    # ``max_deviation`` standard errors of the sibling median.
    min_labels: int = 5
    max_deviation: float = 2.0
    # Pseudo-count for smoothing template purity towards the host's, and that towards ``prior``.
    smoothing: float = 2.0
    prior: float = 0.1
    reject_from: float = 0.8
    # If set, the remainder of a deeper path is treated as a single segment at this depth.
    max_depth: int | None = None
    # Maximum number of distinct path patterns of a subtree to process in one task.
    max_task_shapes: int = 50_000


@dataclass(frozen=True)
class TemplateTree:
    """A fitted model: the trunk's hot nodes (``crowded``) and branches, subtrees and templates."""

    crowded: DataFrame
    branches: DataFrame
    subtrees: DataFrame
    templates: DataFrame
    settings: TreeSettings

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "TemplateTree":
        """Fit the tree to a DataFrame with ``url`` and ``is_bad`` columns.

        Rows with a null label affect the tree structure but not purity. Rows are not deduplicated.
        """
        pattern_counts = labelled_df.groupBy(
            url_host().alias("host"), _path_pattern().alias("shape")
        ).agg(
            F.count("*").alias("n_urls"),
            F.count("is_bad").alias("n_labels"),
            count_if("is_bad").alias("n_bad"),
        )
        spark = labelled_df.sparkSession
        with workspace(spark, "url-templates") as materialize:
            patterns, non_trunk_dfs = (
                materialize(_init_templates(pattern_counts, settings)),
                [],
            )
            hot_node_dfs = [create_local_df(spark, [], _HOT_NODE_SCHEMA)]
            branch_dfs = [create_local_df(spark, [], _BRANCH_SCHEMA)]
            for depth in count():
                hot_nodes = find_hot_nodes(patterns, settings.max_task_shapes)
                hot_nodes = materialize(hot_nodes.withColumn("depth", lit(depth)))
                if hot_nodes.isEmpty():
                    break
                patterns, non_trunk_df = _split_by_hot_nodes(patterns, hot_nodes)
                non_trunk_dfs.append(non_trunk_df)
                hot_node_dfs.append(hot_nodes)
                branch_dfs.append(
                    materialize(_build_branches(patterns, depth, settings, materialize))
                )
                patterns = materialize(_descend_one_level(patterns, branch_dfs[-1]))
            patterns = union_all([*non_trunk_dfs, patterns])
            merger = partial(_merge_siblings, settings)
            subtrees = checkpoint_to_shared_dir(
                build_subtrees(patterns, settings.min_urls, merger)
            )
            patterns = match_subtrees(
                patterns, subtrees, settings.max_task_shapes, materialize
            )
            templates = checkpoint_to_shared_dir(
                _purities(patterns, settings, materialize)
            )
            trunk = (
                checkpoint_to_shared_dir(union_all(dfs))
                for dfs in (hot_node_dfs, branch_dfs)
            )
            return cls(*trunk, subtrees, templates, settings)

    def judge(self, urls: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to every row.

        The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
        The path follows it up to ``?`` or ``#``. Both are empty if ``url`` is null or has no
        ``://``. The longest matching rule takes precedence, and block rules win ties. If no rule
        matches, the URL is blocked when its template's purity is at least ``reject_from``.
        Templates without labels have null purity and are allowed.
        """
        keyed_df = urls.select(
            url_host().alias("host"),
            _path_pattern().alias("shape"),
            struct("*").alias("row"),
        )
        with workspace(urls.sparkSession, "url-verdicts") as materialize:
            patterns, non_trunk_dfs = (
                materialize(
                    _init_templates(
                        keyed_df.select(*_PATH_PATTERN_KEY).distinct(), self.settings
                    )
                ),
                [],
            )
            for depth in range(
                self.crowded.selectExpr("nvl(max(depth) + 1, 0)").first()[0]
            ):
                at_depth = col("depth") == depth
                patterns, non_trunk_df = _split_by_hot_nodes(
                    patterns, self.crowded.filter(at_depth)
                )
                non_trunk_dfs.append(non_trunk_df)
                patterns = materialize(
                    _descend_one_level(patterns, self.branches.filter(at_depth))
                )
            patterns = union_all([*non_trunk_dfs, patterns])
            patterns = match_subtrees(
                patterns, self.subtrees, self.settings.max_task_shapes, materialize
            )
            purities = self.templates.select("host", "template", "purity")
            patterns = checkpoint_to_shared_dir(
                lookup_join(patterns, purities, NODE_KEY, "left")
            )

        keyed_df = lookup_join(
            keyed_df, patterns, _PATH_PATTERN_KEY, "left"
        ).withColumn("path", url_path("row.url"))
        model_verdict = when(
            col("purity") >= self.settings.reject_from, "block"
        ).otherwise("allow")
        return unwrap_rows(
            keyed_df.withColumn("rule", _longest_matching_rule(rules)),
            host=col("host"),
            path=col("path"),
            rule=col("rule.name"),
            verdict=coalesce("rule.verdict", model_verdict),
            template=col("template"),
            purity=col("purity"),
        )

    def save(self, folder: Folder) -> None:
        folder.write_reports(**{name: getattr(self, name) for name in _MODEL_TABLES})
        folder.write_json("tree.json", asdict(self.settings))

    @classmethod
    def load(cls, folder: Folder) -> "TemplateTree":
        settings = TreeSettings(**folder.read_json("tree.json"))
        return cls(*map(folder.report, _MODEL_TABLES), settings)


def generate_weak_labels(
    pages: DataFrame, rules: Sequence[Rule] = (), spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Generate weak labels (``url``, ``is_bad``) for an unlabelled crawl.

    A matching rule determines the label. Otherwise, a page is bad if its ``html`` (when present)
    is junk or spam, or if its host or path contains a spam word. Pages without a host get a null
    label. A tree fitted to these labels tolerates isolated bad pages in a good section of a site,
    and blocks benign-looking URLs in a bad section, even before they are fetched.
    """
    has_spam_word = count_words(concat("host", "path"), spam_words) > 0
    is_junk_or_spam = col("is_junk").eqNullSafe(True) | has_spam_word
    is_bad = coalesce(
        _longest_matching_rule(rules)["verdict"] == "block",
        when(col("host") != "", is_junk_or_spam),
    )
    parsed_df = label_junk_pages(pages, spam_words).withColumns(
        {"host": url_host(), "path": url_path()}
    )
    return parsed_df.select("url", is_bad.alias("is_bad"))


def _path_pattern() -> Column:
    """Normalise the URL path by masking identifiers and numbers and dropping empty segments."""
    masked = regexp_replace(
        regexp_replace(url_path(), _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return array_join(array_remove(split(masked, "/"), ""), "/")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest rule matching ``host`` and ``path`` as (name, verdict), or null."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be 'allow' or 'block'")
    dotted_host = concat(lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict, rule.host)
    )
    matches = (
        when(
            dotted_host.endswith(f".{host.lower()}") & col("path").startswith(path),
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in reversed(sorted_rules)
    )
    return coalesce(*matches, lit(None).cast("STRUCT<name: STRING, verdict: STRING>"))


def _init_templates(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add an empty ``template`` and a ``rest`` array of the segments still to be matched."""
    segments = array_remove(split("shape", "/", settings.max_depth or -1), "")
    return patterns.withColumns({"template": lit(""), "rest": segments})


def _split_by_hot_nodes(
    patterns: DataFrame, hot_nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split patterns into those that continue below a hot node and all others."""
    joined_df = lookup_join(
        patterns, hot_nodes.select(*NODE_KEY, "n_shapes"), NODE_KEY, "left"
    )
    in_trunk = expr("n_shapes IS NOT NULL AND size(rest) > 0")
    return joined_df.filter(in_trunk).drop("n_shapes"), joined_df.filter(
        ~in_trunk
    ).drop("n_shapes")


def _pop_next_segment(patterns: DataFrame) -> DataFrame:
    """Move the first element of ``rest`` into a ``segment`` column."""
    return patterns.withColumns(
        {"segment": get("rest", 0), "rest": expr("slice(rest, 2, size(rest))")}
    )


def _url_count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in UrlCounts._fields]


def _merge_siblings(
    settings: TreeSettings, frequent: dict[str, UrlCounts]
) -> dict[str, str]:
    """Map one node's frequent segments to branches; the in-task version of ``_build_branches``."""
    branches = {segment: segment for segment in frequent}
    groups = {"{good}": {}, "{bad}": {}}
    for segment, counts in frequent.items():
        if counts.n_labels >= max(settings.min_labels, 1):
            groups["{bad}" if 2 * counts.n_bad > counts.n_labels else "{good}"][
                segment
            ] = counts
    for majority_label, siblings in groups.items():
        if len(siblings) < 2:
            continue
        median_steps = median(
            _RATE_STEPS * counts.n_bad // counts.n_labels
            for counts in siblings.values()
        )
        median_rate = median_steps / _RATE_STEPS
        mean_n_labels = fmean(counts.n_labels for counts in siblings.values())
        for segment, counts in siblings.items():
            rate = counts.n_bad / counts.n_labels
            mid_rate = (rate + median_rate) / 2
            standard_error = sqrt(
                mid_rate * (1 - mid_rate) * (1 / counts.n_labels + 1 / mean_n_labels)
            )
            if abs(rate - median_rate) <= settings.max_deviation * standard_error:
                branches[segment] = majority_label
    return branches


def _build_branches(
    patterns: DataFrame, depth: int, settings: TreeSettings, materialize: Materializer
) -> DataFrame:
    """Build one trunk level: the ``branch`` and ``run`` for each frequent next segment."""
    majority_label = (
        when(col("n_labels") < max(settings.min_labels, 1), "")
        .when(2 * col("n_bad") > col("n_labels"), "{bad}")
        .otherwise("{good}")
    )
    children = materialize(
        _pop_next_segment(patterns)
        .groupBy(*_BRANCH_KEY)
        .agg(*_url_count_aggregates())
        .filter(col("segment").isNotNull() & (col("n_urls") >= settings.min_urls))
        .withColumn("side", majority_label)
    )
    sibling_key = ["host", "template", "side"]
    rate = try_divide("n_bad", "n_labels")
    quantized_rate = expr(f"{_RATE_STEPS} * n_bad DIV n_labels")
    sibling_stats = (
        children.filter("side != ''")
        .groupBy(*sibling_key)
        .agg(
            (F.median(quantized_rate) / _RATE_STEPS).alias("typical"),
            avg("n_labels").alias("typical_labels"),
            F.count("*").alias("n_siblings"),
        )
        .filter("n_siblings > 1")
    )
    mid_rate = (rate + col("typical")) / 2
    inverse_size_sum = expr("try_divide(1, n_labels) + 1 / typical_labels")
    standard_error = F.sqrt(mid_rate * (1 - mid_rate) * inverse_size_sum)
    is_similar = F.abs(rate - col("typical")) <= settings.max_deviation * standard_error
    branches = lookup_join(
        children, materialize(sibling_stats), sibling_key, "left"
    ).select(
        lit(depth).alias("depth"),
        *_BRANCH_KEY,
        when(is_similar, col("side")).otherwise(col("segment")).alias("branch"),
    )
    # Merged branches have no run, because their descendants also depend on the sibling segments.
    run = when(~col("branch").isin("*", "{good}", "{bad}"), col("run"))
    runs = materialize(_find_segment_runs(patterns, settings))
    return lookup_join(branches, runs, _BRANCH_KEY, "left").withColumn("run", run)


def _find_segment_runs(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Find the ``run`` after each next segment, stopping before one that is rare or has siblings."""
    is_fixed = (F.min("later") == F.max("later")) & (
        F.sum("n_urls") >= settings.min_urls
    )
    return (
        _pop_next_segment(patterns)
        .select(*_BRANCH_KEY, "n_urls", posexplode("rest").alias("place", "later"))
        .groupBy(*_BRANCH_KEY, "place")
        .agg(when(is_fixed, F.min("later")).otherwise("*").alias("step"))
        .groupBy(*_BRANCH_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(place, step))).step || array('*') AS steps"
            )
        )
        .selectExpr(
            *_BRANCH_KEY, "slice(steps, 1, int(array_position(steps, '*')) - 1) AS run"
        )
        .filter("size(run) > 0")
    )


def _descend_one_level(patterns: DataFrame, branches: DataFrame) -> DataFrame:
    """Advance each pattern by one branch, plus the matching prefix of that branch's run."""
    matches_sql = (
        "zip_with(run, rest, (ours, theirs) -> ours <=> theirs) || array(false)"
    )
    return (
        lookup_join(
            _pop_next_segment(patterns), branches.drop("depth"), _BRANCH_KEY, "left"
        )
        .withColumn(
            "taken", expr(f"nvl(int(array_position({matches_sql}, false)) - 1, 0)")
        )
        .withColumn(
            "branch", expr("concat_ws('/', nvl(branch, '*'), slice(rest, 1, taken))")
        )
        .withColumn("template", expr("template || '/' || branch"))
        .withColumn("rest", expr("slice(rest, taken + 1, size(rest))"))
        .drop("segment", "branch", "run", "taken")
    )


def _purities(
    patterns: DataFrame, settings: TreeSettings, materialize: Materializer
) -> DataFrame:
    def smoothed_rate(prior: Column | float) -> Column:
        weight = settings.smoothing
        return try_divide(col("n_bad") + weight * prior, col("n_labels") + weight)

    templates = materialize(
        patterns.groupBy("host", "template").agg(*_url_count_aggregates())
    )
    hosts = templates.groupBy("host").agg(*_url_count_aggregates())
    hosts = materialize(
        hosts.select("host", smoothed_rate(settings.prior).alias("host_purity"))
    )
    purity = when(col("n_labels") > 0, smoothed_rate(col("host_purity")))
    return lookup_join(templates, hosts, ["host"]).withColumn("purity", purity)
