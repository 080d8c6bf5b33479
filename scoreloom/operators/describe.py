"""Summary statistics with exact quartiles, for series of any length.

Spark's exact ``percentile`` holds all distinct values of a series in one task. Instead, one pass
builds a logarithmic histogram per series, whose size is bounded by the range of doubles. It gives
the moments and, for each target rank, a *bracket*: the bin that contains it. A second pass selects
the values inside the brackets, and any further refinement reads only those values.
"""

from itertools import count

from pyspark.sql import DataFrame, Row

from scoreloom.functions import sql
from scoreloom.operators.joins import lookup_join
from scoreloom.runtime import checkpoint_to_shared_dir
from scoreloom.sources.folders import Folder

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# Bin budget across all brackets. A task that aggregates all of these bins uses about 300 MB.
TOTAL_BINS = 2_000_000
_MIN_BINS = 8

# Bins are about 6% wide, with indices that match the value's sign and lie in (-2^15, 2^15).
_LOG_BIN_SQL = (
    "if(value = 0, 0L, bigint(signum(value)) * (floor(16 * ln(abs(value))) + 16384))"
)
# Pack the series and bin into one integer, the cheapest key to aggregate and join on.
_BIN_SQL = f"series * 65536L + 32768 + {_LOG_BIN_SQL} AS bin"
_SERIES_SQL = "int(bin DIV 65536) AS series"
_BIN_AGGREGATES = {"size": "sum(size)", "low": "min(value)", "high": "max(value)"}
_BRACKET_COLUMNS = ["bin", "start", "stop"]
_QUARTILE_COLUMNS = ["quartile", "side", "fraction"]


def describe(values: DataFrame, max_bins: int = 65_536) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, ``minimum``, quartiles and ``maximum`` per series.

    ``values`` has a zero-based ``series`` index and a finite double ``value``, and is read at most
    twice. Quartiles interpolate linearly between the two nearest sorted values. A bracket is split
    into at most ``max_bins`` bins at a time, which bounds the size of every window, and all
    brackets into about ``TOTAL_BINS``, which bounds the size of every aggregation.
    """
    values = values.selectExpr(_BIN_SQL, "value", "1L AS size")
    moments = {"mean": "avg(value)", "variance": "var_pop(value)"}
    histogram = checkpoint_to_shared_dir(
        sql.aggregate(values, ["bin"], _BIN_AGGREGATES | moments).selectExpr(
            "*", _SERIES_SQL
        )
    )

    brackets = checkpoint_to_shared_dir(_initial_brackets(histogram))
    with Folder.scratch(values.sparkSession, "brackets") as scratch:
        for depth in count():
            n_unresolved, max_size, total_size = _unresolved_bracket_stats(brackets)
            if max_size <= max_bins and total_size <= TOTAL_BINS:
                break
            bracket_values = (scratch / str(depth)).write_table(
                _values_in_brackets(values, brackets)
            )
            n_bins = min(max(TOTAL_BINS // n_unresolved, _MIN_BINS), max_bins)
            equal_width_bin = f"floor((value - start) / (stop - start) * {n_bins})"
            brackets = checkpoint_to_shared_dir(
                _refine_brackets(brackets, bracket_values, equal_width_bin)
            )
            values = bracket_values.drop("start", "stop")
        if n_unresolved:
            brackets = checkpoint_to_shared_dir(
                _refine_brackets(
                    brackets, _values_in_brackets(values, brackets), "value"
                )
            )

    quartile_exprs = {name: _interpolation_sql(name) for name in QUARTILES}
    quartiles = sql.aggregate(
        brackets.selectExpr("*", _SERIES_SQL), ["series"], quartile_exprs
    )
    summary = _compute_moments(histogram).join(quartiles, "series")
    return summary.select(
        "series", "n", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def _compute_moments(histogram: DataFrame) -> DataFrame:
    """Compute per-series statistics, combining the within-bin and between-bin variance."""
    series_window = "OVER (PARTITION BY series)"
    with_series_mean = histogram.selectExpr(
        "*", f"sum(size * mean) {series_window} / sum(size) {series_window} AS centre"
    )
    sum_of_squares = "sum(size * (variance + (mean - centre) * (mean - centre)))"
    return sql.aggregate(
        with_series_mean,
        ["series"],
        {
            "n": "sum(size)",
            "mean": "max(centre)",
            "std": f"sqrt(try_divide({sum_of_squares}, sum(size) - 1))",
            "minimum": "min(low)",
            "maximum": "max(high)",
        },
    )


def _initial_brackets(histogram: DataFrame) -> DataFrame:
    """Return two brackets per quartile, for the floor and ceiling of its fractional rank."""
    rank_structs = []
    for name, quantile in QUARTILES.items():
        fractional_rank = f"({sql.double(quantile)} * (n - 1))"
        rank_structs += [
            f"struct('{name}' AS quartile, '{side}' AS side, {fractional_rank} % 1 AS fraction,"
            f" {side}({fractional_rank}) AS rank)"
            for side in ("floor", "ceil")
        ]
    with_totals = histogram.selectExpr("*", "sum(size) OVER (PARTITION BY series) AS n")
    cumulative = _with_cumulative_counts(with_totals, ["series"])
    return _locate_rank_bins(
        cumulative.selectExpr("*", f"inline({sql.array(rank_structs)})")
    )


def _unresolved_brackets(brackets: DataFrame) -> DataFrame:
    """Return the brackets that still contain more than one distinct value."""
    return brackets.filter("low < high").withColumnsRenamed(
        {"low": "start", "high": "stop"}
    )


def _unresolved_bracket_stats(brackets: DataFrame) -> Row:
    """Return the count, maximum size and total size of the unresolved brackets."""
    sizes = _unresolved_brackets(brackets).select(*_BRACKET_COLUMNS, "size").distinct()
    return sizes.selectExpr(
        "count(*)", "nvl(max(size), 0)", "nvl(sum(size), 0)"
    ).first()


def _values_in_brackets(values: DataFrame, brackets: DataFrame) -> DataFrame:
    bounds = _unresolved_brackets(brackets).select(*_BRACKET_COLUMNS)
    matched = lookup_join(values, bounds.distinct(), ["bin"], sized_like=bounds)
    return matched.filter("value BETWEEN start AND stop")


def _refine_brackets(
    brackets: DataFrame, bracket_values: DataFrame, fine_bin_expr: str
) -> DataFrame:
    """Narrow each unresolved bracket to the sub-bin that contains its target rank."""
    binned = bracket_values.selectExpr("*", f"{fine_bin_expr} AS fine_bin")
    histogram = sql.aggregate(binned, [*_BRACKET_COLUMNS, "fine_bin"], _BIN_AGGREGATES)
    candidates = _with_cumulative_counts(histogram, _BRACKET_COLUMNS).join(
        _unresolved_brackets(brackets).drop("size"), _BRACKET_COLUMNS
    )
    return _locate_rank_bins(candidates).unionByName(brackets.filter("low = high"))


def _with_cumulative_counts(
    histogram: DataFrame, partition_cols: list[str]
) -> DataFrame:
    running_total = (
        f"sum(size) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY low)"
    )
    return histogram.selectExpr("*", f"{running_total} - size AS below")


def _locate_rank_bins(candidates: DataFrame) -> DataFrame:
    """Keep the bin that contains each rank, and make the rank relative to that bin's start."""
    matched = candidates.filter("rank >= below AND rank < below + size")
    return matched.selectExpr(
        "bin", *_QUARTILE_COLUMNS, "rank - below AS rank", *_BIN_AGGREGATES
    )


def _interpolation_sql(quartile: str) -> str:
    quartile_filter = f"FILTER (WHERE quartile = '{quartile}')"
    lower = f"min(low) {quartile_filter}"
    upper = f"max(low) {quartile_filter}"
    return f"{lower} + max(fraction) {quartile_filter} * ({upper} - {lower})"
