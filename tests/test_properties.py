"""Property-based tests against plain Python references. CSV lines are deliberately malformed."""

import math
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from scoreloom.operators.scores import normalize
from scoreloom.runtime import create_local_df
from scoreloom.sources.score_files import parse_score_lines
from tests.support import reference_normalize, score_table, collect_scores_by

# Each example is a whole table, since one Spark job costs the same for one row as for hundreds.
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)

score_rows = st.lists(st.none() | st.floats() | st.floats(0, 1), min_size=3, max_size=3)
padding = st.sampled_from(
    ["", "", " ", '"', "\r", "\N{ZERO WIDTH NO-BREAK SPACE}", "\t"]
)
values = st.text("0019.e+- ,", max_size=4) | st.floats().map(repr)
fields = st.tuples(padding, values, padding).map("".join)


def reference_parse_score(field):
    text = field.strip(' "\r\N{ZERO WIDTH NO-BREAK SPACE}')
    try:
        value = float(text)
    except ValueError:
        return None
    return value if math.isfinite(value) and not re.search(r"\s", text) else None


@few_examples
@given(rows=st.lists(score_rows, min_size=60, max_size=60))
def test_normalize_returns_probabilities_or_nulls(spark, rows):
    actual = collect_scores_by(
        normalize(score_table(spark, list(enumerate(rows)))), "id"
    )
    for item, row in enumerate(rows):
        if np.isfinite(np.array(row, float)).all():
            assert actual[item] == approx(reference_normalize(row), rel=1e-14, abs=0)
            assert sum(actual[item]) == approx(1)
        else:
            assert actual[item] == [None] * 3


@few_examples
@given(texts=st.lists(fields, min_size=60, max_size=60))
def test_parser_accepts_field_iff_it_is_a_finite_number(spark, texts):
    lines = enumerate(["id,only", *[f"7,{text}" for text in texts]], 1)
    table = create_local_df(spark, lines, "line_no BIGINT, line STRING")
    parsed = parse_score_lines(table.selectExpr("*", "'m/1.csv' AS path"), ["only"])
    expected = {
        line_no: [reference_parse_score(text)] for line_no, text in enumerate(texts, 2)
    }
    assert collect_scores_by(parsed.filter("line_no > 1"), "line_no") == expected
