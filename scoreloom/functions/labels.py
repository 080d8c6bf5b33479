"""Conversions between class names, class codes (0, 1, ...) and per-class values."""

from collections.abc import Sequence

from scoreloom.functions.probabilities import clip
from scoreloom.functions.sql import greatest_of, string, string_array


def encode_label(label: str, classes: Sequence[str]) -> str:
    """Return the label's index in ``classes``, or null if there is no exact match."""
    cases = " ".join(
        f"WHEN {string(name)} THEN {code}" for code, name in enumerate(classes)
    )
    return f"CASE {label} {cases} END"


def decode_label(code: str, classes: Sequence[str]) -> str:
    """Return the class name for a code, or null if the code is out of range."""
    return f"get({string_array(classes)}, {code})"


def one_hot_encode(code: str, n_classes: int) -> list[str]:
    """Return one expression per class: 1.0 for the class matching ``code``, otherwise 0.0."""
    return [f"double({code} = {index})" for index in range(n_classes)]


def value_for_class(code: str, values: Sequence[str]) -> str:
    """Select the per-class value at index ``code``."""
    cases = " ".join(f"WHEN {index} THEN {value}" for index, value in enumerate(values))
    return f"CASE {code} {cases} END"


def argmax_code(scores: Sequence[str]) -> str:
    """Return the code of the highest-scoring class, breaking ties by lowest code."""
    cases = " ".join(f"WHEN {score} THEN {code}" for code, score in enumerate(scores))
    return f"CASE {greatest_of(scores)} {cases} END"


def round_to_class_code(score: str, n_classes: int) -> str:
    """Clip a regression output to the code range and round half to even. NaN becomes null."""
    return f"int(rint(nanvl({clip(score, 0, n_classes - 1)}, NULL)))"
