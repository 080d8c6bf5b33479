"""Generate small versions of the standard tables, filled with edge cases.

All data is synthetic, including the deliberately malformed CSV lines.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scoreloom.schema import CLASSES, N_FEATURES, numbered_columns
from tests.support import INF, NAN, timestamp_at_hour

MODELS = ["a", "A", 'it\'s, "quoted"', "模型/7", "${env:HOME}\\", "x" * 300, ""]
IDS = [-5, 0, 1, 2, 3, 5, 8, 13, 21, 34, 2**40, 2**62]
_SCORE_FIELDS = dict.fromkeys(numbered_columns("class", 9), pa.float64())
_COUNT_FIELDS = dict.fromkeys(numbered_columns("feat", N_FEATURES), pa.int64())
_LINE_FIELDS = {"path": pa.string(), "line_no": pa.int64(), "line": pa.string()}
_ID = {"id": pa.int64()}
_MODEL = {"model": pa.string()}


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    targets = [*CLASSES[:8], None, "", " Class_1", "class_2", "Klasse_ü"]
    train_ids = [*IDS, *range(100, 127)]
    train_rows = [
        [item_id, *_random_counts(rng), targets[i % len(targets)]]
        for i, item_id in enumerate(train_ids)
    ]
    test_rows = [[item_id, *_random_counts(rng)] for item_id in IDS]
    for test_row, train_row in zip(test_rows[1:5], train_rows[2:]):
        test_row[1:] = train_row[1:-1]
    ordinal_scores = [-0.7, 0.5, 2.5, 3.5, 11.2, 1e300, INF, -INF, NAN, None]
    blends = {
        "pair": MODELS[:2],
        "twice": ["a", MODELS[2], "a"],
        "lost": ["a", "?"],
        "": MODELS,
    }
    tables = {
        "train_counts": (_ID | _COUNT_FIELDS | {"target": pa.string()}, train_rows),
        "test_counts": (_ID | _COUNT_FIELDS, test_rows),
        "submission_template": (
            _ID | _SCORE_FIELDS,
            [[item_id, *[None] * 9] for item_id in [*IDS[1:], 99]],
        ),
        "test_scores": (
            _ID | _MODEL | _SCORE_FIELDS | {"written_at": pa.timestamp("us")},
            _make_score_history(rng),
        ),
        "train_scores": (_ID | _MODEL | _SCORE_FIELDS, _make_train_scores(rng)),
        "ordinal_scores": (
            _ID | {"score": pa.float64()},
            [*zip(IDS, ordinal_scores), (99, 1.0)],
        ),
        "count_csv_lines": (_LINE_FIELDS, _to_numbered_rows(_make_count_files())),
        "score_csv_lines": (_LINE_FIELDS, _to_numbered_rows(_make_score_files())),
        "blend_members": (
            {"blend": pa.string(), "member_no": pa.int32()} | _MODEL,
            _to_numbered_rows(blends),
        ),
        "network_layers": _make_network_layers(rng),
    }
    for name, (columns, rows) in tables.items():
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        rng.shuffle(records)
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")


def _random_counts(rng: random.Random) -> list:
    row = [0, *rng.choices([0, 1, 2, 7, 4000], [30, 5, 3, 1, 0.2], k=N_FEATURES - 1)]
    return rng.choices(
        [row, [0] * N_FEATURES, [*row[:-1], None], [-2, *row[1:]]], [7, 1, 1, 1]
    )[0]


def _random_scores(rng: random.Random, unsound: float) -> list:
    row = [rng.random() for _ in range(9)]
    if rng.random() < unsound:
        row[rng.randrange(9)] = rng.choice([None, NAN, INF, -INF])
        return row
    edge_cases = [
        [0.0] * 9,
        [0.5, 0.5, -0.0, *[0.0] * 6],
        [1.0, -1.0, *[0.0] * 7],
        [20 * value - 3 for value in row],
        [1e-200 * value for value in row],
    ]
    return rng.choice(edge_cases) if rng.random() < 0.4 else row


def _make_score_history(rng: random.Random) -> list:
    rows = [
        [
            item_id,
            model,
            *_random_scores(rng, unsound=0.15),
            timestamp_at_hour(0.75 * time_step),
        ]
        for model in MODELS
        for item_id in IDS
        for time_step in rng.sample(range(6), rng.choice([0, 1, 1, 1, 1, 2, 3]))
    ]
    rows += [
        [1, "never sound", *[NAN] * 9, timestamp_at_hour(0)],
        [999, "alone", *[0.1] * 9, timestamp_at_hour(0)],
    ]
    return rows + rng.choices(rows, k=20) + [rows[0]] * 60


def _make_train_scores(rng: random.Random) -> list:
    rows = [
        [item_id, model, *_random_scores(rng, unsound=0.05)]
        for model in MODELS
        for item_id in [*IDS, 99]
    ]
    return [*rows, *rng.choices(rows, k=20), [1, "never sound", *[None] * 9]]


def _to_numbered_rows(entries_by_name: dict[str, list[str]]) -> list:
    return [
        (name, *entry)
        for name, entries in entries_by_name.items()
        for entry in enumerate(entries, 1)
    ]


def _make_count_files() -> dict[str, list[str]]:
    header = ",".join(["id", *_COUNT_FIELDS])
    row_suffix = ",0" * (N_FEATURES - 1)
    first_counts = ["1", ' "02" ', "", "-1", "1.5", "9" * 18, "9" * 19, "1 2", "٣"]
    return {
        "labelled.csv": [
            f'\N{ZERO WIDTH NO-BREAK SPACE}{header},"target"\r',
            *[f"7,{count}{row_suffix},Class_1\r" for count in first_counts],
            *[f"8,1{row_suffix},{target}" for target in ("", ' "odd label" ', "a,b")],
            f"1e3,1{row_suffix},Class_1",
            ' ""\r',
        ],
        "plain/part.csv": [
            header,
            f"007,3{row_suffix}",
            f"7,3{row_suffix}",
            header,
            "",
            "5,1",
        ],
        "no_header.csv": [f"1,1{row_suffix}", f"2,1{row_suffix}"],
        "upper.csv": [header.upper(), f"1,1{row_suffix}"],
    }


def _make_score_files() -> dict[str, list[str]]:
    header = ",".join(["id", *CLASSES])
    row_suffix = ",0.1,0.2,0,0,0,0,0,0.05"
    first_scores = [
        ".5",
        "5.",
        "+1E-3",
        ' "-2" ',
        "NA",
        "nan",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        ".",
        "",
    ]
    lines = [
        f"{item_id},{score}{row_suffix}" for item_id, score in enumerate(first_scores)
    ]
    return {
        "a/1.csv": [header, *lines, "", f"3{row_suffix}"],
        "a/2.csv": [header, lines[0]],
        "deep/b/1.csv": [",".join(["", *reversed(CLASSES)]) + "\r", *lines],
        "top.csv": [header, *lines[:3], f"50,1{row_suffix}"],
        "c/notes.txt": [header, *lines],
        "d/1.csv": [header.replace("Class_9", "Class_8"), *lines],
    }


def _make_network_layers(rng: random.Random) -> tuple[dict, list]:
    architectures = {
        "Deep one": [(4, "relu", None), (3, "steep_sigmoid", 2.5), (9, "linear", None)],
        "flat": [(9, "softmax", None)],
        "small": [(2, "sigmoid", None), (9, "sigmoid", None)],
    }
    rows = []
    for name, layers in architectures.items():
        n_in = N_FEATURES
        for layer_no, (n_out, activation, slope) in enumerate(layers, 1):
            weights = [rng.gauss(0, 1) for _ in range(n_in * n_out)]
            bias = None if layer_no == 2 else [rng.gauss(0, 1) for _ in range(n_out)]
            rows.append((name, layer_no, n_in, n_out, activation, slope, weights, bias))
            n_in = n_out
    columns = {
        "network": pa.string(),
        **dict.fromkeys(["layer", "n_in", "n_out"], pa.int32()),
    }
    columns |= {"activation": pa.string(), "slope": pa.float64()}
    return columns | dict.fromkeys(["weights", "bias"], pa.list_(pa.float64())), rows
