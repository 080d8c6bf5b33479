"""Reading delivered files. All contents, including the damaged lines, are made up for the tests."""

from pathlib import Path

import pytest

from scoreloom.jobs import blend
from scoreloom.sources.tables import read_counts
from tests.support import collect_sorted_tuples

HEADER = "id,Class_1,Class_2,Class_3\n"


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def collect_quarantine_reasons(quarantine_df):
    return {
        (Path(row.path).name, row.line_no): row.reason
        for row in quarantine_df.collect()
    }


@pytest.mark.parametrize("second", ["id,b,a\n2,1,0\n", "id,a,b\n2,x,0\n"])
def test_strict_reader_rejects_reordered_columns_and_malformed_values(
    spark, tmp_path, second
):
    input_dir = write_files(
        tmp_path / "in", {"1.csv": "id,a,b\n1,0,1\n", "2.csv": second}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_counts(spark, input_dir, labelled=False).collect()
