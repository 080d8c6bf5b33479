"""Shared fixtures: the Spark session, a per-test output folder and a small training dataset."""

import numpy as np
import pytest

from scoreloom.jobs.inputs import TrainingData
from scoreloom.session import create_local_session
from scoreloom.sources.folders import Folder
from tests.support import THREE_CLASSES, count_table, score_table

# Test jobs are too short to benefit from the optimising JIT compiler or a large heap.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:MetaspaceSize=512m",
    "-Xmn384m",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[8,2]",
        # Split small tables into two partitions rather than one per core.
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    return create_local_session(memory="4g", settings=settings)


@pytest.fixture
def out(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def data(spark):
    """Build a dataset with three classes, six features and a few invalid rows.

    Each class has higher counts in two of the features. Test items 1 to 30 have the same counts as
    the training items with those ids. The template omits test item 30 and includes an id that has
    no counts.
    """
    rng = np.random.default_rng(0)
    class_codes = np.arange(240) % 3
    counts = rng.poisson(0.5 + 5 * (np.arange(6) // 2 == class_codes[:, None])).tolist()
    train_rows = [
        (item_id, row, THREE_CLASSES[code])
        for item_id, (row, code) in enumerate(zip(counts, class_codes), 1)
    ]
    train_rows += [
        (2**40, [0, 0, 0, 0, 0, 0], "Class_1"),
        (901, [1, None, 0, 0, 0, 0], "Class_1"),
        (902, [1, -1, 0, 0, 0, 0], "Class_2"),
        (903, [1, 1, 0, 0, 0, 0], "class_1"),
        (904, [1, 1, 0, 0, 0, 0], None),
    ]
    test_rows = [*enumerate(counts[:30], 1), (31, [None, 0, 0, 0, 0, 0])]
    template_rows = [(item_id, [0.0] * 3) for item_id in [*range(1, 30), 31, 77]]
    return TrainingData(
        count_table(spark, train_rows),
        THREE_CLASSES,
        count_table(spark, test_rows),
        score_table(spark, template_rows),
    )
