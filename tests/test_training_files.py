"""Feature and label files that are tied by row position only."""

from __future__ import annotations

import pytest

from changecast.config import RAW_METRICS
from changecast.plans import cleaning
from changecast.plans.cleaning import load_training_files
from changecast.sources.tables import write_table

SPLIT = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def files(tmp_path):
    """Two feature files and one label file of 300 rows; some values and labels are unusable."""
    values = [[str(i), "1.5", "-2", "3e1", "0", "7"] for i in range(300)]
    labels = [str(i % 2) for i in range(300)]
    values[3][1], values[4][2], values[5][0], values[6][5] = "", "NaN", "many", "Infinity"
    labels[7], labels[8], labels[9], labels[150] = '""', "true", "1.0", ""
    for name, part in (("x/a.csv", values[:140]), ("x/b.csv", values[140:])):
        (tmp_path / "x").mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join([",".join(RAW_METRICS), *map(",".join, part)]) + "\n")
    (tmp_path / "y.csv").write_text("\n".join(["will_change", *labels]) + "\n")
    return tmp_path


@pytest.mark.parametrize("size", ["128m", "300"])
def test_rows_are_tied_by_position_however_files_are_split(spark, files, size):
    before = spark.conf.get(SPLIT)
    spark.conf.set(SPLIT, size)
    try:
        found = sorted(load_training_files(spark, str(files / "x"), str(files / "y.csv"), str(files / "out")).collect())
    finally:
        spark.conf.set(SPLIT, before)
    kept = [i for i in range(300) if i not in (3, 4, 5, 6, 7, 8, 150)]
    assert [tuple(row) for row in found] == [(i, float(i), 1.5, -2.0, 30.0, 0.0, 7.0, i % 2) for i in kept]
    aside = spark.read.parquet(str(files / "out" / "unreadable_labels")).collect()
    assert {row.position: row.label for row in aside} == {7: None, 8: "true", 150: None}


def test_lines_are_parsed_once_for_both_tables(spark, files, monkeypatch):
    plans = []

    def write(df, path):
        plans.append(df._jdf.queryExecution().withCachedData().toString())
        write_table(df, path)

    monkeypatch.setattr(cleaning, "write_table", write)
    assert load_training_files(spark, str(files / "x"), str(files / "y.csv")).count() == 293
    assert len(plans) == 2
    for plan in plans:
        above, kept, _ = plan.partition("InMemoryRelation")
        assert kept and "from_csv" not in above


def test_files_of_different_length_fail(spark, files):
    (files / "y.csv").write_text("will_change\n1\n0\n")
    with pytest.raises(ValueError, match="300 rows of features and 2 labels"):
        load_training_files(spark, str(files / "x"), str(files / "y.csv"))
