"""Text files as line tables: positions, splits, and a report straight from text."""

import re

import pytest

from scour.__main__ import main
from tests.conftest import as_multiset


@pytest.fixture
def small_splits(spark):
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_report_from_text_files(spark, tmp_path):
    (tmp_path / "skills.txt").write_text("Spark,Java\nspark\n", encoding="utf-8")
    out = str(tmp_path / "out")
    assert main(["run", "skill_frequency", "--text", f"skill_list_lines={tmp_path / 'skills.txt'}", "--output", out]) == 0
    assert as_multiset(spark.read.parquet(out).collect()) == [("java", 1), ("spark", 2)]


def test_adding_on_the_command_line(spark, tmp_path):
    (tmp_path / "skills.txt").write_text("Spark\n", encoding="utf-8")
    table, record = str(tmp_path / "skill_list_lines.parquet"), str(tmp_path / "loaded")
    for _ in range(2):
        assert main(["load", str(tmp_path / "skills.txt"), "--table", table, "--record", record]) == 0
    assert spark.read.parquet(table).count() == 1
