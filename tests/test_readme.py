"""Test that the README stays in sync with the library."""

import re
from pathlib import Path

from tallyflow.plans.catalog import jobs

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_listed():
    assert [name for name in jobs() if f"`{name}`" not in README] == []


def test_python_example_runs(spark, awkward, tmp_path):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    namespace = {"spark": spark}
    exec(
        example.replace("/data/landing", awkward).replace("/data/store", str(tmp_path)),
        namespace,
    )
    assert not namespace["chart"].isEmpty()
