"""Every job that has a DuckDB statement returns the same rows as that statement, on the sample tables and on the
table copy with nulls, repeats and dirty values."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import lines, modelling, quality, versions
from tests.compare import assert_same, duck

MODULES = [quality, lines, modelling, versions]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in sorted(vars(m)) if name.endswith("_SQL")]
FOLDERS = ["sf0.01", "odd"]


def _folder(data_root: str, which: str) -> str:
    if which == "odd":
        return os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(
            os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    return os.path.join(data_root, which)


@pytest.mark.parametrize("which", FOLDERS)
@pytest.mark.parametrize("module,job", CASES, ids=[job for _, job in CASES])
def test_job_matches_sql(spark, data_root, module, job, which):
    folder = _folder(data_root, which)
    if not os.path.isdir(folder):
        pytest.skip(f"no table folder {which}")
    sql = getattr(module, job.upper() + "_SQL")
    df = getattr(module, job)(spark, folder)
    expected = duck(folder).execute(sql)
    cols = [d[0] for d in expected.description]
    assert df.columns == cols
    assert_same(df.collect(), expected.fetchall(), cols, tol=1e-6)
