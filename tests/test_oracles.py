"""Every job with a SQL statement of its result matches DuckDB running that statement."""

from __future__ import annotations

import os

import pytest

from clickpath.plans import analytics, cleaning, clusters, discovery, paths, reports, scoring, storage, upkeep
from tests.compare import assert_same, duck

MODULES = [reports, cleaning, paths, clusters, scoring, analytics, storage, discovery, upkeep]

# Jobs whose output is a side effect checked elsewhere (merge needs a writable target).
SKIP = {"merge_segment_export"}


def _jobs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            job = name[: -len("_SQL")].lower()
            if job in SKIP or not callable(getattr(mod, job, None)):
                continue
            out.append(pytest.param(mod, job, id=job))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, tables_root):
    path = os.path.join(tables_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("mod,job", _jobs())
def test_job_matches_sql(spark, dataset, mod, job):
    path, con = dataset
    df = getattr(mod, job)(spark, path)
    assert_same(df, con, getattr(mod, job.upper() + "_SQL"))
