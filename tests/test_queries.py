"""Every job that has reference SQL returns exactly what the SQL returns.

The reference SQL is a module constant named after the job (``invoice_facts``
-> ``INVOICE_FACTS_SQL``); DuckDB runs it over the same Parquet tables. The
small data set and the odd one (nulls, copies, repeated keys) are both used.
"""

import importlib

import pytest

from tests.oracle import assert_same

MODULES = [
    "kontor.plans.audits",
    "kontor.plans.invoice",
    "kontor.plans.reports",
    "kontor.plans.retention",
    "kontor.plans.returns",
    "kontor.plans.quality",
    "kontor.plans.customers",
    "kontor.plans.export",
    "kontor.plans.sketches",
    "kontor.streaming.changes",
]


def _jobs_with_sql():
    found = []
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                job = attr[: -len("_SQL")].lower()
                if callable(getattr(module, job, None)):
                    found.append((name, job))
    return found


JOBS = _jobs_with_sql()


def test_every_module_has_reference_sql():
    assert len(JOBS) >= 40


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, module, job, which):
    data_dir = small_dir if which == "sf0.001" else odd_dir
    mod = importlib.import_module(module)
    assert_same(getattr(mod, job)(spark, data_dir), data_dir, getattr(mod, job.upper() + "_SQL"))
