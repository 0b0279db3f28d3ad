"""Loads of rows whose release dates are repaired first."""

import pytest

from marquee import jobs


@pytest.mark.parametrize("job", ["load_dated_star", "raw_export_to_dashboards"])
def test_dates_are_repaired_before_the_load_reads_its_rows(spark, small_dir, monkeypatch, job):
    plans = []
    load = jobs.load_star

    def watched(warehouse, rows, run_id):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return load(warehouse, rows, run_id)

    monkeypatch.setattr(jobs, "load_star", watched)
    assert getattr(jobs, job)(spark, small_dir).count() > 0
    assert len(plans) == 1 and "lambda" not in plans[0]
