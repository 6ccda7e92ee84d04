"""Plan shape: filters reach the scan, batch jobs stay in the JVM."""

import contextlib
import io

import pytest

from payweave.plans import admission, quality, reports


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_month_filter_reaches_the_scan(spark, sf):
    plan = _plan(reports.search_ledger(spark, sf))
    assert "GreaterThanOrEqual(date" in plan and "LessThan(date" in plan


def test_pending_filter_reaches_the_scan(spark, sf):
    plan = _plan(reports.due_payments(spark, sf))
    assert "EqualTo(status,pending)" in plan


@pytest.mark.parametrize("job", [admission.admit_payment_requests, quality.repair_salaries_latest,
                                 reports.payroll_by_company_month])
def test_batch_jobs_run_no_python(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
