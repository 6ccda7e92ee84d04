import pytest

from payweave.plans import ledger_updates
from payweave.plans import reports as jobs
from tests.compare import assert_same

CASES = [
    (jobs.payment_status_report, jobs.PAYMENT_STATUS_REPORT_SQL),
    (jobs.payment_status_by_month, jobs.PAYMENT_STATUS_BY_MONTH_SQL),
    (jobs.payment_totals, jobs.PAYMENT_TOTALS_SQL),
    (jobs.due_payments, jobs.DUE_PAYMENTS_SQL),
    (jobs.overdue_payments, jobs.OVERDUE_PAYMENTS_SQL),
    (jobs.upcoming_payments, jobs.UPCOMING_PAYMENTS_SQL),
    (jobs.search_ledger, jobs.SEARCH_LEDGER_SQL),
    (jobs.enrich_payments, jobs.ENRICH_PAYMENTS_SQL),
    (jobs.filter_months, jobs.FILTER_MONTHS_SQL),
    (jobs.search_payments, jobs.SEARCH_PAYMENTS_SQL),
    (jobs.list_employees, jobs.LIST_EMPLOYEES_SQL),
    (ledger_updates.settlement_trigger_counts, ledger_updates.SETTLEMENT_TRIGGER_COUNTS_SQL),
    (jobs.payroll_by_company_month, jobs.PAYROLL_BY_COMPANY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)
