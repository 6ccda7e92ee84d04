"""Default job parameters: the reporting date and the company in scope."""

import datetime as dt

# Cut-off date of reports and settlement runs.
AS_OF = dt.date(2026, 12, 31)
# Company whose ledger the scoped reports cover by default.
COMPANY_ID = 1
# Clock used for timestamps written by jobs (created_at, updated_at).
NOW = dt.datetime(2027, 1, 1, 0, 0, 0)
# Month of payroll runs, and the last one in which salaries are looked for.
PAYROLL_MONTH = "2026-12"
