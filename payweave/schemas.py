"""Explicit schemas of the payroll tables and of the derived rate table.

Money is whole CFA francs (XOF) in ``bigint`` and US dollars in
``decimal(12,2)``; timestamps are UTC instants.
"""

from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

USD = DecimalType(12, 2)
USD_SUM = DecimalType(22, 2)


def _fields(*spec):
    return StructType([StructField(name, kind, True) for name, kind in spec])


COMPANIES = _fields(("id", LongType()), ("name", StringType()), ("address", StringType()),
                    ("email", StringType()), ("phone", StringType()),
                    ("created_at", TimestampType()), ("updated_at", TimestampType()))

USERS = _fields(("id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
                ("email", StringType()), ("phone", StringType()), ("company_id", LongType()),
                ("created_at", TimestampType()), ("updated_at", TimestampType()))

EMPLOYEES = _fields(("id", LongType()), ("company_id", LongType()), ("name", StringType()),
                    ("email", StringType()), ("phone", StringType()), ("position", StringType()),
                    ("contract", StringType()), ("salary_cfa", LongType()), ("salary_usd", USD),
                    ("start_date", DateType()), ("created_at", TimestampType()),
                    ("updated_at", TimestampType()))

PAYMENTS = _fields(("id", LongType()), ("employee_id", LongType()), ("amount_cfa", LongType()),
                   ("amount_usd", USD), ("date", DateType()), ("status", StringType()),
                   ("reference", StringType()), ("type", StringType()),
                   ("payment_month", StringType()), ("salary_month", StringType()),
                   ("created_at", TimestampType()), ("updated_at", TimestampType()))

PAYMENT_CHANGES = _fields(("change_id", LongType()), ("op", StringType()),
                          ("committed_at", TimestampType()), ("payment_id", LongType()),
                          ("employee_id", LongType()), ("amount_cfa", LongType()),
                          ("amount_usd", USD), ("date", DateType()), ("status", StringType()),
                          ("reference", StringType()), ("type", StringType()))

API_REQUESTS = _fields(("seq", LongType()), ("received_at", TimestampType()),
                       ("user_id", LongType()), ("company_id", LongType()),
                       ("method", StringType()), ("path", StringType()),
                       ("query", StringType()), ("body", StringType()))

FX_RATE_PAYLOADS = _fields(("base", StringType()), ("fetched_at", TimestampType()),
                           ("status_code", IntegerType()), ("payload", StringType()))

APP_SETTINGS = _fields(("key", StringType()), ("value", StringType()),
                       ("updated_at", TimestampType()))

FX_RATES = _fields(("base", StringType()), ("fetched_at", TimestampType()),
                   ("quote", StringType()), ("rate", DoubleType()))

TABLES = {
    "companies": COMPANIES,
    "users": USERS,
    "employees": EMPLOYEES,
    "payments": PAYMENTS,
    "payment_changes": PAYMENT_CHANGES,
    "api_requests": API_REQUESTS,
    "fx_rate_payloads": FX_RATE_PAYLOADS,
    "app_settings": APP_SETTINGS,
}

# Columns whose equal values mark copies of one row in the raw exports.
COPY_KEYS = {
    "payments": ["id"],
    "payment_changes": ["change_id"],
    "api_requests": ["seq"],
}

LEDGER_COLUMNS = [f.name for f in PAYMENTS.fields]

# Allowed values of the enumerated columns.
PAYMENT_STATUSES = ["paid", "pending", "processing"]
PAYMENT_TYPES = ["salary", "bonus", "overtime", "custom"]
CONTRACTS = ["CDI", "CDD", "Stage"]
