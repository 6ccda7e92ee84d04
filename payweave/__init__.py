"""payweave: payroll analytics and data processing on Apache Spark.

The library turns the tables of a multi-company payroll service (companies,
users, employees, the payment ledger, its change log, the request log,
exchange-rate payloads and settings) into DataFrame jobs: admission of
payments, ledger search and reports, settlement, duplicate-salary audit and
repair, currency conversion and master-data upkeep, plus Structured
Streaming versions of the continuous jobs.

Every operator is a function from DataFrames to DataFrames. Jobs in
``payweave.plans`` read tables from a folder, run the operators and write
results; they are what a scheduler calls.
"""

__version__ = "0.1.0"
