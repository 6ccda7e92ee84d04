"""Jobs: read the payroll tables from a source, run operators, return or write results.

Each job takes ``(spark, source, **parameters)``; ``source`` is the folder (or
JDBC URL) holding the tables. Parameters default to the values in
``payweave.plans.defaults``.
"""
