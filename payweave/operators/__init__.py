"""DataFrame operators of the payroll service, grouped by concern."""
