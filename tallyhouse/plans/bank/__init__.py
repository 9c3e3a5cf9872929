"""Multi-currency banking jobs: transfers, payroll, audit logging, reports and anti-money-laundering (AML) review."""
