"""DuckDB statement of the rows the daily refresh stores for the default as_of."""

from costlens.operators.reports_sql import ACCOUNT_REPORT, RESOURCE_REPORT

REFRESH_TREND_REPORTS = f"""
SELECT DATE '2024-03-10' AS as_of_date, 'account' AS report, * FROM ({ACCOUNT_REPORT}) a
UNION ALL
SELECT DATE '2024-03-10' AS as_of_date, 'resource' AS report, * FROM ({RESOURCE_REPORT}) r
"""
