"""Data quality reports for dashboards and root cause analysis."""
