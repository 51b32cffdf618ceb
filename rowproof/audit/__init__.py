"""Post-load audits: reconciliation, SQL checks and drill-down queries."""
