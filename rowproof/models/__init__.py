"""Statistical estimates and trained models for data quality issues that fixed rules cannot detect."""
