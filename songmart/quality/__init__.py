"""Source data quality checks: completeness, length, referential integrity and reconciliation."""
