"""Read-only data quality checks that report rule violations and anomalies."""
