"""Data quality checks, monitors and audits."""
