"""Data quality checks on staged order lines, for issues that would fail a load or distort its metrics."""
