"""Data quality checks for source issues that silently affect which claims are reported."""
