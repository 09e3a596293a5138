"""Batch jobs that publish reports and maintain stored tables. All are safe to rerun."""
