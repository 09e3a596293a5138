"""Greenlane: rule-based screening of medical-leave claims on Apache Spark."""
