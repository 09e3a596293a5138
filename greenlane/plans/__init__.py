"""The sixteen eligibility rules, the report of eligible claims, and diagnostics for both."""
