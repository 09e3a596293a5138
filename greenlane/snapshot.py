"""The default as-of timestamp for queries.

Pinning it makes analyses reproducible. Scheduled jobs never use it: they take their run date
and run time as arguments, which the CLI defaults to the current date and time.
"""

from datetime import UTC, datetime

SNAPSHOT_TIME = datetime(2024, 1, 29, 23, 5, 9, tzinfo=UTC)
SNAPSHOT_DATE = SNAPSHOT_TIME.date()
