"""Analytics on absences, coverage, doctors, reviews and the upstream model."""
