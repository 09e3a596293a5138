"""Models trained on historical claims and their review decisions."""
