"""Execute restores, read their logs, and analyze run history."""
