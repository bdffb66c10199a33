"""Detect metadata drift between a restored catalog and its source."""
