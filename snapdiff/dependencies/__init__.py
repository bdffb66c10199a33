"""Dependency graph of foreign keys and view references, used to plan catalog restores and teardowns."""
