"""Readers for metastore relations and writers for job output."""
