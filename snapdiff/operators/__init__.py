"""Generic, catalog-agnostic DataFrame transformations."""
