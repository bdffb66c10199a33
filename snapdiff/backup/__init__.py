"""Back up and validate catalog metadata and object definitions."""
