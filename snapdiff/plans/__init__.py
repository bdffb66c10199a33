"""Scripts that restore, repair or drop a catalog. A script is a DataFrame with one SQL statement per row."""
