"""Key columns and reserved values shared by all jobs."""

# Uniquely identifies a table or view in the metastore.
OBJECT_KEY = ["table_catalog", "table_schema", "table_name"]
# The part of that key that a replica shares with its source.
TABLE = ["table_schema", "table_name"]

# Reserved values in metastore relations and responses.
INFORMATION_SCHEMA = "information_schema"
DEFAULT_SCHEMA = "default"
FOREIGN_FORMAT = "UNITY_CATALOG"
SYSTEM_GRANTOR = "System user"
NOT_INHERITED = "NONE"
PERMISSION_DENIED = "PERMISSION_DENIED"

# Sentinel values in a backup: for a missing string, and for the location of a table whose lookup failed.
PLACEHOLDER = "None"
LOOKUP_FAILED = "ERROR"

# Maximum number of times a restore retries a failed CREATE TABLE.
RETRIES = 4
