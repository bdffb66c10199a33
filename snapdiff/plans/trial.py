"""Set up a small catalog for testing backup and restore."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from snapdiff.functions.statements import grant, set_owner, text
from snapdiff.plans.script import Target, save_script
from snapdiff.sources.database import quote_qualified_name

TEST_TABLE = "test_external_table"
_COLUMNS = "id BIGINT, name STRING, age INT, year INT, month INT"


def build_governance_script(
    spark: SparkSession, catalog: str, schema: str, owner: str
) -> DataFrame:
    """Build statements that create the catalog, set its owner, and grant the owner all privileges at each level."""
    target = Target(catalog)
    steps = spark.sql(
        "SELECT *, :schema AS schema_name, :table AS table_name FROM VALUES "
        "(1, 'CATALOG'), (2, 'CATALOG'), (3, 'CATALOG'), (4, 'SCHEMA'), (5, 'TABLE') AS steps(step, object_type)",
        args={"schema": schema, "table": TEST_TABLE},
    )
    statement = (
        when(col("step") == 1, text("CREATE CATALOG IF NOT EXISTS ", target.sql_name()))
        .when(col("step") == 2, set_owner("CATALOG", target.sql_name(), owner))
        .otherwise(
            grant("ALL PRIVILEGES", col("object_type"), target.sql_name(), owner)
        )
    )
    return steps.select("step", target.object_name(), statement.alias("statement"))


def _location_clause(path: str) -> str:
    return "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def prepare_trial_catalog(
    df: DataFrame, catalog: str, location: str, owner: str, schema: str = "test_schema"
) -> DataFrame:
    """Register a partitioned external table under `location`, append `df` to it by column name, and return it.

    `catalog` must be configured in the session. Spark SQL cannot create catalogs, set owners or grant privileges,
    so those statements are written to `location/script` to be run with the catalog's own SQL client.
    """
    spark = df.sparkSession
    table = quote_qualified_name(catalog, schema, TEST_TABLE)
    save_script(
        build_governance_script(spark, catalog, schema, owner), f"{location}/script"
    )
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_qualified_name(catalog, schema)} {_location_clause(f'{location}/managed')}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_COLUMNS}) USING parquet PARTITIONED BY (year, month) "
        + _location_clause(f"{location}/{TEST_TABLE}")
    )
    df.select(spark.table(table).columns).hint(
        "rebalance", "year", "month"
    ).write.insertInto(table)
    return spark.table(table)
