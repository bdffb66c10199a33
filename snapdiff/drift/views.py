"""Detect view drift, distinguishing definition changes from reformatting and catalog retargeting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace, sha2

from snapdiff.functions.definitions import plain_form
from snapdiff.functions.predicates import in_user_schema
from snapdiff.model import TABLE
from snapdiff.operators.joins import join_old_and_new
from snapdiff.sources.metastore import Catalog


def view_drift(source: Catalog, replica: Catalog) -> DataFrame:
    """Return each view's drift `status` and whether its replica still reads the source catalog (`reads_source`)."""

    def hash_view_definitions(catalog: Catalog) -> DataFrame:
        # Inspect and hash the definitions before the join to avoid shuffling the full SQL text.
        views = catalog.views.filter(in_user_schema()).withColumn(
            "plain", plain_form(col("view_definition"))
        )
        normalized_sql = replace(
            "plain", lit(f"{replica.name.lower()}."), lit(f"{source.name.lower()}.")
        )
        return views.select(
            *TABLE,
            sha2("view_definition", 256).alias("exact"),
            sha2(normalized_sql, 256).alias("neutral"),
            col("plain").contains(f" {source.name.lower()}.").alias("reads_source"),
        )

    return join_old_and_new(
        hash_view_definitions(source), hash_view_definitions(replica), TABLE
    ).selectExpr(
        *TABLE,
        """CASE WHEN new IS NULL THEN 'MISSING'
                WHEN old IS NULL THEN 'UNEXPECTED'
                WHEN old.exact IS NULL OR new.exact IS NULL THEN 'UNKNOWN'
                WHEN old.exact = new.exact THEN 'IDENTICAL'
                WHEN old.neutral = new.neutral THEN 'COSMETIC'
                ELSE 'CHANGED' END AS status""",
        "new.reads_source",
    )
