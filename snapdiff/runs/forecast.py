"""Predict table creation failures and durations from the statement log.

Features come only from the source catalog, so a table can be scored before it has ever been restored. Models are
trained on tables created before a cutoff time; newer tables with a logged outcome form the holdout set.
"""

import warnings
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
)

from snapdiff.backup.captures import external_tables, restorable_tables
from snapdiff.dependencies.links import as_node, foreign_key_edges
from snapdiff.functions.definitions import detect_rewrite_hazards
from snapdiff.functions.locations import storage_root
from snapdiff.functions.values import timestamp_ntz_literal
from snapdiff.model import OBJECT_KEY, TABLE
from snapdiff.operators.joins import flag_present
from snapdiff.runs.log import SEND_ORDER, filter_create_statements
from snapdiff.scratch import materialize, new_folder
from snapdiff.sources.metastore import Catalog

# Fallback duration when there is no training data.
_DEFAULT_MS = 1000.0
# Cap log-scale predictions at about the largest duration that can be recorded, so that they stay finite.
_MAX_LOG_MS = 44.0


class InsufficientTrainingDataWarning(UserWarning):
    """The log has too little training data, so every table gets the same fallback prediction."""


def _with_fallback_prediction(
    tables: DataFrame, output_col: str, value: float, reason: str
) -> DataFrame:
    warnings.warn(
        f"{reason}; {output_col} is a guess of {value:g} for every table",
        InsufficientTrainingDataWarning,
        stacklevel=3,
    )
    return tables.withColumns({output_col: lit(value), "learned": lit(False)})


def _extract_layout_features(source: Catalog) -> DataFrame:
    """Extract each table's format, column count and partition column count as features."""
    column_counts = count("*").alias("n"), count("partition_index").alias(
        "n_partitions"
    )
    layouts = source.columns.groupBy(TABLE).agg(*column_counts)
    return source.tables.join(layouts, TABLE, "left").selectExpr(
        *TABLE,
        "created",
        "data_source_format",
        "ln(n) AS log_width",
        "n IS NULL AS no_columns",
        "n_partitions",
    )


def _extract_definition_features(source: Catalog) -> DataFrame:
    """Extract each external table's storage bucket, DDL rewrite hazards and foreign key target features."""
    hazards = detect_rewrite_hazards(col("ddl"), source.name)
    tables = external_tables(source).select(
        *OBJECT_KEY,
        "captured",
        storage_root(col("storage_sub_directory")).alias("root"),
        arrays_overlap(hazards, lit(["DOUBLED_CLAUSE", "EARLY_CUT"])).alias(
            "breaks_syntax"
        ),
        array_join(hazards, ",").alias("hazards"),
    )
    tables = materialize(tables, "external-tables")
    edges = foreign_key_edges(source.constraints, keep_dangling=True).filter(
        "NOT node <=> target"
    )
    restorable = tables.filter("captured").select(as_node().alias("target"))
    targets = flag_present(edges, restorable, ["target"], "restorable")
    targets = flag_present(
        targets, edges.selectExpr("node AS target").distinct(), ["target"], "has_keys"
    )
    foreign_key_features = targets.groupBy("node.table_schema", "node.table_name").agg(
        expr("log1p(count(*)) AS log_keys"),
        expr("any(target IS NULL) AS key_leaves_catalog"),
        expr("any(target IS NOT NULL AND NOT restorable) AS needs_lost_table"),
        expr("any(has_keys) AS needs_chain"),
    )
    return tables.drop("table_catalog", "captured").join(
        foreign_key_features, TABLE, "left"
    )


def _with_features(
    tables: DataFrame, categorical_cols: Sequence[str], slots: int
) -> DataFrame:
    """Assemble all feature columns into a `features` vector, filling numeric nulls with 0.

    Categorical columns are hashed into `slots` features, so the model stays small regardless of the number of
    storage buckets.
    """
    numeric_cols = [
        name
        for name in tables.columns
        if name not in (*TABLE, "created", "outcome", *categorical_cols)
    ]
    tables = tables.withColumns(
        {name: expr(f"coalesce(double({name}), 0)") for name in numeric_cols}
    )
    hasher = FeatureHasher(
        numFeatures=slots, inputCols=list(categorical_cols), outputCol="categories"
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(materialize(tables, "predictors")))


def _select_training_set(tables: DataFrame, train_before: datetime) -> DataFrame:
    return tables.filter(
        isnotnull("outcome") & (col("created") < timestamp_ntz_literal(train_before))
    )


def _select_holdout_set(tables: DataFrame, train_before: datetime) -> DataFrame:
    return tables.filter(
        isnotnull("outcome") & (col("created") >= timestamp_ntz_literal(train_before))
    )


def score_risks(source: Catalog, log: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the probability (`risk`) that each table's first creation attempt fails.

    `outcome` is whether the most recently logged first attempt failed.
    """
    first_attempts = filter_create_statements(log).filter("attempt = 0")
    outcomes = first_attempts.groupBy(TABLE).agg(
        expr(f"max_by(error IS NOT NULL, {SEND_ORDER}) AS outcome")
    )
    tables = _extract_layout_features(source).join(
        _extract_definition_features(source), TABLE, "left"
    )
    tables = _with_features(
        tables.join(outcomes, TABLE, "left"),
        ["data_source_format", "root", "hazards"],
        slots=4096,
    )
    train_df = _select_training_set(tables, train_before).withColumn(
        "label", col("outcome").cast("double")
    )
    total, failures = train_df.agg(count("*"), count_if("outcome")).first()
    if failures in (0, total):
        return _with_fallback_prediction(
            tables,
            "risk",
            (failures + 1) / (total + 2),
            f"{failures} of {total} creations failed",
        )
    # A newly fitted model references the session, which is not always serializable; a reloaded model does not.
    model_path = new_folder(source.spark, "risk-model")
    LogisticRegression(maxIter=20, regParam=0.02, tol=1e-4).fit(train_df).save(
        model_path
    )
    scored = LogisticRegressionModel.load(model_path).transform(tables)
    return scored.withColumns(
        {"risk": vector_to_array(col("probability"))[1], "learned": lit(True)}
    )


def score_durations(
    source: Catalog, log: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict each table's creation duration (`predicted_ms`); `outcome` is its latest successful one."""
    timed_creates = filter_create_statements(log).filter(
        "error IS NULL AND duration_ms > 0"
    )
    outcomes = timed_creates.groupBy(TABLE).agg(
        expr(f"max_by(duration_ms, {SEND_ORDER}) AS outcome")
    )
    tables = _with_features(
        _extract_layout_features(source).join(outcomes, TABLE, "left"),
        ["data_source_format"],
        slots=256,
    )
    train_df = _select_training_set(tables, train_before)
    if train_df.isEmpty():
        return _with_fallback_prediction(
            tables, "predicted_ms", _DEFAULT_MS, "no creation was timed"
        )
    # Column count, format and partitioning affect the duration multiplicatively, so fit a log-linear model.
    model = LinearRegression(solver="normal", regParam=0.001).fit(
        train_df.withColumn("label", F.log("outcome"))
    )
    predicted_ms = expr(f"exp(greatest(0, least(prediction, {_MAX_LOG_MS})))")
    return model.transform(tables).withColumns(
        {"predicted_ms": predicted_ms, "learned": lit(True)}
    )


def failure_risk(source: Catalog, log: DataFrame, train_before: datetime) -> DataFrame:
    """Return the holdout tables with their `risk` and whether their most recent first attempt `failed`."""
    scored = _select_holdout_set(score_risks(source, log, train_before), train_before)
    return scored.selectExpr(*TABLE, "outcome AS failed", "risk")


def duration_forecast(
    source: Catalog, log: DataFrame, train_before: datetime
) -> DataFrame:
    """Return the holdout tables with their `predicted_ms` and the `actual_ms` of their latest creation."""
    scored = _select_holdout_set(
        score_durations(source, log, train_before), train_before
    )
    return scored.selectExpr(*TABLE, "outcome AS actual_ms", "predicted_ms")


def recovery_estimate(
    source: Catalog, log: DataFrame, train_before: datetime = datetime.max
) -> DataFrame:
    """Estimate failures and duration for the first pass of a restore, per schema and in total (null schema).

    `expected_ms` assumes a single connection; concurrent connections split that time. `is_guess` is true if
    either estimate used a fallback because of insufficient training data.
    """
    risks = score_risks(source, log, train_before).selectExpr(
        *TABLE, "risk", "learned AS risk_learned"
    )
    durations = score_durations(source, log, train_before).select(
        *TABLE, "predicted_ms", "learned"
    )
    return (
        restorable_tables(source)
        .select(TABLE)
        .join(risks, TABLE)
        .join(durations, TABLE)
        .rollup(col("table_schema"))
        .agg(
            count("*").alias("n_tables"),
            F.sum("risk").alias("expected_failures"),
            F.sum("predicted_ms").alias("expected_ms"),
            expr("NOT every(learned AND risk_learned) AS is_guess"),
        )
    )
