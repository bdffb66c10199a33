"""Predefined restore run reports over a metastore folder. Reports that write data use a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from snapdiff.runs import causes, forecast, log
from snapdiff.scratch import new_folder
from snapdiff.settings import DEFAULTS, Settings
from snapdiff.sources.metastore import Metastore


def restore_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize counts, failures and durations per run, statement type and attempt.

    Shows whether retries are still effective and where time is spent. Log rows are deduplicated.
    """
    return log.summarize_runs(Metastore(spark, data_dir).log)


def error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count error message patterns across all runs.

    Names and numbers are masked to group thousands of messages into a few causes.
    """
    return log.count_error_patterns(Metastore(spark, data_dir).log)


def restore_root_causes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each table whose latest creation failed to the missing table at the root of its foreign key chain.

    One failure can cascade to many tables; grouping by root cause shows what to fix first.
    """
    source, replica = settings.open_both(spark, data_dir)
    return causes.find_root_causes(source, replica.log)


def restore_failure_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability that each holdout table fails on its first creation attempt.

    The model is trained on older tables only, so each `risk` can be evaluated against the actual outcome.
    """
    source, replica = settings.open_both(spark, data_dir)
    return forecast.failure_risk(source, replica.log, settings.train_before)


def restore_duration_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict how long each holdout table takes to create.

    The model is trained on older tables only, so each forecast can be evaluated against the actual duration.
    """
    source, replica = settings.open_both(spark, data_dir)
    return forecast.duration_forecast(source, replica.log, settings.train_before)


def recovery_estimate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate restore failures and duration per schema, using models trained on all logged runs.

    The estimate includes tables not yet attempted, so it can be checked against a recovery time objective.
    """
    source, replica = settings.open_both(spark, data_dir)
    return forecast.recovery_estimate(source, replica.log)
