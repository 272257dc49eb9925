"""Predict load duration from the job and its row count.

Duration is modelled as a fixed startup cost plus a per-row cost, scaled by a per-job factor.
Errors are multiplicative, so the model is fitted on ``ln(1 + seconds)``. Training runs three
aggregations and collects only a few summary statistics to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchload.operators.history import SUCCESS, has_status, elapsed_secs
from batchload.operators.joins import lookup_table

# Candidate startup costs, expressed as equivalent row counts. The first reduces the model to a
# plain log-log regression.
_STARTUP_ROW_CANDIDATES = tuple(2**power for power in range(21))


@dataclass(frozen=True)
class RunTimeModel:
    """Duration model: ``ln(1 + secs) = intercept + slope * ln(startup_rows + rows) + job effect``."""

    startup_rows: int
    intercept: float
    slope: float
    job_effects: DataFrame

    def predict(self, runs_df: DataFrame) -> DataFrame:
        """Add ``predicted_secs``. Jobs not seen in training get a job effect of 0."""
        trend = _trend(self.startup_rows, self.intercept, self.slope)
        log_secs = trend + F.coalesce("effect", F.lit(0.0))
        predicted_secs = F.expm1(
            F.least(F.greatest(log_secs, F.lit(0.0)), F.lit(700.0))
        )
        joined_df = runs_df.join(self.job_effects, "job_id", "left")
        return joined_df.select(
            *runs_df.columns, predicted_secs.alias("predicted_secs")
        )


def get_run_durations(runs_df: DataFrame) -> DataFrame:
    """Return successful runs with a valid row count, adding their duration as ``actual_secs``."""
    return (
        runs_df.filter(has_status(SUCCESS))
        .filter("rows_processed >= 0 AND ended_at >= started_at")
        .withColumn(
            "actual_secs", elapsed_secs("started_at", "ended_at").cast("double")
        )
    )


def fit_run_times(training_df: DataFrame) -> RunTimeModel | None:
    """Fit the model to ``get_run_durations`` output by least squares; return ``None`` if empty."""
    log_secs = F.log1p("actual_secs")
    log_size = F.log(F.col("rows_processed").cast("double") + F.col("startup_rows"))
    size_varies = F.min("rows_processed") < F.max("rows_processed")
    best_fit = (
        training_df.withColumn(
            "startup_rows", F.explode(F.lit(list(_STARTUP_ROW_CANDIDATES)))
        )
        .groupBy("startup_rows")
        .agg(
            F.when(size_varies, F.regr_r2(log_secs, log_size)).alias("fit"),
            F.coalesce(
                F.when(size_varies, F.regr_slope(log_secs, log_size)), F.lit(0.0)
            ).alias("slope"),
            F.avg(log_secs).alias("mean_log_secs"),
            F.avg(log_size).alias("mean_size"),
        )
        .orderBy(F.desc("fit"), "startup_rows")
        .first()
    )
    if best_fit is None:
        return None
    intercept = best_fit.mean_log_secs - best_fit.slope * best_fit.mean_size
    residual = log_secs - _trend(best_fit.startup_rows, intercept, best_fit.slope)
    job_effects = _estimate_job_effects(
        training_df.select("job_id", residual.alias("residual"))
    )
    return RunTimeModel(best_fit.startup_rows, intercept, best_fit.slope, job_effects)


def _estimate_job_effects(residuals_df: DataFrame) -> DataFrame:
    """Estimate each job's effect as its mean residual, shrunk towards 0 to allow for noise.

    Within-job and between-job variances come from a one-way ANOVA. If jobs vary no more than the
    runs of a single job do, all effects are 0.
    """
    job_stats_df = lookup_table(
        residuals_df.groupBy("job_id").agg(
            F.count("*").cast("double").alias("runs"),
            F.avg("residual").alias("mean"),
            F.var_pop("residual").alias("variance"),
        )
    )
    within_sql = "try_divide(sum(runs * variance), sum(runs) - count(*))"
    between_sql = f"""try_divide(
        sum(runs * mean * mean) - (count(*) - 1) * {within_sql},
        sum(runs) - sum(runs * runs) / sum(runs)
    )"""
    within_var, between_var = job_stats_df.selectExpr(within_sql, between_sql).first()
    run_count = F.col("runs")
    weight = (
        run_count / (run_count + within_var / between_var)
        if between_var and between_var > 0
        else F.lit(0.0)
    )
    return job_stats_df.select("job_id", (weight * F.col("mean")).alias("effect"))


def _trend(startup_rows: int, intercept: float, slope: float) -> Column:
    return intercept + slope * F.log(F.col("rows_processed") + float(startup_rows))
