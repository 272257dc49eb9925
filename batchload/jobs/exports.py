"""Export tables as CSV feeds. Each job reads its feed back and returns it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchload.functions.periods import moment
from batchload.jobs.output import LOAD_TIME, JobOutput
from batchload.jobs.tables import read_table
from batchload.operators.batching import current_batch
from batchload.plans.load import Load, Transforms
from batchload.schema import INTEGER, TEXT, Schema
from batchload.sinks.feed import FeedSink


def table_to_csv_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all readings to the ``daily_readings`` feed, with one batch per observation date."""
    readings = read_table(spark, data_dir, "readings")
    columns = ("reading_id", "city", "weather", "observed_at", "value_num", "note")
    schema = Schema().laid_over(readings.schema).select(*columns)
    feed = FeedSink(JobOutput(spark, out_dir).feeds, "daily_readings", schema)
    feed.write_batches(readings, F.expr("replace(string(date(observed_at)), '-')"))
    return feed.read_batches(spark)


def rows_to_csv_future_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Publish the date of each field report's next visit as the current hour's batch."""
    load_ts = moment(load_time.replace(microsecond=0))
    min_days, max_days = (
        (bound - load_time.date()).days for bound in (date.min, date.max)
    )

    def compute_visit_dates(reports: DataFrame) -> dict[str, Column]:
        days = reports["num_days"]
        visit_ts = F.when(
            days.between(min_days, max_days), F.timestamp_add("DAY", days, load_ts)
        )
        return {"date": load_ts.cast("string"), "future_date": visit_ts.cast("string")}

    schema = Schema(
        {"report_id": INTEGER, "date": TEXT, "num_days": "int", "future_date": TEXT}
    )
    feed = FeedSink(JobOutput(spark, out_dir).feeds, "next_visits", schema)
    batch = current_batch(spark, load_time, "hour")
    load = Load(feed, Transforms(output_hook=compute_visit_dates))
    load.run(read_table(spark, data_dir, "field_reports"), batch)
    return feed.read(spark, batch)
