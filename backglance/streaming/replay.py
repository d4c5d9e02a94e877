"""Replays stored tables through a streaming job in arrival order, to backfill or test the job."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backglance.functions.times import time_range_conditions
from backglance.streaming.base import StreamJob


def replay(job: StreamJob, *tables: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay the tables through a new job in roughly equal batches by ``landed_at``, and return its output.

    Each batch is appended to one input directory per table. The job then resumes from its checkpoint, processes the
    new data and stops, as it would on a nightly schedule.
    """
    tables_by_path = {
        f"{job.folder}/inbox-{index}": df for index, df in enumerate(tables)
    }
    for batch_filter in _build_batch_filters(tables, num_batches):
        for path, df in tables_by_path.items():
            df.filter(batch_filter).write.mode("append").parquet(path)
        job.catch_up(
            *(
                job.spark.readStream.schema(df.schema).parquet(path)
                for path, df in tables_by_path.items()
            )
        )
    job.close()
    return job.read()


def _build_batch_filters(tables: Sequence[DataFrame], num_batches: int) -> list[Column]:
    arrival_times_df = reduce(
        DataFrame.union, (df.select("landed_at") for df in tables)
    )
    quantiles = [index / num_batches for index in range(num_batches)]
    start_times = (
        arrival_times_df.agg(
            F.percentile_approx("landed_at", quantiles, accuracy=100)
        ).first()[0]
        or []
    )
    return time_range_conditions("landed_at", sorted(set(start_times))[1:])
