"""Replay historical data through a streaming job to backfill its tables before it goes live."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.sources.storage import join_path
from inventally.streaming.job import StreamJob


def split_into_batches(
    df: DataFrame, sort_key: Column, n_batches: int
) -> list[DataFrame]:
    """Split all rows into batches of similar size by ascending ``sort_key``.

    The key must be numeric and non-null. Rows with the same key go into the same batch.
    """
    probabilities = [i / n_batches for i in range(1, n_batches)]
    if not probabilities:
        return [df]
    boundaries = df.agg(F.percentile_approx(sort_key, probabilities, 100)).first()[
        0
    ] or [0] * len(probabilities)
    inner_filters = [
        (sort_key > low) & (sort_key <= high) for low, high in pairwise(boundaries)
    ]
    return [
        df.filter(condition)
        for condition in (
            sort_key <= boundaries[0],
            *inner_filters,
            sort_key > boundaries[-1],
        )
    ]


def replay(
    job: StreamJob,
    landing_dir: str,
    *feeds: Sequence[DataFrame],
    partitions: int | None = None,
) -> DataFrame:
    """Replay each feed's batches in order through ``landing_dir`` and return the job's final result.

    After each round of writes, the job resumes from its checkpoint, processes the new data and stops, like a
    scheduled run. It can then continue with files that producers add to ``landing_dir/0``, ``landing_dir/1``, etc.
    """
    feed_dirs = [join_path(landing_dir, str(i)) for i in range(len(feeds))]
    for batches in zip(*feeds, strict=True):
        streams = []
        for batch, feed_dir in zip(batches, feed_dirs, strict=True):
            batch.write.mode("append").parquet(feed_dir)
            streams.append(job.spark.readStream.schema(batch.schema).parquet(feed_dir))
        job.catch_up(*streams, partitions=partitions)
    return job.result()
