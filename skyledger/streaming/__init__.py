"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

They take the same arguments as the batch jobs, plus a ``Pace``. No job uses a watermark, because late
data must never be dropped. Per-city state (one entry per city) is kept in Spark's state store. State
that grows over time, such as daily totals or already processed polls, is kept in tables partitioned by
day, and each micro-batch reads only the partitions for its own dates.
"""
