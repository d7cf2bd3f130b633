"""Streaming jobs that update results incrementally as Parquet files arrive in a table's directory.

Each job checkpoints to `<target>/checkpoint`. Rerunning it with the same target processes only new data, so arrival
order, batch sizes and restarts do not affect the result. The `.sql` file named after the job defines that result.
"""
