"""Structured Streaming jobs that incrementally update an output table as Parquet files arrive in an input table.

By default, a job processes all available data, stops, and returns the output table. Rerunning it with the same
``output_dir`` resumes from its checkpoint. Set ``poll_every``, for example to ``"1 minute"``, to keep it running.
No job uses a watermark, because late data must be included. The registry and score cards are read as of the start
of each run, so rows for patients who are not registered by then are excluded.
"""
