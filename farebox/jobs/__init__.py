"""Runnable jobs: each takes ``(spark, data_dir)``, reads the feed tables under
``data_dir`` (``green_trips``, ``yellow_trips``, ``raw_files``, ``taxi_zones``),
runs the pipeline pieces it needs in a fresh warehouse under the session's
``spark.checkpoint.dir`` and returns its result as a DataFrame."""
