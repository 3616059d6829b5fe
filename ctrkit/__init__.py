"""ctrkit: Spark-native jobs for ad click (CTR) and conversion (CVR) data.

The library turns serving logs into labelled training samples, keeps
time-decayed per-device profiles and rolling user and item features,
buckets, tokenises and signs model features, trains and scores an
embedding-plus-MLP click model, and reports ranking and calibration
metrics.  Every job is a DataFrame plan (or a Structured Streaming query)
so that the work is partitioned and shuffled by Spark.

Layout:

* ``sources``   -- readers and writers of the stored formats.
* ``functions`` -- column expressions (number parsing, buckets, signatures).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- named jobs taking ``(spark, base_dir)``.
* ``streaming`` -- incremental, restartable versions of the daily jobs.
"""

__all__ = ["session"]
