"""devpulse: app activity log processing on Spark.

The package collects raw client logs, routes them to launch and event topics,
finds each device's first launch per day (in batch or as a restartable stream),
keeps day-partitioned tables of daily active devices with idempotent writes,
audits consumer offsets, and searches nested movie documents.
"""
