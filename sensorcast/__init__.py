"""sensorcast: sensor time-series preparation, forecasting and forecast evaluation on Spark.

The package turns raw building-automation, weather, occupancy and meter exports into an
hourly, site-keyed training table, derives window features, fits MLlib forecasters and
scores exported predictions. Every operator is a DataFrame-to-DataFrame function keyed by
site, so many buildings are processed in one distributed job.

Layout:
    functions/  column expressions (time parsing, number coercion, name sanitizing, cycles)
    sources/    readers of each export, ingestion with quarantine, and sinks
    operators/  resampling, alignment, filling, windows, quality, scaling, metrics, ranking
    models/     MLlib forecasters, searches and saved bundles
    streaming/  incremental point-log ingestion (Structured Streaming, batch upserts)
    plans/      end-to-end jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
