"""roadlens: vehicle GPS and sensor analytics as composable Spark DataFrame jobs.

The library turns raw GPS, telemetry, delivery, service and weather feeds into
clean time series (silver), daily KPIs, maintenance features and a health
snapshot (gold), and builds reports, data-quality checks, decision-support
rules and MLlib classifiers on top of them.

Layout:
    sources/    declared schemas, raw readers and the table sinks (the lake)
    functions/  reusable column expressions (geo, rounding, score ladders,
                neighbour lookups over time series)
    operators/  DataFrame -> DataFrame building blocks per domain
    plans/      reports, diagnostics, evaluation and model plans
    streaming/  Structured Streaming jobs
    jobs/       runnable jobs taking (spark, data_dir)
"""

__version__ = "0.1.0"
