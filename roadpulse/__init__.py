"""roadpulse: road-congestion warehouse and analytics on Apache Spark.

The package turns a road-edge export, saved weather responses and a feed of
five-minute traffic readings into a star schema (calendar, place, event and a
5-minute congestion fact), derives the traffic measures (congestion index,
level of service, delay, queue length), and answers the roll-up, drill-down,
slice, cube, ranking and trend questions asked of it, with marts, partitioned
storage, streaming loads and data-quality checks.

Layout:
    functions/  Column -> Column building blocks (rules, rounding, calendar).
    sources/    Table readers with explicit schemas, CSV and JSON sinks.
    operators/  DataFrame -> DataFrame steps (segments, places, facts, graph).
    plans/      Queries and jobs, each a function of (spark, root).
    streaming/  Structured Streaming versions of the load and monitors.
"""

__version__ = "0.1.0"
