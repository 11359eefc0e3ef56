"""railspark: railway punctuality analytics on Apache Spark.

Landed train-run records (nested timetable rows with actual times) are
flattened into a day-partitioned bronze layer, modelled as a star schema,
and summarised into station, daily, weekday, route and live-disruption
tables.  Every operator is a plain DataFrame-in, DataFrame-out function
built from Spark's own operators, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
