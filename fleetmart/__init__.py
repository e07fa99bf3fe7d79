"""fleetmart: airline operations data turned into an analytics warehouse on Spark.

The library stages flight, slot, maintenance and technical-logbook sources, checks
them against business rules, and builds a star schema (aircraft, people, day and
month dimensions; daily utilization and monthly logbook facts). Around that core it
offers operational reports, interval and network analytics, approximate summaries,
risk models and Structured Streaming variants of the daily facts.

Every builder is a ``DataFrame -> DataFrame`` function; jobs that read or write
storage take their paths as arguments.
"""

__version__ = "0.1.0"
