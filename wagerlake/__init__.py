"""wagerlake: back-office analytics for wager and payment data on Spark.

The package is a set of DataFrame functions. ``functions`` holds column
rules, ``operators`` the table transforms, ``sources`` the readers,
decoders and writers, ``streaming`` the Structured Streaming jobs and
``plans`` the end-to-end jobs that read a folder of tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
