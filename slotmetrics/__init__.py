"""Daily ad-slot reporting on Spark: fetch, load, report, audit and forecast."""

__version__ = "0.1.0"
