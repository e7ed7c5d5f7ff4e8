"""Roster and salary analytics on Spark.

Clean raw player and salary tables, select cohorts of players, and compute
salary metrics, league views, data checks, models and streaming updates,
all as DataFrame jobs that Catalyst plans and Spark runs at any scale.
"""

__version__ = "0.1.0"
