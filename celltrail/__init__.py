"""celltrail: urban-mobility analytics on Spark.

Turns a day of mobile-network signalling records into geocoded positions,
per-subscriber trajectories with travel modes, and the analyses built on
them (station congestion, workplaces and residences, itineraries, serving
indexes).  Every operator is a DataFrame -> DataFrame function built from
Spark's own joins, windows and aggregates.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
