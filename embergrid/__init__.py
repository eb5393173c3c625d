"""Spark jobs that predict next-day wildfire risk from satellite hotspots and weather forecasts."""

__version__ = "0.1.0"
