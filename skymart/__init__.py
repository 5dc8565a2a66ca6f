"""Spark jobs that join air traffic data with a regional epidemic time series and report on both."""
