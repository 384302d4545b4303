"""Composed jobs. Each job takes a Spark session and the folder holding the input tables."""
