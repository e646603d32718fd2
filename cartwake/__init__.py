"""Cartwake: publish, count, audit and analyse a web shop's event stream on Spark."""

__version__ = "0.2.0"
