"""Integrate travel cost data from relational tables and JSON documents into a single warehouse using Spark."""

__version__ = "0.1.0"
