"""Spark jobs for linked data: hit logs, knowledge graphs, link graphs and topic models."""

__version__ = "0.1.0"
