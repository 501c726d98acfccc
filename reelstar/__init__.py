"""Catalogue analytics on Spark.

A film and TV title feed becomes a star schema (title, genre, country and actor
dimensions plus a credit fact), actors get a name-service label, stored stars are
checked for invalid, missing and orphaned data, and business questions are
answered. Every step is a DataFrame plan, so Catalyst prunes, pushes down and
distributes the work.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
