"""Runnable queries and jobs: each takes a SparkSession and a table folder."""
