"""Spark ML jobs that train on human review labels and catalog data."""
