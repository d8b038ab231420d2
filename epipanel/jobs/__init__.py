"""Batch jobs that build, load, merge, export and publish tables."""
