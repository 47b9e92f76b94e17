"""Batch jobs. Each publishes all of its results as one new version in an output directory.

Jobs can be safely interrupted and restarted at any time; see :mod:`gamereach.sources.versions`.
"""
