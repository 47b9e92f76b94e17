"""Structured Streaming jobs.

Each job takes a stream and an output folder for its tables and checkpoint. When restarted on the
same folder, it resumes without losing or duplicating rows. No job uses a watermark, because late
data must always be counted.
"""
