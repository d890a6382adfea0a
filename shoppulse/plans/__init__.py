"""Runnable jobs: each reads the raw tables under a base folder and returns
the job's result as a DataFrame (writing the job's tables where it owns any).

Every job takes ``(spark, base, ...)``; the keyword parameters default to the
example values used throughout the documentation.
"""
