"""Runnable jobs.  Each takes ``(spark, raw_folder)`` and returns its result DataFrame.

Jobs that store tables take an optional ``store_root``; without it they write to a
fresh folder below the session's warehouse (see ``cinelake.session``).
"""
