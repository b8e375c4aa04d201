"""Jobs: each reads its tables from a folder and returns the result plan.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame without
running it, so callers choose the action (write, collect, count).
"""
