"""The reports: functions from DataFrames to one lazy DataFrame plan each.

``jobs`` wraps every report as a runnable job taking ``(spark, tables_dir)``.
"""
