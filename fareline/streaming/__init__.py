"""Structured Streaming jobs over landed trip files.

Trips arrive as Parquet files in a landing folder. Each job is a streaming
query with a checkpoint location: the file source records which files each
micro-batch took and stateful operators keep their state there, so a restart
resumes where it stopped and no file is counted twice.
"""
