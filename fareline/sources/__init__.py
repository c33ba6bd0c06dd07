"""Schemas, readers, writers and the staging job."""
