"""Batch jobs that load landing files into a project's warehouse and maintain its metadata."""
