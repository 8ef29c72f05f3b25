"""Readers, writers and stores. Paths can be on any file system that Spark is configured for."""
