"""Incremental jobs that keep results current as files and deliveries arrive."""
