"""Batch jobs that build and maintain the tables of a lakehouse."""
