"""Structured Streaming jobs. They share business logic with the batch jobs and communicate only through tables."""
