"""Readers and writers for landing directories, tables, archived feeds and synthetic events."""
