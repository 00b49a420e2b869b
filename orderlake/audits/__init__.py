"""Data quality audits of the source feed: what it contains, what is dropped before gold, and why."""
