"""DataFrame transformations. They perform no writes and never send all rows of a hot key to a single task."""
