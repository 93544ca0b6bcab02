"""DataFrame transformations. None of them sends a group of unbounded size to a single task."""
