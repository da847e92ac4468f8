"""DataFrame transformations. They process all links at once and never depend on the current time."""
