"""DataFrame and series transformations that do not read from or write to named locations."""
