"""DataFrame transformations for building and searching the graph."""
