"""DataFrame transformations for the friend graph and vector data."""
