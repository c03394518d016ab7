"""DataFrame transformations that do not reference storage paths or write output."""
