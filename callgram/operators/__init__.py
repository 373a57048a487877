"""DataFrame-to-DataFrame transformations that are independent of storage paths."""
