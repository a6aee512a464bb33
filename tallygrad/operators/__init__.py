"""DataFrame transformations for the three learning algorithms."""
