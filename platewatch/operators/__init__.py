"""DataFrame transformations for inspection data."""
