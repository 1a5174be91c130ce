"""DataFrame transformations and model training, independent of paths and table names."""
