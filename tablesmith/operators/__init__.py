"""DataFrame transformations. They take column names as arguments and do not write output."""
