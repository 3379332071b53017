"""Simple, unoptimized single-machine reference implementations used to verify the library's results."""
