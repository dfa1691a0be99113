"""DataFrame transformations. They perform no I/O other than to scratch storage."""
