"""DataFrame operators; each takes and returns DataFrames and leaves I/O to the caller."""
