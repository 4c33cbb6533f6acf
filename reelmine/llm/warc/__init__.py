"""Web archives as seekable Zstandard bundles, with an index for random access."""
