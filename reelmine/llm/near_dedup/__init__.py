"""Near-duplicate document detection using b-bit MinHash, verified on full shingle sets."""
