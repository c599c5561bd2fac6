"""Traffic analyses as DataFrame transformations. None of them refers to a storage path."""
