"""Storage-independent DataFrame transformations. I/O is handled by `plans` and `streaming`."""
