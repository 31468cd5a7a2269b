"""Table-level operators: first-delivery selection, keyed merges, surrogate
keys, type 2 history, constraint checks and sampling."""
