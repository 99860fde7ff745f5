"""Column-level helpers: calendar arithmetic, identifiers and lookup tables."""
