"""Column-level building blocks: validation, typing, calendar and shipping features, keys."""
