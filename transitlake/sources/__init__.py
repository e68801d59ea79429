"""Storage readers and writers for input tables, topics and keyed tables."""
