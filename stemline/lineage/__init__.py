"""Build the registry, its links and its version chains from export lines."""
