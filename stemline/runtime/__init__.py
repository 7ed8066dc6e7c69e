"""Sessions, shared scratch space and concurrent job submission."""
