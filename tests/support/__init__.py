"""Shared test utilities: brute-force reference models, synthetic data and comparison helpers."""
