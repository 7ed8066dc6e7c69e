"""End-to-end jobs: each reads its input, computes several tables and publishes them together."""
