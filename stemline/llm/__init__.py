"""Operators that turn raw pages and documents into training data for language models.

This subpackage is optional: it uses the library's shared helpers, and nothing else depends on it.
"""
