"""Readers for exports, workbooks, stored chains and directory listings."""
