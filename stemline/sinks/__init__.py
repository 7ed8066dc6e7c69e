"""Writers for result tables and CSV files."""
