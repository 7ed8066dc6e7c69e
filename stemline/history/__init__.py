"""Build commits, branches, tags and file histories from version chains."""
