"""Source archives: unpacking them, matching them to versions and comparing them."""
