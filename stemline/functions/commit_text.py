"""Column expressions for a commit's author name, email and message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_EMAIL_DOMAIN = "example.com"

# These strings are hashed into commit ids, so changing any of them rewrites history.
INITIAL_MESSAGE = "First init"
NO_AUTHOR = "no_author_found"
NO_COMMENT_ON_TRUNK = "no_comment_found"
NO_COMMENT_ON_BRANCH = "no_comments_found"


def author_name() -> Column:
    return F.coalesce("author", F.lit(NO_AUTHOR))


def author_email(lower_case: Column, domain: str = DEFAULT_EMAIL_DOMAIN) -> Column:
    """Build ``name@domain``, removing spaces from the name and lowercasing it if ``lower_case``."""
    local_part = F.replace(author_name(), F.lit(" "))
    return F.concat(
        F.when(lower_case, F.lower(local_part)).otherwise(local_part),
        F.lit(f"@{domain}"),
    )


def version_message(on_trunk: Column) -> Column:
    """Format the commit message as ``[reference] comments``."""
    default_comment = F.when(on_trunk, NO_COMMENT_ON_TRUNK).otherwise(
        NO_COMMENT_ON_BRANCH
    )
    return F.concat(
        F.lit("["), "reference", F.lit("] "), F.coalesce("comments", default_comment)
    )
