"""Train/test split shared by all models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_EVERY = 5


def split(is_labelled: str) -> Column:
    """Return a column that assigns each row to 'train', 'test' or 'unlabelled'.

    Rows matching the SQL predicate ``is_labelled`` are 'test' for every fifth ``row_no`` and
    'train' otherwise.
    """
    train_test_sql = f"if(row_no % {TEST_EVERY} = 0, 'test', 'train')"
    return F.expr(f"if({is_labelled}, {train_test_sql}, 'unlabelled')")
