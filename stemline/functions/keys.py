"""Build and validate version references, the keys that other export lines use to link to them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Study reference = prefix * STUDY_PREFIX_FACTOR + number.
STUDY_PREFIX_FACTOR = 1_000_000


def _parse_digits_sql(column: str) -> str:
    """Build SQL that casts a string of 1 to 9 ASCII digits to bigint; null for any other value."""
    return (
        rf"if({column} RLIKE r'\A[0-9]{{1,9}}\z', try_cast({column} AS bigint), NULL)"
    )


def code_reference() -> Column:
    """Return ``software_pn-version``, or just ``software_pn`` if ``version`` is null."""
    return F.expr("concat(software_pn, coalesce(concat('-', version), ''))")


def study_reference() -> Column:
    """Combine a study's prefix and number into one unpadded number; null unless both are digits."""
    return F.expr(
        f"string({_parse_digits_sql('pref')} * {STUDY_PREFIX_FACTOR} + {_parse_digits_sql('number')})"
    )


def reference() -> Column:
    """Build the reference for an export line based on its ``source``."""
    return F.when(F.expr("source = 'study'"), study_reference()).otherwise(
        code_reference()
    )


def key_problem() -> Column:
    """Return a reason code if ``reference`` is null or may collide with another prefix's range."""
    return F.expr(f"""CASE
            WHEN source != 'study' THEN if(software_pn IS NULL, 'missing', NULL)
            WHEN pref IS NULL OR number IS NULL THEN 'missing'
            WHEN reference IS NULL THEN 'not_numeric'
            WHEN {_parse_digits_sql("number")} >= {STUDY_PREFIX_FACTOR} THEN 'overlap'
        END""")


def normalize_reference(column: str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters to correct manual entry errors."""
    return F.translate(
        F.trim(column), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    )
