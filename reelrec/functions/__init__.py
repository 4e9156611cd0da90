"""Column expressions shared by the operators; all are built-in Spark functions."""

from reelrec.functions.hashing import row_key_of_stored, seeded_hash, seeded_uniform
from reelrec.functions.refs import (
    INT32_MAX,
    decimal_text_value,
    digits_id_value,
    is_blank,
    strip_blanks,
)
from reelrec.functions.trainable import in_id_range, quarantine_reason

__all__ = [
    "INT32_MAX",
    "decimal_text_value",
    "digits_id_value",
    "in_id_range",
    "is_blank",
    "quarantine_reason",
    "row_key_of_stored",
    "seeded_hash",
    "seeded_uniform",
    "strip_blanks",
]
