"""Text column expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column | str) -> Column:
    """Lowercase only A-Z. Uses the much faster ``lower`` on ASCII text, where it is equivalent."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))
