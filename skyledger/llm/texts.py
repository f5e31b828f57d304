"""Column expressions for text normalization."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, translate


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as every operator does for its input."""
    return make_valid_utf8(coalesce(text, lit("")))


def lower_ascii(text: Column | str) -> Column:
    """Lower-case ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
