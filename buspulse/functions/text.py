"""String functions for tokenisation, number formatting and filesystem-safe names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    regexp_extract_all,
    sha2,
    when,
)

# Words are delimited by Unicode whitespace and the four ASCII separator control characters.
_WORD_PATTERN = r"[^\p{IsWhite_Space}\x1C-\x1F]+"
# Enough optional digits for the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 330
_MAX_FOLDER_NAME_LENGTH = 120


def words(line: Column) -> Column:
    """Split a line into words, preserving case and punctuation."""
    return regexp_extract_all(line, lit(_WORD_PATTERN), 0)


def decimal_text(number: Column) -> Column:
    """Format a double in its shortest decimal form, with at least one decimal place and no exponent."""
    return call_function("format_number", number, lit(_PLAIN_DECIMAL_FORMAT))


def folder_name(name: Column) -> Column:
    """Return ``name`` if it is short, filesystem-safe ASCII, otherwise a name derived from its SHA-256 hash.

    Topic and collection names come from messages, and a single malformed message must not fail the job.
    """
    is_safe = name.rlike(rf"\A[A-Za-z0-9._-]{{1,{_MAX_FOLDER_NAME_LENGTH}}}\z")
    return when(is_safe, name).otherwise(concat(lit("sha256-"), sha2(name, 256)))
