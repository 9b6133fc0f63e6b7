"""Text cleaning expressions: whitespace stripping, comma scrubbing, JSON escapes.

All are built-in column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing whitespace in the broad sense: Unicode white space (tabs,
# no-break spaces, ideographic spaces) and the ASCII separators 0x1c-0x1f.
# Spark's trim() only removes ASCII spaces, so the characters are listed.
# The set: U+0009-U+000D, U+001C-U+001F, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                    "\u2028\u2029\u202f\u205f\u3000")
# The same rule as a regular expression, for SQL text.
EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove all leading and trailing whitespace; NULL stays NULL.

    ``btrim`` with an explicit character set avoids running a regular
    expression on every value.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def strip_all_strings(df: DataFrame) -> DataFrame:
    """Strip every string column of a table, leaving other types untouched."""
    return df.select([
        strip(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def scrub_commas(c) -> Column:
    """Delete every comma; NULL stays NULL."""
    return F.translate(_col(c), ",", "")


def scrub_commas_all_strings(df: DataFrame) -> DataFrame:
    return df.select([
        scrub_commas(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def escape_json_quotes(c) -> Column:
    """Put a backslash before every double quote (JSON embedded in unquoted CSV)."""
    return F.replace(_col(c), F.lit('"'), F.lit('\\"'))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
