"""Cleaning and normalisation of names and source text."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
)

# Unicode whitespace characters. The zero-width space U+200B is not one of them.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that spreadsheets and dataframe libraries write to CSV for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip_key(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` removes only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_missing(text: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return when(~text.isin(*tokens), text)


def wrap_text(prefix: str, text: Column | str, suffix: str) -> Column:
    """Add a literal prefix and suffix to a string column."""
    return concat(lit(prefix), text, lit(suffix))


def header_name(text: Column) -> Column:
    """Normalise a header to a column name: trim, lowercase and replace spaces with underscores. Accents are kept."""
    return translate(lower(strip_key(text)), " ", "_")


def fold_name(name: Column | str) -> Column:
    """Normalise a name for case- and accent-insensitive matching: apply NFD, drop combining marks and lowercase.

    Spark has no Unicode normalisation, so non-ASCII names go through an Arrow UDF. The UDF is defined locally so
    that it is pickled by value and executors don't need the package installed.
    """

    @arrow_udf("string")
    def normalise_udf(names: pa.Array) -> pa.Array:
        decomposed = [
            text and unicodedata.normalize("NFD", text) for text in names.to_pylist()
        ]
        distinct_chars = set().union(*filter(None, decomposed))
        combining_marks = {
            ord(char): None
            for char in distinct_chars
            if unicodedata.category(char).startswith("M")
        }
        return pa.array(
            [text and text.translate(combining_marks).lower() for text in decomposed],
            pa.string(),
        )

    name = col(name) if isinstance(name, str) else name
    is_ascii = octet_length(name) == length(name)
    return when(is_ascii, lower(name)).otherwise(normalise_udf(when(~is_ascii, name)))
