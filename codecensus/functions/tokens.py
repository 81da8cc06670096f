"""Convert functions to token sequences that are invariant to renaming and reformatting.

Like the metrics, these rules rely on indentation and regexes, so they also work on Python 2 and
on files that do not parse.
"""

import keyword
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_zip,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rtrim,
    transform,
    when,
)

from codecensus.functions import arrays

DEFINITION_PATTERN = r"(?:async[ \t]++)?def[ \t]++"
# Match a definition line and the following lines that are indented further, blank, comments or a
# closing parenthesis. The lookahead is zero-width, so nested functions are matched as well.
FUNCTION_PATTERN = (
    rf"(?md)^(?=(([ \t]*+){DEFINITION_PATTERN}.*+"
    r"(?:\n(?:\2[ \t)].*+|[ \t]*+(?:#.*+)?$))*+))"
)
FUNCTION_NAME_PATTERN = rf"(?U){DEFINITION_PATTERN}(\w*+)"
SIGNATURE_PATTERN = r"(?s)^.*?\)\s*+(?::|->[^:]*+:?)"
QUOTES = "\"'"
STRING = "|".join(
    rf"{quote * 3}(?s:.*?){quote * 3}|{quote}(?:[^{quote}\\\n]++|\\.)*+{quote}?"
    for quote in QUOTES
)
TOKEN_PATTERN = rf"(?Ud)#.*+|{STRING}|\d[\w.]*+|\w++|\S"

# Number of preceding tokens to search for the previous occurrence of an identifier.
IDENTIFIER_LOOKBACK = 16


def extract_functions(lines: Column) -> Column:
    """Return a ``(line_no, text)`` struct for each function or method in a file."""
    start_lines = arrays.find_positions(
        lines,
        lambda line: line.contains("def")
        & line.rlike(rf"^[ \t]*+{DEFINITION_PATTERN}"),
    )
    texts = regexp_extract_all(array_join(lines, "\n"), lit(FUNCTION_PATTERN), 1)
    return arrays_zip(start_lines.alias("line_no"), texts.alias("text"))


def function_name(text: Column) -> Column:
    return regexp_extract(text, FUNCTION_NAME_PATTERN, 1)


def function_body(text: Column) -> Column:
    """Return the text after the signature, with trailing whitespace and blank lines removed."""
    return rtrim(regexp_replace(text, SIGNATURE_PATTERN, ""), lit(" \t\n"))


def tokenize(code: Column) -> Column:
    """Split code into names, literals and punctuation marks, dropping whitespace and comments."""
    tokens = regexp_extract_all(code, lit(TOKEN_PATTERN), 0)
    return F.filter(tokens, lambda token: ~token.startswith("#"))


def normalize_tokens(tokens: Column) -> Column:
    """Mask literals and replace each identifier with the distance to its previous occurrence.

    Consistent renaming preserves the distances, while unrelated code with the same structure
    rarely shares them (Baker, "A theory of parameterized pattern matching", 1993).
    """

    def encode_token(token: Column, index: Column) -> Column:
        window = least(index, lit(IDENTIFIER_LOOKBACK))
        distance = array_position(
            reverse(F.slice(tokens, index - window + 1, window)), token
        )
        first_char_code = F.ascii(token)
        return (
            when(first_char_code.isin(*map(ord, QUOTES + string.digits)), "''")
            .when(
                token.isin(*keyword.kwlist, *string.punctuation.replace("_", "")), token
            )
            .otherwise(distance.cast("string"))
        )

    return transform(tokens, encode_token)
