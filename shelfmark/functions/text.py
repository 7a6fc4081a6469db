"""Column expressions for text normalisation, length metrics and tokenisation."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    substring_index,
    when,
)

# Whitespace is defined as these six characters, the same set that \s matches in a Spark regex.
WHITESPACE = " \t\n\x0b\f\r"

_TAG = "<[^>]+>"

# Character classes list every character explicitly. The JVM compiles such a list into one table
# lookup, which is over ten times faster than the same class written with ranges.
_SPECIAL_CHARACTER = rf"[^{string.ascii_letters}{string.digits} \t\n\x0B\f\r]"
_WORD = r"[^ \t\n\x0B\f\r]+"


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text


def strip_tags(text: Column | str) -> Column:
    """Remove HTML tags without inserting a separator. Entities and script bodies are preserved."""
    text = _to_column(text)
    # No tag can start after the last ">". Excluding that tail from the regex avoids a scan to the
    # end of the text for every unmatched "<" in it.
    tail = substring_index(text, ">", -1)
    head = left(text, length(text) - length(tail))
    stripped = concat(regexp_replace(head, _TAG, ""), tail)
    return when(text.contains(">"), stripped).otherwise(text)


def strip_special_characters(text: Column | str) -> Column:
    """Remove everything except ASCII letters, digits and whitespace."""
    return regexp_replace(text, _SPECIAL_CHARACTER, "")


def normalize(text: Column | str) -> Column:
    """Remove tags, then special characters, then lowercase. Whitespace is preserved."""
    return lower(strip_special_characters(strip_tags(text)))


def normalized_length(text: Column | str) -> Column:
    """Return the number of characters a raw text would have after :func:`normalize`."""
    return octet_length(strip_special_characters(strip_tags(text)))


def concat_fields(*fields: Column | str) -> Column:
    """Concatenate fields with a space, skipping nulls. Return an empty string if all are null."""
    return concat_ws(" ", *fields)


def words(text: Column | str) -> Column:
    """Return the lowercased, non-empty, whitespace-delimited tokens."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def word_count(text: Column | str) -> Column:
    """Count the non-empty, whitespace-delimited tokens."""
    return regexp_count(text, lit(_WORD))


def tokenize(text: Column | str) -> Column:
    """Lowercase and split on each whitespace character, like Spark ML's Tokenizer.

    Leading or repeated whitespace produces empty tokens; trailing whitespace does not. An empty
    string produces one empty token. Null input returns null, whereas the Tokenizer would fail.
    """
    text = _to_column(text)
    tokens = split(lower(rtrim(text, lit(WHITESPACE))), r"\s")
    return when(text.rlike(r"\A\s++\z"), array()).otherwise(tokens)
