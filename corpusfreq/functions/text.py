"""Text normalization and the three tokenization modes."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    collate,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    split,
)

# Regex character classes. Vertical tab, no-break space and other Unicode spaces are not delimiters.
WHITESPACE = r" \t\n\r\f"
SPACE_OR_LINE_END = r" \n\r"
LETTER_OR_DIGIT = r"\p{L}\p{Nd}"


def strip_non_alnum(text: Column | str) -> Column:
    """Keep only Unicode letters and decimal digits: ``e-mail`` becomes ``email``."""
    return regexp_replace(text, f"[^{LETTER_OR_DIGIT}]+", "")


def lowercase(text: Column | str) -> Column:
    """Lowercase with full Unicode case mapping: ``ΟΣ`` becomes ``ος`` and ``ß`` is unchanged.

    The collation pins the root locale. Without it, executors in a Turkish locale would produce
    different tokens from other executors.
    """
    unicode_text = collate(text, "UNICODE")
    return collate(lower(unicode_text), "UTF8_BINARY")


def normalize(token: Column | str) -> Column:
    """Strip non-alphanumeric characters from a token and lowercase it. The result may be empty.

    Strip first, because lowercasing ``İ`` adds a combining dot that must be preserved.
    """
    return lowercase(strip_non_alnum(token))


def has_word(text: Column | str) -> Column:
    """Return whether the text yields at least one normalized word."""
    return regexp_like(text, lit(f"[{LETTER_OR_DIGIT}]"))


class Tokenizer(str, Enum):
    """Tokenization modes. None of them produces empty tokens.

    ``WHITESPACE`` splits on space, TAB, LF, CR and form feed, preserving case and punctuation.
    ``SPACE`` splits on spaces and line endings only, so TAB and form feed stay inside tokens.
    ``NORMALIZED`` splits like ``WHITESPACE`` and applies :func:`normalize` to each token.
    """

    WHITESPACE = "whitespace"
    SPACE = "space"
    NORMALIZED = "normalized"

    def pieces(self, text: Column | str) -> Column:
        """Split text according to this mode, keeping empty strings."""
        if self is Tokenizer.SPACE:
            return split(text, f"[{SPACE_OR_LINE_END}]")
        if self is Tokenizer.NORMALIZED:
            # Both steps preserve delimiters, so normalize once per line instead of once per token.
            text = lowercase(
                regexp_replace(text, f"[^{LETTER_OR_DIGIT}{WHITESPACE}]+", "")
            )
        return split(text, f"[{WHITESPACE}]")

    def tokens(self, text: Column | str) -> Column:
        """Return the tokens in their original order, or null for null text."""
        return array_remove(self.pieces(text), "")

    def n_tokens(self, text: Column | str) -> Column:
        """Return the token count, or 0 for null text."""
        return coalesce(array_size(self.tokens(text)), lit(0)).cast("bigint")
