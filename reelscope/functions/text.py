"""Text expressions: review cleaning, field splitting, genre pieces, stop-list entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that review cleaning turns into a space: double quote, LF, CR and
# the punctuation , . ! ? : ; ( ) [ ] + - * /
REVIEW_PUNCTUATION = r'["\n\r,.!?:;()\[\]+\-*/]'

# Leading or trailing characters up to U+0020 (spaces, tabs, CR, control characters).
EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# A trailing run of such characters and commas: the trailing empty fields of a line.
TRAILING_EMPTY_FIELDS = r"[\x00-\x20,]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.regexp_replace(_col(c), EDGE_BLANKS, "")


def clean_review_text(c) -> Column:
    """Replace review punctuation with spaces, then lowercase (full Unicode)."""
    return F.lower(F.regexp_replace(_col(c), REVIEW_PUNCTUATION, " "))


def review_tokens(c) -> Column:
    """The non-empty pieces between U+0020 spaces of the cleaned review text.

    Only the space character separates tokens: tabs, apostrophes, digits and
    symbols stay inside tokens.
    """
    return F.filter(F.split(clean_review_text(c), " "), lambda t: t != "")


def split_fields(line) -> Column:
    """Split a comma-separated line into stripped fields, dropping trailing empty ones.

    A line made only of blanks and commas yields an empty array.
    """
    body = F.regexp_replace(_col(line), TRAILING_EMPTY_FIELDS, "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(body, ","), strip_blanks)
    )


def field(fields: Column, n: int) -> Column:
    """The n-th field (1-based), null when the line has fewer fields."""
    return F.get(fields, n - 1)


def genre_pieces(genres) -> Column:
    """Pipe-separated genre names, each stripped; empty pieces dropped, repeats kept."""
    return F.filter(F.transform(F.split(_col(genres), r"\|"), strip_blanks), lambda g: g != "")


def release_year(title) -> Column:
    """The year of a ``(dddd)`` that ends the title once trailing blanks are removed."""
    trimmed = F.regexp_replace(_col(title), r"[\x00-\x20]+\z", "")
    year = F.regexp_extract(trimmed, r"\(([0-9]{4})\)\z", 1)
    return F.when(year != "", year.cast("int"))


def stopword_entry(c) -> Column:
    """The text before the first tab of a stop-list line, neither trimmed nor lowercased."""
    return F.substring_index(_col(c), "\t", 1)


def file_name(path) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def empty_as_null(c) -> Column:
    return F.nullif(_col(c), F.lit(""))
