"""Unicode-aware text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '#' starts a hashtag unless it is part of a word, a URL ('/#') or a character entity ('&#').
_HASHTAG_PATTERN = r"(?:^|[^\p{L}\p{N}_&/])#([\p{L}\p{N}_]+)"


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules; plain `lower` would depend on each executor's locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def extract_hashtags(content: Column) -> Column:
    """Extract hashtags without the leading '#', preserving case."""
    return F.regexp_extract_all(content, F.lit(_HASHTAG_PATTERN), 1)
