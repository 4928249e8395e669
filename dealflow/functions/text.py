"""Text expressions: whitespace stripping and label standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.sqltext import quote, sql_of

# Unicode whitespace (Java's Unicode-aware \s) plus the ASCII information
# separators U+001C..U+001F, which Python's str.strip also removes.
_WS = r"[\s\x{1C}-\x{1F}]"
EDGE_WHITESPACE = rf"(?U)^{_WS}+|{_WS}+$"

# Closure-probability synonyms (trimmed, lower-cased) and their standard label.
PROBABILITY_LABELS = {"high": "High", "medium": "Medium", "med": "Medium", "low": "Low", "": "Unknown"}


def strip_sql(e: str) -> str:
    """SQL removing all leading and trailing Unicode whitespace of ``e``."""
    return f"regexp_replace({e}, {quote(EDGE_WHITESPACE)}, '')"


def clean_label_sql(e: str) -> str:
    """SQL: null or '' gives null; otherwise surrounding whitespace removed."""
    return f"CASE WHEN {e} = '' THEN NULL ELSE {strip_sql(e)} END"


def probability_sql(e: str) -> str:
    """SQL mapping a closure-probability label to High, Medium, Low or Unknown."""
    labels = ", ".join(f"{quote(k)}, {quote(v)}" for k, v in PROBABILITY_LABELS.items())
    return f"coalesce(try_element_at(map({labels}), lower({strip_sql(e)})), {e}, 'Unknown')"


def strip_whitespace(col: str) -> Column:
    """Remove all leading and trailing Unicode whitespace; null stays null."""
    return F.expr(strip_sql(sql_of(col)))


def blank_to_null(col: Column | str) -> Column:
    """Null when the text is null or empty, else the text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def clean_label(col: str) -> Column:
    """Null or empty gives null; otherwise surrounding whitespace is removed.

    Text made only of whitespace becomes '' and stays non-null.  Case and
    inner characters are kept.
    """
    return F.expr(clean_label_sql(sql_of(col)))


def standardize_probability_label(col: str) -> Column:
    """Map closure-probability labels to High, Medium, Low or Unknown.

    Case and surrounding whitespace are ignored for the mapping; any other
    label is returned exactly as given.
    """
    return F.expr(probability_sql(sql_of(col)))
