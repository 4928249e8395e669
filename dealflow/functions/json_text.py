"""Telling complete JSON from text that only begins like it."""

from __future__ import annotations

from dealflow.functions.sqltext import quote


def is_json_object_sql(e: str) -> str:
    """SQL: whether text ``e`` is one complete JSON object and nothing else; null for null.

    Spark's JSON readers stop at the end of the first value and take single quotes.  Text after the object
    would have to close both a list and an object around it to go unnoticed, which no text does.
    Without escapes and complete strings, valid JSON holds no more quotation marks.
    """
    no_escapes = rf"regexp_replace({e}, {quote(r'\\.')}, '')"
    no_strings = f"regexp_replace({no_escapes}, {quote(r'"[^"\x00-\x1F]*"')}, '')"
    return (
        f"(coalesce(json_array_length(concat('[', {e}, ']')) = 1, false) AND json_object_keys(concat('{{\"body\":', {e}, '}}')) IS NOT NULL"
        f" AND json_object_keys({e}) IS NOT NULL AND NOT {no_strings} RLIKE {quote("[\"']")})"
    )
