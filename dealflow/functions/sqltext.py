"""Helpers for writing column expressions as Spark SQL text.

Large expressions such as date parsing are built as one SQL string and
turned into a Column with a single call, which keeps plan construction cheap
even when a job cleans many columns.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name quoted as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_of(col: str) -> str:
    """SQL text of a column given by name."""
    if isinstance(col, str):
        return ident(col)
    raise TypeError("pass a column name, not a Column")


def bind_sql(value: str, name: str, body: str) -> str:
    """SQL for ``body``, in which ``name`` stands for ``value``, evaluated once.

    The body of a lambda is left out of generated code, where long expressions over many columns make
    methods so large that the JVM does not compile them.
    """
    return f"get(transform(array({value}), {name} -> {body}), 0)"
