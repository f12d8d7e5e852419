"""Helpers for building expressions as SQL strings.

Every ``Column`` operation makes several JVM calls. For the parsers, which have hundreds of
expression nodes, this adds over a second per query, whereas a SQL string needs a single call.
"""


def string_literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping ``$`` to prevent Spark variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def bind(value: str, variable: str, expression: str) -> str:
    """Bind ``value`` to ``variable`` within ``expression`` so that it is evaluated only once.

    Spark skips codegen for lambda bodies. Moving a rare branch into one also keeps the generated
    method for the common path small enough for the JVM to compile.
    """
    return f"transform(array({value}), {variable} -> {expression})[0]"
