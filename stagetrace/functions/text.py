"""String parsing and SQL quoting helpers."""


def parse_integer(text: str) -> str:
    """Parse a string of digits with an optional sign as a bigint, or null if it is invalid."""
    return rf"IF({text} RLIKE r'\A[-+]?\d+\z', try_cast({text} AS bigint), NULL)"


def reason_label(reason: str) -> str:
    """Normalize a stop reason by trimming and lowercasing it."""
    return f"lower(trim({reason}))"


def quote_identifier(*parts: str) -> str:
    """Build a qualified SQL identifier, escaping and backtick-quoting each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_text(text: str) -> str:
    """Return an escaped SQL string literal, for statements that do not support bind parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
