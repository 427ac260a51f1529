"""SQL quoting helpers and strict string parsers. Malformed input parses to null instead of raising an error."""

from tallybook.functions.money import AMOUNT_TYPE

# Use ``\z`` because ``$`` would accept a trailing newline. Year 0000 is not a valid calendar year.
NUMBER_PATTERN = r"\A-?[0-9]{1,12}(\.[0-9]+)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_one_of(column: str, *values: str) -> str:
    """Build an ``IN`` predicate for ``column``, or ``false`` if ``values`` is empty."""
    return f"{column} IN ({', '.join(map(quoted, values))})" if values else "false"


def parse_number(text: str) -> str:
    """Parse a plain decimal number as a double, allowing surrounding spaces."""
    return _read(text, NUMBER_PATTERN, "DOUBLE")


def parse_amount(text: str) -> str:
    """Parse a plain decimal number and round it to cents, half away from zero."""
    return _read(text, NUMBER_PATTERN, AMOUNT_TYPE)


def parse_date(text: str) -> str:
    """Parse a valid yyyy-MM-dd date, allowing surrounding spaces."""
    return _read(text, DATE_PATTERN, "DATE")


def _read(text: str, pattern: str, data_type: str) -> str:
    return f"if(trim({text}) RLIKE r'{pattern}', try_cast(trim({text}) AS {data_type}), NULL)"
