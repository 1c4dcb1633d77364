"""Text cleaning and parsing expressions that are independent of locale and session settings."""

import string
from functools import reduce

LINE_END_PATTERN = r"r'\r\n|\r|\n'"
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_header(line: str) -> str:
    """Check whether a line is a FASTA record header."""
    return f"startswith({line}, '>')"


def extract_bases(text: str) -> str:
    """Keep only the ASCII letters A, C, G and T, in either case."""
    return f"regexp_replace({text}, '[^ACGTacgt]+', '')"


def upper_bases(text: str) -> str:
    """Uppercase a, c, g and t. Several times faster than ``ascii_upper``."""
    return reduce(
        lambda sql, base: f"replace({sql}, '{base.lower()}', '{base}')", "ACGT", text
    )


def ascii_upper(text: str) -> str:
    """Uppercase ASCII letters. Unlike ``upper``, this never loads the Unicode tables."""
    return f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def unicode_lower(text: str) -> str:
    """Lowercase text in any script using Unicode rules. Plain ``lower`` may depend on each executor's locale."""
    return f"collate(lower(collate({text}, 'UNICODE')), 'UTF8_BINARY')"


def lower_short_text(text: str) -> str:
    """Apply ``unicode_lower`` to short strings, with an ASCII fast path that avoids loading the Unicode tables."""
    return (
        f"IF(length({text}) = octet_length({text}), "
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), {unicode_lower(text)})"
    )


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a double, allowing surrounding whitespace. Invalid input yields null.

    Values that overflow a double become infinite.
    """
    return rf"IF({text} RLIKE r'\A\s*+{_DECIMAL_PATTERN}\s*+\z', try_cast({text} AS double), NULL)"


def parse_decimal_array(line: str) -> str:
    """Parse whitespace-separated tokens as in ``parse_decimal``. The array is null if any token is invalid."""
    numbers = rf"try_cast(regexp_extract_all({line}, r'\S+', 0) AS array<double>)"
    return rf"IF({line} RLIKE r'\A\s*+(?:{_DECIMAL_PATTERN}(?:\s++|\z))*+\z', {numbers}, NULL)"


def pushdown_barrier(**columns: str) -> str:
    """Wrap columns in a generator to block predicate pushdown, which would duplicate their computation."""
    return f"inline(array(struct({', '.join(f'{sql} AS {name}' for name, sql in columns.items())})))"


def format_vector_line(vector: str) -> str:
    """Format a vector as a line with a space after each number. The values round-trip exactly."""
    return rf"concat(array_join(cast({vector} AS array<string>), ' '), ' \n')"
