"""SQL expressions for trimming strings and parsing numbers and dates. Invalid input yields null."""

# All characters with the Unicode White_Space property, as a SQL string literal.
_WHITESPACE_SQL = (
    r"'\u0009\u000A\u000B\u000C\u000D\u0020\u0085\u00A0\u1680\u2000\u2001\u2002\u2003\u2004"
    r"\u2005\u2006\u2007\u2008\u2009\u200A\u2028\u2029\u202F\u205F\u3000'"
)
WHITESPACE = _WHITESPACE_SQL.strip("'").encode().decode("unicode_escape")

COUNT_PATTERN = r"^\d{1,4}(\.0)?\z"
DECIMAL_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)\z"

# Maps each supported date regex to the replacement that normalizes it to year-month-day.
_DATE_FORMATS = {
    r"(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})": "$3-$2-$1",
    r"(\d{1,2})/(\d{1,2})/(\d{2})": "20$3-$2-$1",
    r"(?!0000)(\d{4})-(\d{1,2})-(\d{1,2})": "$1-$2-$3",
}
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from `text`.

    Trimming by a character set is slow, so it is skipped when both ends are visible ASCII.
    """
    last_byte = f"substr(binary({text}), -1)"
    starts_with_visible_ascii = f"{text} >= '!' AND {text} < '~'"
    ends_with_visible_ascii = (
        f"{last_byte} >= binary('!') AND {last_byte} < binary('~')"
    )
    return f"if({starts_with_visible_ascii} AND {ends_with_visible_ascii}, {text}, {_btrim_whitespace(text)})"


def is_non_blank(text: str) -> str:
    """Check whether `text` contains a non-whitespace character."""
    return rf"{text} RLIKE r'\P{{IsWhite_Space}}'"


def normalize_result(text: str) -> str:
    """Trim a result code and convert h, d and a to upper case."""
    return f"if({is_valid_result(text)}, {text}, translate({_btrim_whitespace(text)}, 'hda', 'HDA'))"


def is_valid_result(result_code: str) -> str:
    """Check whether `result_code` is H (home win), D (draw) or A (away win)."""
    return f"{result_code} IN ('H', 'D', 'A')"


def as_count(text: str) -> str:
    """Parse one to four digits, with an optional trailing `.0`, as an int."""
    return f"int({_parse_number(text, COUNT_PATTERN)})"


def parse_decimal(text: str) -> str:
    """Parse an optionally signed decimal number as a double."""
    return _parse_number(text, DECIMAL_PATTERN)


def as_date(text: str) -> str:
    """Parse a valid calendar date in day/month/yyyy, day/month/yy or yyyy-month-day format."""
    replacements = {
        rf"r'^{_PADDING_PATTERN}{regex}{_PADDING_PATTERN}\z'": repl
        for regex, repl in _DATE_FORMATS.items()
    }
    when_clauses = " ".join(
        f"WHEN {text} RLIKE {pattern} THEN regexp_replace({text}, {pattern}, '{replacement}')"
        for pattern, replacement in replacements.items()
    )
    return f"try_cast(CASE {when_clauses} END AS date)"


def parse_utc_timestamp(text: str) -> str:
    """Parse a UTC timestamp in yyyy-MM-ddTHH:mm[:ss]Z format."""
    pattern = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?Z\z"
    parsed = rf"try_to_timestamp({text}, 'yyyy-MM-dd\'T\'HH:mm[:ss]X')"
    return f"if({text} RLIKE r'{pattern}', {parsed}, NULL)"


def _btrim_whitespace(text: str) -> str:
    return f"btrim({text}, {_WHITESPACE_SQL})"


def _parse_number(text: str, pattern: str) -> str:
    """Parse `text` as a double. Padding is rare, so trim only values that fail to match as is."""
    trimmed = _btrim_whitespace(text)
    return f"""CASE WHEN {text} RLIKE r'{pattern}' THEN double({text})
                    WHEN {trimmed} RLIKE r'{pattern}' THEN double({trimmed}) END"""
