"""Date expressions that are independent of the session time zone."""


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def format_month(date: str) -> str:
    """Format a date as `yyyy-MM`, or `NaT` if it is null."""
    return f"coalesce(substring_index(string({date}), '-', 2), 'NaT')"
