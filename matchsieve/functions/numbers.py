"""Numeric expressions that handle null, NaN and division by zero regardless of ANSI mode."""


def double_literal(value: float | None) -> str:
    """Format `value` as an exact double literal; SQL would parse a bare `0.15` as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def is_finite(number: str) -> str:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return f"abs({number}) < double('inf')"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(number)}, {number}, NULL)"


def finite_or_zero(number: str) -> str:
    """Replace null, NaN and infinite values with 0."""
    return f"if({is_finite(number)}, {number}, 0)"


def clip_non_negative(number: str) -> str:
    """Clip negative values to 0 and replace NaN and infinite values with null."""
    return f"if({is_finite(number)}, greatest({number}, 0D), NULL)"


def clip(number: str, lower: float, upper: float) -> str:
    """Clip a non-null `number` to the range [`lower`, `upper`]."""
    return (
        f"least(greatest({number}, {double_literal(lower)}), {double_literal(upper)})"
    )


def round_two_decimals(number: str) -> str:
    """Round `number` to two decimal places using half-even rounding."""
    return f"rint(({number}) * 100) / 100"


def percent(numerator: str, denominator: str) -> str:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def total(*counts: str) -> str:
    """Sum integers as bigint to avoid overflow. The result is null if any input is null."""
    return "(" + " + ".join(f"bigint({count})" for count in counts) + ")"


def indicator(condition: str) -> str:
    """Return 1 if `condition` is true, and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"
