"""Equal-width histograms, including empty bins."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from matchsieve.operators.frames import create_local_df, aggregate_exprs

# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
_EDGE_TOLERANCE = "1e-9"


@dataclass(frozen=True)
class Bins:
    """Binning spec: `count` bins over `limits`, or over the data range if no limits are given."""

    count: int
    limits: tuple[float, float] | None = None

    def span(self, min_value: float, max_value: float) -> tuple[float, float]:
        """Return the outer bin edges for data ranging from `min_value` to `max_value`."""
        if self.limits:
            return self.limits
        return (
            (min_value, max_value)
            if min_value < max_value
            else (min_value - 0.5, max_value + 0.5)
        )


def histogram(value_counts: DataFrame, bins: Mapping[str, Bins]) -> DataFrame:
    """Compute a histogram per series from (`series`, `value`, `frequency`) rows.

    Each bin includes its lower edge, and the last bin also includes its upper edge. Values outside
    fixed limits are excluded, and a series with no values produces no rows. `value_counts` is
    scanned twice.
    """
    ranges = (
        value_counts.groupBy("series").agg(F.min("value"), F.max("value")).collect()
    )
    bin_specs = create_local_df(
        value_counts.sparkSession,
        [
            (name, bins[name].count, *bins[name].span(low, high))
            for name, low, high in ranges
        ],
        "series string, bins int, low double, high double",
    )
    bin_index = f"floor(try_divide(value - low, high - low) * bins + {_EDGE_TOLERANCE})"
    binned_df = (
        value_counts.join(broadcast(bin_specs), "series")
        .filter("value BETWEEN low AND high")
        .selectExpr(
            *bin_specs.columns,
            f"int(least({bin_index}, bins - 1)) AS bin_no",
            "frequency",
        )
    )
    empty_bins = bin_specs.selectExpr(
        "*", "explode(sequence(0, bins - 1)) AS bin_no", "0L AS frequency"
    )
    grouped = binned_df.union(empty_bins).groupBy(*bin_specs.columns, "bin_no")
    return aggregate_exprs(grouped, matches="sum(frequency)").selectExpr(
        "series",
        "bin_no",
        "low + bin_no * (high - low) / bins AS bin_low",
        "low + (bin_no + 1) * (high - low) / bins AS bin_high",
        "matches",
    )
