"""Operating bands and green / yellow / red rating.

Green is ``[green_low, green_high]``; yellow is ``[yellow_low, green_low)`` or
``(green_high, yellow_high]``; everything else, NaN and infinities included, is
red.  A boundary belongs to the better band and each value is rated alone.

Window means are rated *exactly*: when every value in the window is finite
and below 1e29 in magnitude, values count rounded to 9 decimals and their sum
is a DECIMAL(38,9), so the test ``sum >= edge * n`` is done in decimal
arithmetic and no summing order can move a mean across a band edge.  When a
value is NaN, infinite or too large for the decimal, the floating mean rates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    metric: str
    status_prefix: str
    label: str
    green_low: float
    green_high: float
    yellow_low: float
    yellow_high: float


# The machine's operating bands: metric, status prefix, label for the alert
# text, green low/high, yellow low/high.
DEFAULT_BANDS = (
    Band("temperature", "temp", "temperature", 45.0, 47.0, 44.0, 48.0),
    Band("pressure", "pressure", "pressure", 60.0, 70.0, 58.0, 72.0),
    Band("motor_power", "mpower", "motor power", 11.0, 13.0, 9.0, 15.0),
)
BANDS_BY_METRIC = {b.metric: b for b in DEFAULT_BANDS}

# Alert texts per colour; {label} is the band's label.  The spelling
# "neccessary" is part of the published text.
NOTIFICATION_TEMPLATES = {
    "green": "The {label} is in the optimum range.",
    "yellow": "Caution! Actions might be neccessary, as the measured {label} is out of the optimum range.",
    "red": "Error! Machine is not working properly, the {label} is way out of the optimum range. Help is needed.",
}

COLOURS = ("green", "yellow", "red")

#: Decimal type of one rounded value and of window sums.
VALUE_DECIMAL = "decimal(38,9)"
_EDGE_DECIMAL = "decimal(18,9)"
_COUNT_DECIMAL = "decimal(19,0)"
#: Values at or above this magnitude do not fit the decimal and rate as floats.
DECIMAL_LIMIT = 1e29


def band_table(spark: SparkSession, bands=DEFAULT_BANDS) -> DataFrame:
    """The bands as a DataFrame with the columns of a band_limits table."""
    return spark.createDataFrame(
        [tuple(b.__dict__.values()) for b in bands],
        "metric string, status_prefix string, label string, green_low double, "
        "green_high double, yellow_low double, yellow_high double",
    )


class ExactParts:
    """Aggregate parts of an exact mean, as columns of an aggregated frame.

    ``n`` counts non-NULL values (NaN included), ``exact_sum`` is the
    DECIMAL(38,9) sum of the rounded values or NULL when the float path
    applies, ``mean`` is the reported DOUBLE mean.
    """

    def __init__(self, n: Column, exact_sum: Column, mean: Column):
        self.n = n
        self.exact_sum = exact_sum
        self.mean = mean


def finite_small(x: Column) -> Column:
    """True for finite values of magnitude below :data:`DECIMAL_LIMIT`."""
    return ~F.isnan(x) & (F.abs(x) < F.lit(DECIMAL_LIMIT))


def exact_mean_aggs(x: Column, prefix: str) -> list[Column]:
    """Aggregate expressions for the exact mean of ``x`` (a DOUBLE column).

    Produces ``{prefix}_n``, ``{prefix}_nbad``, ``{prefix}_dsum`` and
    ``{prefix}_fsum``; combine them with :func:`exact_parts`.  All four are
    algebraic, so Spark aggregates them partially before any shuffle.
    """
    ok = finite_small(x)
    return [
        F.count(x).alias(f"{prefix}_n"),
        F.count(F.when(~ok, F.lit(1))).alias(f"{prefix}_nbad"),
        F.try_sum(F.when(ok, x.cast(VALUE_DECIMAL))).alias(f"{prefix}_dsum"),
        F.sum(x).alias(f"{prefix}_fsum"),
    ]


def decimal_mean_aggs(d: Column, prefix: str) -> list[Column]:
    """Aggregates for the exact mean of a DECIMAL(38,9) column."""
    return [
        F.count(d).alias(f"{prefix}_n"),
        F.lit(0).cast("bigint").alias(f"{prefix}_nbad"),
        F.try_sum(d.cast(VALUE_DECIMAL)).alias(f"{prefix}_dsum"),
        F.sum(d.cast("double")).alias(f"{prefix}_fsum"),
    ]


def exact_parts(prefix: str) -> ExactParts:
    """Read back the columns written by :func:`exact_mean_aggs`."""
    n = F.col(f"{prefix}_n")
    dsum = F.col(f"{prefix}_dsum")
    exact = (F.col(f"{prefix}_nbad") == 0) & dsum.isNotNull()
    exact_sum = F.when(exact, dsum)
    mean = F.when(n > 0, F.when(exact, dsum.cast("double") / n).otherwise(F.col(f"{prefix}_fsum") / n))
    return ExactParts(n, exact_sum, mean)


def _ge(mean: Column, exact_sum: Column | None, n: Column | None, edge: Column) -> Column:
    """mean >= edge, decided in decimal when the exact sum is known."""
    if exact_sum is None:
        return mean >= edge
    edge_d = edge.try_cast(_EDGE_DECIMAL)
    return F.when(exact_sum.isNotNull() & edge_d.isNotNull(), exact_sum >= edge_d * n.cast(_COUNT_DECIMAL)).otherwise(
        mean >= edge
    )


def _le(mean: Column, exact_sum: Column | None, n: Column | None, edge: Column) -> Column:
    """mean <= edge, decided in decimal when the exact sum is known."""
    if exact_sum is None:
        return mean <= edge
    edge_d = edge.try_cast(_EDGE_DECIMAL)
    return F.when(exact_sum.isNotNull() & edge_d.isNotNull(), exact_sum <= edge_d * n.cast(_COUNT_DECIMAL)).otherwise(
        mean <= edge
    )


def colour(
    mean: Column,
    green_low: Column,
    green_high: Column,
    yellow_low: Column,
    yellow_high: Column,
    exact_sum: Column | None = None,
    n: Column | None = None,
) -> Column:
    """'green', 'yellow' or 'red' for ``mean``; NULL when ``mean`` is NULL.

    With ``exact_sum`` and ``n`` the comparisons are exact (see module doc).
    NaN fails every test: Spark orders NaN above all numbers, so it is caught
    before any comparison.
    """
    in_green = _ge(mean, exact_sum, n, green_low) & _le(mean, exact_sum, n, green_high)
    in_yellow = _ge(mean, exact_sum, n, yellow_low) & _le(mean, exact_sum, n, yellow_high)
    return (
        F.when(mean.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(mean), F.lit("red"))
        .when(in_green, F.lit("green"))
        .when(in_yellow, F.lit("yellow"))
        .otherwise(F.lit("red"))
    )


def colour_for(metric: str, mean: Column, exact_sum: Column | None = None, n: Column | None = None) -> Column:
    """Colour of ``mean`` against the default band of ``metric``."""
    b = BANDS_BY_METRIC[metric]
    return colour(
        mean,
        F.lit(b.green_low),
        F.lit(b.green_high),
        F.lit(b.yellow_low),
        F.lit(b.yellow_high),
        exact_sum,
        n,
    )


def notification(colour_col: Column, label: Column) -> Column:
    """Alert text for a colour and a band label."""
    parts = {c: NOTIFICATION_TEMPLATES[c].split("{label}") for c in COLOURS}
    return (
        F.when(colour_col == "green", F.concat(F.lit(parts["green"][0]), label, F.lit(parts["green"][1])))
        .when(colour_col == "yellow", F.concat(F.lit(parts["yellow"][0]), label, F.lit(parts["yellow"][1])))
        .when(colour_col == "red", F.concat(F.lit(parts["red"][0]), label, F.lit(parts["red"][1])))
    )


def status(colour_col: Column, prefix: Column) -> Column:
    """``{prefix}_{colour}``."""
    return F.concat(prefix, F.lit("_"), colour_col)
