"""Arithmetic, text and date expressions. A missing value is always null, never NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, as Spark propagates NaN in sums and sorts it above every number."""
    return F.nanvl(value, F.lit(None))


def appearance_flag(minutes_col: str = "minutes") -> Column:
    """Return 1 if the player played any minutes, otherwise 0 (including for null minutes)."""
    return F.when(F.col(minutes_col) > 0, 1).otherwise(0)


def add_present(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls like ``sum``. Return null only if both are null."""
    return F.coalesce(left + right, left, right)


def shrink_to_prior(
    rate: Column, n_matches: Column, prior: Column | float, prior_weight: Column | float
) -> Column:
    """Shrink a rate observed over ``n_matches`` towards a prior worth ``prior_weight`` matches.

    The result is computed as an offset from the prior, so it equals the prior exactly when there
    are no observations and rounding error cannot favour one weight over another.
    """
    return prior + n_matches * (rate - prior) / (n_matches + prior_weight)


def log_shift(value: Column, shift: float = 3) -> Column:
    """Return ``ln(value + shift)``, or null if undefined. The shift allows small negatives."""
    return F.log(value + shift)


def full_name(
    first_name_col: str = "first_name", second_name_col: str = "second_name"
) -> Column:
    """Concatenate both names with a space, or return null if either is null."""
    return F.concat(first_name_col, F.lit(" "), second_name_col)


def to_utc_timestamp_ntz(timestamp_col: str) -> Column:
    """Convert a timestamp to a UTC ``TIMESTAMP_NTZ``, regardless of the session time zone."""
    since_epoch = F.unix_micros(timestamp_col) * F.expr("INTERVAL '0.000001' SECOND")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def calendar_parts(datetime_col: str) -> list[Column]:
    """Extract ``year``, ``month`` and ``day`` from a date or ``TIMESTAMP_NTZ``.

    No time zone conversion is applied.
    """
    return [
        F.year(datetime_col).alias("year"),
        F.month(datetime_col).alias("month"),
        F.dayofmonth(datetime_col).alias("day"),
    ]
