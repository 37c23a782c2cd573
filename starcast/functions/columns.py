"""Scalar and aggregate expressions for ratings, prediction errors and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums closer to zero than this are floating-point noise.
EPSILON = 1e-9
MICROS_PER_HOUR = 3_600_000_000


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    number = _column(value).cast("double")
    return F.when(is_finite(number), number)


def round_stable(value: Column | str, decimals: int = 9) -> Column:
    """Round to ``decimals`` places so that sorting and binning do not depend on floating-point summation error."""
    scale = 10.0**decimals
    return F.rint(_column(value) * scale) / scale


def hours_since_epoch(timestamp: Column | str, step: int = 1) -> Column:
    """Return the number of whole ``step``-hour periods between the Unix epoch and the timestamp."""
    micros = F.unix_micros(timestamp)
    period = F.lit(step * MICROS_PER_HOUR)
    return F.call_function("div", micros - F.pmod(micros, period), period)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(hours_since_epoch(timestamp, 24).cast("int"))


def prediction_error(prediction: Column | str) -> Column:
    return _column(prediction) - F.col("stars")


def squared_error(prediction: Column | str) -> Column:
    return F.pow(prediction_error(prediction), 2)


def rmse(prediction: Column | str) -> Column:
    """Aggregate: root mean squared error over the rows that have both a prediction and stars."""
    return F.sqrt(F.avg(squared_error(prediction)))


def mae(prediction: Column | str) -> Column:
    """Aggregate: mean absolute error over the rows that have both a prediction and stars."""
    return F.avg(F.abs(prediction_error(prediction)))


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Generator: explode each input row into the given rows, each a mapping of output column to value."""
    return F.inline(
        F.array(
            *[
                F.struct(*[value.alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def explode_entities() -> Column:
    """Generator: explode each row into a user row and a business row with ``entity_type`` and ``entity_id``."""
    return explode_rows(
        *[
            {"entity_type": F.lit(entity), "entity_id": F.col(f"{entity}_id")}
            for entity in ("user", "business")
        ]
    )


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
