"""Sum and mean aggregations that are deterministic regardless of partitioning.

Money and ratings are summed with exact arithmetic. Only the final result is cast to double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide


def total(column: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def money_sum(name: str, times: str = "1") -> Column:
    """``sum(name * times)`` of a decimal(10,2) column, and faster than that over many rows.

    Spark would keep a decimal too wide for a machine word, and rebuild it for every row. Here the
    thousands and the cents below them are added as whole numbers, which hold 10**13 such amounts.
    """
    cents = f"bigint(rint(double({name}) * 100))"
    thousands, remainder = (
        f"sum(({cents} {op} 100000) * {times})" for op in ("div", "%")
    )
    return expr(f"cast({thousands} * 1000.00 + {remainder} * 0.01 AS decimal(20,2))")


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double, or null if the divisor is null or 0."""
    dividend = col(dividend) if isinstance(dividend, str) else dividend
    return try_divide(dividend.cast("double"), divisor)


def as_double(name: str) -> Column:
    return col(name).cast("double").alias(name)


def is_finite(name: str) -> Column:
    """Return false for both infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(name) < float("inf")


def mean_rating(name: str) -> Column:
    """Return the mean of the finite ratings, rounded half up to two decimal places.

    Ratings use their shortest decimal representation, so 4.1 is exactly 4.1. Casting a double to
    decimal is slow, so only ratings that are not multiples of 0.01 are cast. If a rating has more
    than ten integer digits, it overflows the decimal and its group falls back to double precision.
    """
    hundredths = f"rint({name} * 100)"
    is_fixed_point = f"abs({name}) < 100 AND {hundredths} / 100 = {name}"
    fixed_point = f"if({is_fixed_point}, bigint({hundredths}), NULL)"
    decimal = f"if({is_fixed_point}, NULL, try_cast({name} AS decimal(28,18)))"
    exact_sum = f"coalesce(sum({fixed_point}), 0) * 0.01 + coalesce(sum({decimal}), 0)"
    exact_mean = f"double(round(try_divide({exact_sum}, count({fixed_point}) + count({decimal})), 2))"
    finite = f"if(abs({name}) < double('inf'), {name}, NULL)"
    # Scaling by a power of two is lossless and prevents the sum from overflowing.
    approx_mean = f"round(avg({finite} / pow(2, 64)) * pow(2, 64), 2)"
    return expr(f"if(max(abs({finite})) < 1e10, {exact_mean}, {approx_mean})")
