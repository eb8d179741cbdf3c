"""Exact decimal rates with half-up rounding.

Rates divide a count by minutes of ice time. Minutes are ``seconds / 60``
rounded half-up to 6 places, the quotient is rounded half-up to 6 places,
and that is rounded half-up to the output scale. Doing the same in floating
point drifts (7 goals in 7 seconds is 3599.99 per 60, not 3600), so every
step here is exact integer arithmetic on 64-bit longs (SQL ``div``), without
allocating decimals.

A quotient is worked out like a long division, three digits at a time, so that
its parts stay small: counts up to 10^11 and 10^12 seconds in one group are
exact. Anything larger raises Spark's overflow error, never a wrong number.

:func:`with_rates` takes a rounded floating-point quotient where it is certain to
round like the exact one, and works out the exact one for all others. The long
division stands in a lambda, apart from the code that Spark generates for a row:
written out for every rate, it made methods too large for the JVM to compile.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICRO = 10**6


def _long(c: Column | int) -> Column:
    col = c if isinstance(c, Column) else F.lit(c)
    return col.cast("bigint")


def div_half_up(num: Column | int, den: Column | int) -> Column:
    """``round_half_up(num / den)`` for integral operands, as bigint.

    Half-way cases round away from zero. NULL operands give NULL. Exact while
    ``2 * |num| + |den|`` fits in a long. Best used on column references:
    each operand appears several times in the result.
    """
    n, d = _long(num), _long(den)
    a = F.abs(n) * 2 + F.abs(d)
    b = F.abs(d) * 2
    q = F.call_function("div", a, b)
    negative = (n < 0) != (d < 0)
    return F.when(negative & (q != 0), -q).otherwise(q)


def micro_minutes(seconds: Column) -> Column:
    """Minutes in millionths: ``seconds / 60`` rounded half-up to 6 places, times 10^6."""
    return div_half_up(_long(seconds) * _MICRO, 60)


def _micro_quotient(num: Column, minutes: Column) -> Column:
    """``num`` by ``minutes`` (in millionths), rounded half-up to 6 places, times 10^6."""
    size = F.abs(minutes)
    rest = F.abs(num) * _MICRO
    quotient, rest = F.call_function("div", rest, size), rest % size
    for _ in range(2):
        quotient, rest = quotient * 1000 + F.call_function("div", rest * 1000, size), rest * 1000 % size
    quotient += (rest * 2 >= size).cast("bigint")
    return F.when((num < 0) != (minutes < 0), -quotient).otherwise(quotient)


def whole_minutes(seconds: Column) -> Column:
    """Seconds to minutes rounded half-up to a whole number, as bigint."""
    return div_half_up(seconds, 60)


def guarded_percentage(num: Column, den: Column, scale: int = 2) -> Column:
    """``100 * num / den`` in floating point, rounded; a zero denominator counts as 1."""
    guarded = F.when(den == 0, F.lit(1)).otherwise(den)
    return F.round(num.cast("double") * F.lit(100.0) / guarded.cast("double"), scale)


@dataclass(frozen=True)
class Rate:
    """One rate column: ``numerator`` per minute (or per 60 minutes) of ``seconds``.

    ``per60`` multiplies the numerator by 60. A zero ``seconds`` counts as
    one second (``zero_as="second"``) or one minute (``zero_as="minute"``).
    ``null_as`` replaces a NULL result.
    """

    name: str
    numerator: Column
    seconds: str
    scale: int
    per60: bool = False
    zero_as: str = "second"
    null_as: float | None = None


def with_rates(df: DataFrame, rates: Sequence[Rate]) -> DataFrame:
    """``df`` plus one double column per :class:`Rate`, computed exactly."""
    base = list(df.columns)
    minutes: dict[tuple[str, str], str] = {}
    for r in rates:
        minutes.setdefault((r.seconds, r.zero_as), f"_m{len(minutes)}")

    def guarded_minutes(seconds: str, zero_as: str) -> Column:
        s = F.col(seconds)
        if zero_as == "minute":
            return F.when(s == 0, F.lit(_MICRO).cast("bigint")).otherwise(micro_minutes(s))
        return micro_minutes(F.when(s == 0, F.lit(1)).otherwise(s))

    staged = df.select(
        *base,
        *[guarded_minutes(s, z).alias(m) for (s, z), m in minutes.items()],
        *[
            (_long(r.numerator) * (60 if r.per60 else 1)).alias(f"_n{i}")
            for i, r in enumerate(rates)
        ],
    )
    of = [minutes[(r.seconds, r.zero_as)] for r in rates]
    units = [F.col(f"_n{i}").cast("double") * float(_MICRO * 10**r.scale) / F.col(m) for i, (r, m) in enumerate(zip(rates, of))]
    staged = staged.select("*", *[x.alias(f"_x{i}") for i, x in enumerate(units)])
    out = []
    for i, (r, m) in enumerate(zip(rates, of)):
        x = F.col(f"_x{i}")
        # Rounding to 6 places first shifts a value by half a millionth at most.
        clear = (F.abs(x) < 1e9) & (F.abs(F.abs(x - F.rint(x)) - 0.5) > 10.0 ** (r.scale - 5))
        exact = F.transform(F.array(F.struct(F.col(f"_n{i}").alias("n"), F.col(m).alias("m"))), lambda y: _micro_quotient(y["n"], y["m"]))[0]
        whole = F.when(clear, F.rint(x) + 0.0).otherwise(div_half_up(exact, 10 ** (6 - r.scale)).cast("double"))
        value = whole / F.lit(float(10**r.scale))
        if r.null_as is not None:
            value = F.coalesce(value, F.lit(float(r.null_as)))
        out.append(value.alias(r.name))
    return staged.select(*base, *out)

