"""Exact volume-weighted price statistics as Spark column expressions.

Prices are rounded half up to 4 places and turned into integer ticks of
0.0001. The weighted sums of ticks are exact decimals, so the result does not
depend on how rows are partitioned or in which order partial aggregates merge,
and the mean is rounded exactly. For a market with weight W = sum(v),
S1 = sum(v*t) and S2 = sum(v*t*t):

    mean  = S1 / W
    var   = (W*S2 - S1*S1) / W^2        (weighted population variance)

S2 is accumulated as three decimal sums over a split of the tick value
t = hi*10^9 + lo, which keeps every term within 38 digits. When a combined
value does not fit in 38 digits (absurd prices with huge volumes) the
statistic falls back to double arithmetic on the same sums.

Everything stays inside whole-stage code generation; there is no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TICKS_PER_UNIT = 10_000
# Largest value a DECIMAL(15,4) money column holds.
MONEY_TYPE = "decimal(15,4)"
SPLIT = 10**9


def price_ticks(price: Column) -> Column:
    """Price rounded half up to 4 places, as an integer count of 0.0001 ticks."""
    rounded = price.try_cast("decimal(24,4)")
    return (rounded * F.lit(TICKS_PER_UNIT)).try_cast("decimal(24,0)")


def with_ticks(rows: DataFrame) -> DataFrame:
    """Rows with their price in ticks and its two parts, worked out once for all sums over them."""
    ticks = rows.withColumn("_ticks", price_ticks(F.col("price"))).withColumn("_hi", _int_div(F.col("_ticks"), SPLIT))
    return ticks.withColumn("_lo", F.col("_ticks") - F.col("_hi") * F.lit(SPLIT))


def moment_aggs(prefix: str, volume: Column, price: Column, condition: Column | None = None, ticked: bool = False) -> list[Column]:
    """Aggregate expressions for the weighted moments of one side of a market.

    ``condition`` limits the rows (for example ``buy``); ``None`` takes all.
    The results are named ``<prefix>_w``, ``_n``, ``_s1``, ``_a``, ``_b``,
    ``_c``, ``_inexact``, ``_d1``, ``_d2`` and are turned into statistics by
    :func:`weighted_mean` and :func:`weighted_stddev`. ``ticked`` rows come from :func:`with_ticks`.
    """
    cond = F.lit(True) if condition is None else condition
    v_dec = volume.cast("decimal(10,0)")
    if ticked:
        t, hi, lo = F.col("_ticks"), F.col("_hi"), F.col("_lo")
    else:
        t = price_ticks(price)
        hi = _int_div(t, SPLIT)
        lo = t - hi * F.lit(SPLIT)
    p_double = price.try_cast("decimal(24,4)").cast("double")

    def when(x: Column) -> Column:
        return F.when(cond, x)

    return [
        F.sum(when(volume.cast("long"))).alias(f"{prefix}_w"),
        F.count_if(cond).cast("long").alias(f"{prefix}_n"),
        F.try_sum(when(F.try_multiply(v_dec, t))).alias(f"{prefix}_s1"),
        F.try_sum(when(F.try_multiply(F.try_multiply(v_dec, hi), hi))).alias(f"{prefix}_a"),
        F.try_sum(when(F.try_multiply(F.try_multiply(v_dec, hi), lo))).alias(f"{prefix}_b"),
        F.try_sum(when(F.try_multiply(F.try_multiply(v_dec, lo), lo))).alias(f"{prefix}_c"),
        # Rows whose price does not fit the tick range are summed only in double; without volume they add nothing.
        F.count_if(cond & price.isNotNull() & t.isNull() & (volume != 0)).alias(f"{prefix}_inexact"),
        F.sum(when(volume.cast("double") * p_double)).alias(f"{prefix}_d1"),
        F.sum(when(volume.cast("double") * p_double * p_double)).alias(f"{prefix}_d2"),
    ]


def merged_moments(prefix: str) -> list[Column]:
    """Sums of :func:`moment_aggs` over several groups, from the sums of each.

    A sum that overflowed in one group stays NULL.
    """

    def exact(name: str) -> Column:
        sums = F.col(f"{prefix}_{name}")
        whole = F.count_if((F.col(f"{prefix}_n") > 0) & sums.isNull()) == 0
        return F.when(whole, F.try_sum(sums)).alias(f"{prefix}_{name}")

    plain = [F.sum(f"{prefix}_{name}").alias(f"{prefix}_{name}") for name in ("w", "n", "inexact", "d1", "d2")]
    return plain + [exact(name) for name in ("s1", "a", "b", "c")]


def _int_div(col: Column, divisor: int) -> Column:
    """Integer part of ``col / divisor`` for an integral decimal, exactly."""
    # Decimal remainder is exact; subtracting it leaves an exact multiple.
    rem = col % F.lit(divisor)
    return ((col - rem) / F.lit(divisor)).cast("decimal(24,0)")


def _exact_ok(prefix: str) -> Column:
    return (
        F.col(f"{prefix}_s1").isNotNull()
        & F.col(f"{prefix}_a").isNotNull()
        & F.col(f"{prefix}_b").isNotNull()
        & F.col(f"{prefix}_c").isNotNull()
        & (F.col(f"{prefix}_inexact") == 0)
    )


def weighted_mean(prefix: str) -> Column:
    """sum(v*p)/sum(v) rounded half up to 4 places as DECIMAL(15,4).

    NULL when sum(v) is 0 or the mean exceeds 99,999,999,999.9999.
    """
    w = F.col(f"{prefix}_w")
    s1 = F.col(f"{prefix}_s1")
    w_dec = w.cast("decimal(20,0)")
    num = F.try_add(F.try_multiply(F.abs(s1), F.lit(2).cast("decimal(1,0)")), w_dec)
    den = F.try_multiply(w_dec, F.lit(2).cast("decimal(1,0)"))
    # Exact half-up rounding of |S1|/W to whole ticks, sign restored after.
    q = (num - num % den) / den
    ticks = F.when(s1 < 0, -q).otherwise(q)
    exact = (ticks / F.lit(TICKS_PER_UNIT)).try_cast(MONEY_TYPE)
    approx = (F.col(f"{prefix}_d1") / w.cast("double")).try_cast(MONEY_TYPE)
    usable = w.isNotNull() & (w != 0)
    return F.when(~usable, F.lit(None).cast(MONEY_TYPE)).when(
        _exact_ok(prefix) & num.isNotNull() & den.isNotNull(), exact
    ).otherwise(approx)


def _whole_mean(prefix: str) -> tuple[Column, Column]:
    """The whole-tick mean and what is left of the weighted sum beyond it; NULL without weight."""
    w = F.nullif(F.col(f"{prefix}_w"), F.lit(0)).cast("decimal(20,0)")
    rest = F.col(f"{prefix}_s1") % w
    return ((F.col(f"{prefix}_s1") - rest) / w).cast("decimal(24,0)"), rest


def with_means(moments: DataFrame, *prefixes: str) -> DataFrame:
    """Moments with the mean that deviations are centred on, worked out once for each side."""
    parts = {prefix: _whole_mean(prefix) for prefix in prefixes}
    found = moments.withColumns({f"{p}_{name}": part for p, both in parts.items() for name, part in zip(("mean", "rest"), both)})
    return found.withColumns({f"{p}_mean_hi": _int_div(F.col(f"{p}_mean"), SPLIT) for p in prefixes})


def _centred_variance(prefix: str, centred: bool) -> Column:
    """The variance in squared ticks, from sums centred on the whole-tick mean.

    Centring before the parts are combined keeps every term small when prices are
    close together, however high they are. Terms beyond 38 digits only arise from
    prices far apart, where doubles lose nothing that matters.
    """
    w = F.col(f"{prefix}_w").cast("decimal(20,0)")
    if centred:
        mean, r, hi = (F.col(f"{prefix}_{name}") for name in ("mean", "rest", "mean_hi"))
    else:
        mean, r = _whole_mean(prefix)
        hi = _int_div(mean, SPLIT)
    lo = (mean - hi * F.lit(SPLIT)).cast("decimal(10,0)")
    hi = hi.cast("decimal(15,0)")
    times = F.try_multiply
    parts = [
        (F.try_subtract(F.col(f"{prefix}_a"), times(times(w, hi), hi)), SPLIT * SPLIT),
        (F.try_subtract(F.col(f"{prefix}_b"), times(times(w, hi), lo)), 2 * SPLIT),
        (F.try_subtract(F.col(f"{prefix}_c"), times(times(w, lo), lo)), 1),
        (times(mean, r), -2),
    ]
    exact = rough = None
    for term, factor in parts:
        scaled = times(term, F.lit(factor).cast("decimal(19,0)"))
        exact = scaled if exact is None else F.try_add(exact, scaled)
        part = term.cast("double") * F.lit(float(factor))
        rough = part if rough is None else rough + part
    rest = r.cast("double") / w.cast("double")
    return F.coalesce(exact.cast("double"), rough) / w.cast("double") - rest * rest


def weighted_stddev(prefix: str, centred: bool = False) -> Column:
    """Weighted population deviation sqrt(sum(v*p^2)/sum(v) - mean^2).

    Rounded to 4 places as DECIMAL(15,4); 0 for a single price, NULL when
    sum(v) is 0 or the value exceeds 99,999,999,999.9999. ``centred`` moments come from
    :func:`with_means`.
    """
    w = F.col(f"{prefix}_w")
    variance = _centred_variance(prefix, centred)
    dev_ticks = F.floor(F.sqrt(F.greatest(variance, F.lit(0.0))) + F.lit(0.5))
    exact = (dev_ticks.cast("decimal(20,0)") / F.lit(TICKS_PER_UNIT)).try_cast(MONEY_TYPE)
    mean_d = F.col(f"{prefix}_d1") / w.cast("double")
    var_d = F.col(f"{prefix}_d2") / w.cast("double") - mean_d * mean_d
    approx = F.sqrt(F.greatest(var_d, F.lit(0.0))).try_cast(MONEY_TYPE)
    usable = w.isNotNull() & (w != 0)
    return F.when(~usable, F.lit(None).cast(MONEY_TYPE)).when(
        _exact_ok(prefix), exact
    ).otherwise(approx)


def best_price(price: Column, condition: Column, highest: bool) -> Column:
    """Greatest (bid) or least (ask) price of the rows meeting ``condition``, rounded to money."""
    p = F.when(condition, price.try_cast("decimal(24,4)"))
    agg = F.max(p) if highest else F.min(p)
    return agg.try_cast(MONEY_TYPE)
