"""Join helpers.

Spark chooses between broadcast and shuffle joins by the measured bytes of the
sides.  Where the join key is known to be skewed (a partner holding a large
share of the orders), :func:`salted_equi_join` spreads it in either case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32


def salted_equi_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, spread_by: str,
                     salts: int = SALTS, extra_condition=None) -> DataFrame:
    """Inner join of ``big`` and ``small`` on ``big_key == small_key`` with the
    join key salted.

    Each big row gets a salt from ``spread_by`` (e.g. the order id); the small
    side is repeated once per salt value.  A key holding a large share of the
    big side is then spread over ``salts`` tasks instead of one.
    """
    b = big.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond = (b[big_key] == s[small_key]) & (b["_salt"] == s["_salt"])
    if extra_condition is not None:
        cond = cond & extra_condition(b, s)
    return b.join(s, cond).drop(b["_salt"]).drop(s["_salt"])
