"""Randomized checks of the column functions against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

from tradeflow.functions.numeric import coerce_numeric
from tradeflow.functions.time import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS, epoch_to_date

EIGHT = Decimal("0.00000001")
WIDE = Context(prec=200, Emax=10**6, Emin=-10**6)


def _expected_decimal(text: str):
    t = text.strip()
    if not t or any(c not in "0123456789+-.eE" for c in t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(EIGHT, rounding=ROUND_HALF_UP, context=WIDE) if abs(d) < Decimal(10) ** 31 else None
    if q is None or abs(q) >= Decimal(10) ** 30:
        return None
    return q


def _random_number_text(rng: random.Random) -> str:
    sign = rng.choice(["", "-", "+"])
    whole = str(rng.randint(0, 10 ** rng.randint(0, 32)))
    frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 12)))
    text = sign + whole + ("." + frac if frac or rng.random() < 0.1 else "")
    if rng.random() < 0.2:
        text += rng.choice(["e", "E"]) + rng.choice(["", "-", "+"]) + str(rng.randint(0, 40))
    if rng.random() < 0.1:
        text = rng.choice([" ", "\t"]) + text + rng.choice([" ", "\n"])
    if rng.random() < 0.05:
        text = text.replace(".", ",")
    return text


def test_coerce_numeric_matches_decimal_rounding(spark):
    rng = random.Random(11)
    texts = [_random_number_text(rng) for _ in range(3000)] + ["NaN", "Infinity", "-Infinity", "n/a", "", "1e",
                                                               ".", "-", "1..2", "0x1F"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    got = {r.i: r.d for r in df.select("i", coerce_numeric("x").alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _expected_decimal(t), (t, got[i])


def test_epoch_to_date_matches_python(spark):
    rng = random.Random(5)
    values = [rng.randint(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS) for _ in range(2000)]
    values += [MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS - 1, MAX_EPOCH_SECONDS + 1, 0, -1]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s bigint")
    got = {r.i: r.d for r in df.select("i", epoch_to_date("s").alias("d")).collect()}
    base = dt.datetime(1, 1, 1)
    for i, v in enumerate(values):
        if MIN_EPOCH_SECONDS <= v <= MAX_EPOCH_SECONDS:
            expected = (base + dt.timedelta(seconds=v - MIN_EPOCH_SECONDS)).strftime("%Y-%m-%d %H:%M:%S")
            expected = expected.rjust(19, "0")
        else:
            expected = None
        assert got[i] == expected, (v, got[i], expected)
