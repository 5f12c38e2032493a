"""Weather effects on delay against a plain regression with one column for every airport, airline and hour."""

import datetime as dt

import numpy as np

from tarmac.functions.weather import WEATHER_FLAGS
from tarmac.plans.delay_effects import delay_effects

SCHEMA = "airport_origin_dk int, airline string, flight_scheduled_ts timestamp_ntz, weather_type_dk string, dep_delay_min double"


def departures(n, drizzle=True):
    """Made-up departures; snow never falls, and fog comes with every drizzle."""
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(n):
        cold, rain, thunder, wet = (int(x) for x in rng.random(4) < (0.3, 0.4, 0.1, 0.2))
        code = f"{cold}{rain}0{thunder}{wet * drizzle}{wet}"
        airport, hour = int(rng.integers(9)), int(rng.integers(24))
        delay = None if rng.random() < 0.05 else float(1000 * airport + hour + 7 * rain - 3 * cold + rng.normal(0, 5))
        rows.append((airport, [None, "QX", "qx", "ZZ"][rng.integers(4)], dt.datetime(2024, 1, 1 + airport, hour, 30), code, delay))
    return rows


def plain_regression(rows):
    rows = [r for r in rows if r[4] is not None]
    keys = [sorted({str(f(r)) for r in rows}) for f in (lambda r: r[0], lambda r: r[1], lambda r: r[2].hour)]
    x = np.array([[float(str(v) == k) for v, ks in zip((r[0], r[1], r[2].hour), keys) for k in ks] + [float(c) for c in r[3]] for r in rows])
    y = np.array([r[4] for r in rows])
    effects, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-10)
    spread = np.sum((y - x @ effects) ** 2) / (len(rows) - rank) * np.diag(np.linalg.pinv(x.T @ x, rcond=1e-10))
    return effects[-6:], np.sqrt(spread[-6:])


def test_effects_equal_a_plain_regression(spark):
    rows = departures(600, drizzle=False)
    effects, errors = plain_regression(rows)
    got = {r.flag: r for r in delay_effects(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, flag in enumerate(WEATHER_FLAGS):
        assert got[flag].facts == sum(r[3][i] == "1" for r in rows if r[4] is not None)
        if flag in ("snow", "drizzle"):
            assert got[flag].effect is got[flag].std_error is None
        else:
            assert np.allclose((got[flag].effect, got[flag].std_error), (effects[i], errors[i]), rtol=1e-6)


def test_flags_that_always_come_together_have_no_effect_of_their_own(spark):
    got = {r.flag: r.effect for r in delay_effects(spark.createDataFrame(departures(300), SCHEMA)).collect()}
    assert got["drizzle"] is got["fog_mist"] is None and abs(got["rain"] - 7) < 3


def test_no_departures_leave_all_effects_open(spark):
    got = delay_effects(spark.createDataFrame([], SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(flag, 0, None, None) for flag in WEATHER_FLAGS]
