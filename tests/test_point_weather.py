"""Point weather blended from nearby stations, checked against a plain-Python
statement of the same rule and against hand-worked values.

All stations, zones and observations here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from gridcast.operators import weather as W

RADIUS, MAX_N, ALT_RANGE, W_DIST, W_ALT, LAPSE = 35.0, 4, 350.0, 0.6, 0.4, 0.0065
MEASURES = ("temp", "dwpt", "rhum", "prcp", "wspd", "pres", "coco")
OBS_SCHEMA = ("site_id long, obs_time timestamp_ntz, temp double, dwpt double, rhum double, prcp double, "
              "wspd double, pres double, coco double, loaded_at timestamp_ntz")


def _km(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, max(0.0, a))))


def _round1(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN))


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def brute_point_weather(zones, sites, obs, method):
    """The blending rule written out row by row; zones are (zone, lat, lon)."""
    out = {}
    for zone, lat, lon in zones:
        near = sorted((_km(lat, lon, s_lat, s_lon), sid, elev) for sid, s_lat, s_lon, elev in sites
                      if s_lat is not None and s_lon is not None and _km(lat, lon, s_lat, s_lon) <= RADIUS)
        elevs = [e for _, _, e in near[:MAX_N] if e is not None]
        if not elevs:
            continue
        alt = sum(elevs) / len(elevs)
        kept = [(d, sid, e, (1 - d / RADIUS) * W_DIST + (1 - abs(alt - e) / ALT_RANGE) * W_ALT)
                for d, sid, e in near if e is not None and abs(alt - e) < ALT_RANGE]
        picks = sorted(kept, key=lambda t: (-t[3], t[0], t[1]))[:MAX_N]
        rank = {sid: (i + 1, e, score) for i, (_, sid, e, score) in enumerate(picks)}
        hours = {}
        for row in obs:
            sid, t = row[0], row[1]
            if sid in rank:
                hours.setdefault(t.replace(minute=0, second=0, microsecond=0), []).append(row)
        for hour, rows in hours.items():
            values = []
            for i, m in enumerate(MEASURES):
                got = []
                for row in rows:
                    r, e, score = rank[row[0]]
                    v = row[2 + i]
                    if _missing(v):
                        continue
                    if m == "temp":
                        v = v + LAPSE * (e - alt)
                    got.append(((r, row[1], row[9], v), score, v))
                if not got:
                    values.append(None)
                elif method == "nearest":
                    values.append(_round1(min(got)[0][3]))
                else:
                    den = sum(s for _, s, _ in got)
                    values.append(None if den == 0 else _round1(sum(s * v for _, s, v in got) / den))
            out[(hour, zone)] = tuple(values)
    return out


def _result(df):
    return {(r.timestamp, r.zone): tuple(r[m] for m in MEASURES) for r in df.collect()}


def _same(got, want):
    assert set(got) == set(want)
    for k, w in want.items():
        for a, b in zip(got[k], w):
            assert (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9), (k, got[k], w)


def _frames(spark, zones, sites, obs):
    return (
        spark.createDataFrame(zones, "zone string, lat double, lon double"),
        spark.createDataFrame(sites, "site_id long, lat double, lon double, elevation_m double"),
        spark.createDataFrame(obs, OBS_SCHEMA),
    )


T0 = dt.datetime(2025, 11, 3, 10)
LOADED = dt.datetime(2025, 11, 4)
NAN = float("nan")

# P and Q share a point; FAR has no station in range.
ZONES = [("P", 40.0, -75.0), ("Q", 40.0, -75.0), ("FAR", 10.0, 10.0)]
SITES = [
    (1, 40.05, -75.0, 100.0),   # 5.6 km
    (2, 40.10, -75.0, 300.0),   # 11.1 km
    (3, 40.20, -75.0, 900.0),   # 22.2 km, too high for the point
    (4, 40.25, -75.0, None),    # 27.8 km, no elevation
    (5, 40.28, -75.0, 150.0),   # 31.1 km
    (6, 40.50, -75.0, 400.0),   # 55.6 km, out of range
    (7, None, -75.0, 100.0),    # no latitude
]


def _obs(site, minutes, temp=None, rhum=None, pres=None, loaded=LOADED):
    return (site, T0 + dt.timedelta(minutes=minutes), temp, None, rhum, None, None, pres, None, loaded)


OBS = [
    _obs(2, 0, temp=10.0),
    _obs(2, 30, temp=11.0, rhum=NAN),
    _obs(1, 20, temp=12.0, rhum=50.0),
    _obs(5, 5, temp=NAN, rhum=40.0, pres=1010.0),
    _obs(3, 0, temp=0.0, rhum=1.0, pres=1.0),      # not picked
    _obs(6, 0, temp=0.0, rhum=1.0, pres=1.0),      # not picked
    _obs(1, 60, temp=20.0),                         # next hour
    _obs(1, 60, temp=20.0),                         # repeated row
    _obs(9, 0, temp=5.0),                           # unknown station
]


def test_picks_follow_altitude_band_and_score(spark):
    zones, sites, _ = _frames(spark, ZONES, SITES, OBS[:1])
    picks = sorted((r.zone, r.rank, r.site_id, round(r.point_alt_m, 3)) for r in W.point_sites(zones, sites).collect())
    # Point altitude: mean of 100, 300 and 900 (site 4 has none); 3 falls outside the band.
    assert picks == [("P", 1, 2, 433.333), ("P", 2, 1, 433.333), ("P", 3, 5, 433.333),
                     ("Q", 1, 2, 433.333), ("Q", 2, 1, 433.333), ("Q", 3, 5, 433.333)]


def test_nearest_blend_hand_worked(spark):
    zones, sites, obs = _frames(spark, ZONES, SITES, OBS)
    got = _result(W.point_weather(obs, W.point_sites(zones, sites)))
    hour = T0
    # temp: site 2's first reading moved to the point's altitude, 10 + 0.0065 * (300 - 433.33).
    # rhum: site 2 has none (NaN), site 1 has 50. pres: only site 5 has it.
    assert got[(hour, "P")] == (9.1, None, 50.0, None, None, 1010.0, None)
    assert got[(hour, "Q")] == got[(hour, "P")]
    # The next hour: site 1 only, 20 + 0.0065 * (100 - 433.33).
    assert got[(hour + dt.timedelta(hours=1), "P")][0] == 17.8
    assert {z for _, z in got} == {"P", "Q"}


@pytest.mark.parametrize("method", ["nearest", "weighted"])
def test_blend_equals_row_by_row_rule(spark, method):
    zones, sites, obs = _frames(spark, ZONES, SITES, OBS)
    got = _result(W.point_weather(obs, W.point_sites(zones, sites), method=method))
    _same(got, brute_point_weather(ZONES, SITES, OBS, method))


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("method", ["nearest", "weighted"])
def test_random_stations_equal_row_by_row_rule(spark, seed, method):
    rnd = random.Random(seed)
    zones = [(f"Z{i}", 40 + rnd.uniform(-0.5, 0.5), -75 + rnd.uniform(-0.5, 0.5)) for i in range(6)]
    zones.append(("TWIN", zones[0][1], zones[0][2]))
    sites = [(100 + i, 40 + rnd.uniform(-0.7, 0.7), -75 + rnd.uniform(-0.7, 0.7),
              None if rnd.random() < 0.1 else rnd.uniform(0, 800)) for i in range(40)]
    obs = []
    for _ in range(600):
        sid = rnd.choice(sites)[0]
        t = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 6 * 60))
        vals = [None if rnd.random() < 0.2 else round(rnd.uniform(-10, 40), 2) for _ in MEASURES]
        loaded = t + dt.timedelta(minutes=rnd.randrange(0, 90))
        obs.append((sid, t, *vals, loaded))
    obs += obs[:25]  # repeated rows
    zdf, sdf, odf = _frames(spark, zones, sites, obs)
    got = _result(W.point_weather(odf, W.point_sites(zdf, sdf), method=method))
    want = brute_point_weather(zones, sites, obs, method)
    assert want
    _same(got, want)


def test_unknown_method(spark):
    zones, sites, obs = _frames(spark, ZONES, SITES, OBS)
    with pytest.raises(ValueError, match="method"):
        W.point_weather(obs, W.point_sites(zones, sites), method="kriging")
