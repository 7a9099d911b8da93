"""Small invented input files with hand-derived expected results.

All rows are made up for the tests: three load files with mixed layouts, a
zone coordinate file with bad entries, stations with observations, and a
weather export spanning ten years.
"""

from __future__ import annotations

import datetime as dt
import os

from tests.conftest import write_text

LOAD_A = """Datetime_Beginning_EPT,Zone,Load_Area,MW
2025-11-03 00:00:00,x, aeco ,100
2025-11-10 00:00:00,x,AECO,101
2025-11-03 01:00:00,x,AECO,101
2025-11-10 01:00:00,x,AECO,102
2025-11-04 00:00:00,x,AECO,200
2025-11-02 01:00:00,x,AECO,90
2025-11-02 01:00:00,x,AECO,80
2025-11-03 00:00:00,x,BC,
2025-11-30 05:00:00,x,BC,NaN
2025-11-03 02:00:00,x,,7
2025-11-03 02:00:00,x,NA,7
not-a-date,x,AECO,7
"""

# Different column order and timestamp layout.
LOAD_B = """mw,load_area,datetime_beginning_ept
999,AECO,11/3/2025 12:00:00 AM
400,bc,11/3/2025 12:00:00 AM
50,BC,3/9/2025 2:00:00 AM
"""

LOAD_C = "datetime_beginning_ept,load_area,mw\n" + "".join(
    f"2025-11-03 {h:02d}:00:00,PAD,{10 * h}\n" for h in range(3, 24)
)


def load_files(root: str, with_c: bool = True) -> str:
    """Write the load files into ``root``/load and return a glob over them."""
    write_text(os.path.join(root, "load", "load_a.csv"), LOAD_A)
    write_text(os.path.join(root, "load", "load_b.csv"), LOAD_B)
    if with_c:
        write_text(os.path.join(root, "load", "load_c.csv"), LOAD_C)
    return os.path.join(root, "load", "*.csv")


ZONES_JSON = """{"Z1": [40.0, -75.0], "Z2": [40.0, -75.0], "Z3": ["41.5", "-80.25"],
 "FAR": [10.0, 10.0], "BAD": [40.0], "WORSE": 3}"""


def zone_file(root: str) -> str:
    return write_text(os.path.join(root, "zones.json"), ZONES_JSON)


def sites(spark):
    return spark.createDataFrame(
        [("site_a", 40.1, -75.0), ("site_b", 41.5, -80.0), ("site_c", 39.0, -75.0)],
        "site_id string, lat double, lon double",
    )


def observations(spark):
    rows = [
        ("site_a", dt.datetime(2025, 10, 31, 23), 1.0, 50.0, 0.0),
        ("site_a", dt.datetime(2025, 11, 1, 0), 2.0, None, 0.0),
        ("site_a", dt.datetime(2025, 11, 30, 23), 3.0, 70.0, 0.0),
        ("site_a", dt.datetime(2025, 12, 1, 0), 4.0, 80.0, 0.0),
        ("site_b", dt.datetime(2025, 10, 15, 12), 5.0, 60.0, 0.0),
        ("site_c", dt.datetime(2025, 11, 15, 12), 6.0, 60.0, 0.0),
    ]
    return spark.createDataFrame(rows, "site_id string, obs_time timestamp_ntz, temp double, rhum double, snow double")


SPLIT_CSV = """obs_time,zone,temp,note
2015-06-01 00:00:00,Z1,1,unrouted
2017-06-01 00:00:00,Z1,2,unrouted
2018-01-01 00:00:00,Z1,3,2018
2024-12-31 23:00:00,Z1,4,2024
2025-01-01 00:00:00,Z1,5,2025_jan_oct
2025-10-31 23:00:00,Z1,6,2025_jan_oct
2025-11-01 00:00:00,Z1,7,2025_nov
2025-12-01 00:00:00,Z1,8,unrouted
2026-01-01 00:00:00,Z1,9,unrouted
garbage,Z1,10,dropped
"""


def default_periods(spark):
    rows = [(str(y), dt.datetime(y, 1, 1), dt.datetime(y + 1, 1, 1)) for y in range(2018, 2025)]
    rows += [
        ("2025_jan_oct", dt.datetime(2025, 1, 1), dt.datetime(2025, 11, 1)),
        ("2025_nov", dt.datetime(2025, 11, 1), dt.datetime(2025, 12, 1)),
    ]
    return spark.createDataFrame(rows, "label string, start_ts timestamp_ntz, end_ts timestamp_ntz")
