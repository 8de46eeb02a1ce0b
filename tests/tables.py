"""Small tables written by tests into a temporary folder, in the layout the jobs read."""

from __future__ import annotations

import json

FEED_DDL = (
    "response_id BIGINT, requested_at TIMESTAMP_NTZ, start_date STRING, end_date STRING, "
    "http_status INT, body STRING"
)
APPROACH_DDL = (
    "id BIGINT, name STRING, is_potentially_hazardous_asteroid BOOLEAN, "
    "estimated_diameter_min_km DOUBLE, estimated_diameter_max_km DOUBLE, "
    "relative_velocity_km_sec DOUBLE, miss_distance_km DOUBLE, searching_date DATE"
)
STAGED_DDL = "batch_id BIGINT, seq BIGINT, staged_at TIMESTAMP_NTZ, " + APPROACH_DDL
RESORTS_DDL = "resort_name STRING, state STRING"
SALES_DDL = (
    "transaction_id STRING, price BIGINT, date_of_transfer DATE, postcode STRING, type STRING, "
    "is_new BOOLEAN, duration STRING, paon STRING, street STRING, town STRING, county STRING, "
    "record_status STRING"
)
CODES_DDL = "name STRING, code STRING"

DDL = {
    "neo_feed": FEED_DDL,
    "neo_approaches": APPROACH_DDL,
    "neo_staged": STAGED_DDL,
    "resorts": RESORTS_DDL,
    "price_paid": SALES_DDL,
    "street_codes": CODES_DDL,
}


def write_tables(spark, folder, **tables):
    """Write each ``name=rows`` as ``folder/name.parquet`` with the table's schema."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, DDL[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def approach(id_, dist, vel="10", dmin=0.25, dmax=0.5, name="alpha", hazardous=True, extra=None):
    """One feed object as a JSON-ready dict (made up for the tests)."""
    o = {
        "id": id_,
        "name": name,
        "is_potentially_hazardous_asteroid": hazardous,
        "estimated_diameter": {"kilometers": {"estimated_diameter_min": dmin, "estimated_diameter_max": dmax}},
        "close_approach_data": [
            {"relative_velocity": {"kilometers_per_second": vel}, "miss_distance": {"kilometers": dist}}
        ],
    }
    if extra:
        o.update(extra)
    return o


def small_feed_map():
    """A date map with a diameter tie, a second approach to ignore, a zero velocity,
    one id on two dates, an empty day and unsorted date keys (made up)."""
    alpha = approach("101", "36000000", vel="10")
    alpha["close_approach_data"].append(
        {"relative_velocity": {"kilometers_per_second": "10"}, "miss_distance": {"kilometers": "1"}}
    )
    beta = approach(102, 25000000, vel=25, dmin="0.25", dmax="0.5", name="beta", hazardous=False)
    early = approach("101", "50000000", vel="0", dmin=0.1, dmax=0.2)
    return {"2024-01-02": [alpha, beta], "2024-01-01": [early], "2024-01-03": []}


def body(date_map):
    return json.dumps({"links": {}, "element_count": 3, "near_earth_objects": date_map})
