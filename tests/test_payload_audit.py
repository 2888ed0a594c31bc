"""Payload audits against plain Python over the landed bodies."""

import json
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tarmac import schemas as S
from tarmac.plans import payload_audit
from tests.conftest import assert_same_rows

JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def profile(payloads):
    seen = defaultdict(list)
    for p in payloads:
        try:
            body = json.loads(p["body"], parse_constant=lambda x: json.loads("!"))
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict):
            continue
        records = body.get("records")
        objects = [("", body)] + [("records.", r) for r in (records if isinstance(records, list) else []) if isinstance(r, dict)]
        for prefix, members in objects:
            for name, value in members.items():
                seen[p["feed"], prefix + name, JSON_TYPES[type(value)]].append((p["payload_id"], p["_ingested_at"]))
    return [
        (*key, key[1] in payload_audit.DECLARED_FIELDS.get(key[0], []), len(found), len({i for i, _ in found}), min(t for _, t in found), max(t for _, t in found))
        for key, found in seen.items()
    ]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_profile_equals_a_plain_reading(spark, request, folder):
    source = request.getfixturevalue(folder)
    payloads = pq.read_table(f"{source}/landed_payloads.parquet").to_pylist()
    assert_same_rows(payload_audit.payload_field_profile(spark, source).collect(), profile(payloads))


def test_profile_of_odd_bodies(spark, tmp_path):
    """Made-up bodies: a renamed field, nested values, and what is no object."""
    bodies = ['{"latitude":1,"Latitude":"x","new":{"a":[1]}}', '{"records":[{"icao24":null,"speed":1.5},3,[{"x":1}]],"records2":[]}', "[1]", "5", '{"a":1} x', '{"a":1},{"b":2}', '{"a":', None, "", '{"records":{"x":true}}']
    rows = [(i, "weather_hourly" if i == 0 else "arrivals", "s", datetime(2025, 1, 1 + i), b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, S.LANDED_PAYLOADS).write.parquet(f"{tmp_path}/landed_payloads.parquet")
    payloads = [dict(zip(S.LANDED_PAYLOADS.fieldNames(), r)) for r in rows]
    assert_same_rows(payload_audit.payload_field_profile(spark, str(tmp_path)).collect(), profile(payloads))
