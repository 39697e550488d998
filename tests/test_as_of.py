"""Test the as-of join against a brute-force version lookup for each row."""

import random
from datetime import datetime, timedelta

from tests.support import make_df
from wardstone.operators.as_of import join_as_of, with_valid_to


def test_joins_each_row_to_effective_version_of_each_policy(spark):
    rng = random.Random(4)

    def generate_timestamp():
        # Use offsets from microseconds to decades to cover every bucket size on both sides of the epoch.
        max_offset = 10 ** rng.randrange(16)
        return datetime(1970, 1, 1) + timedelta(
            microseconds=rng.randint(-max_offset, max_offset)
        )

    versions = [
        {"version": i, "policy": rng.choice("pqr"), "valid_from": generate_timestamp()}
        for i in range(300)
    ]
    timestamps = [generate_timestamp() for _ in range(500)] + [
        version["valid_from"] for version in versions
    ]
    expected = []
    for row_id, timestamp in enumerate(timestamps):
        for policy in "pqr":
            candidates = [
                v
                for v in versions
                if v["policy"] == policy and v["valid_from"] <= timestamp
            ]
            if candidates:
                latest = max(candidates, key=lambda v: (v["valid_from"], v["version"]))
                expected.append((row_id, latest["version"]))

    versions_df = make_df(
        spark, versions, "version int, policy string, valid_from timestamp_ntz"
    )
    events_df = make_df(
        spark,
        ({"id": i, "at": t} for i, t in enumerate(timestamps)),
        "id int, at timestamp_ntz",
    )
    joined_df = join_as_of(
        events_df, "at", with_valid_to(versions_df, ["policy"], "version"), []
    )
    assert sorted(joined_df.select("id", "version").collect()) == sorted(expected)
