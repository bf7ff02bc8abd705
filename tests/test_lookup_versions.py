"""Whole-record versions of lookup keys against a brute-force replay of the edits."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tickflow.schemas import LOOKUP_HASH_SCHEMA, LOOKUP_UPDATES_SCHEMA
from tickflow.sources.lookup import record_versions

FIELDS = {"cadena": "brand", "pais": "country"}
START = datetime(2017, 5, 19, 10, 0, 0)


def _made_up_hash(seed: int):
    """Made-up dump and edits: one key edited hundreds of times, edits sharing a
    timestamp, removals (null values), and a key that exists only through edits."""
    rnd = random.Random(seed)
    dump = [("1", "cadena", "B1"), ("1", "pais", "ES"), ("2", "cadena", "B2"), ("3", "pais", "FR")]
    edits, seq, ts = [], 0, START
    for _ in range(400):
        seq += rnd.randrange(1, 4)
        if rnd.random() < 0.7:
            ts += timedelta(seconds=rnd.randrange(0, 3))
        key = "1" if rnd.random() < 0.8 else rnd.choice(["2", "3", "4"])
        value = None if rnd.random() < 0.15 else f"v{seq}"
        edits.append((key, rnd.choice(list(FIELDS)), value, seq, ts))
    return dump, edits


def _brute_force(dump, edits):
    """For every key and distinct edit time, the fields after applying every edit
    at or before that time in seq order; keys that ever hold a value also get the
    open period before their first edit."""
    keys = {k for k, f, _ in dump if f in FIELDS} | {e[0] for e in edits}
    out = {}
    for key in keys:
        times = sorted({e[4] for e in edits if e[0] == key})
        held = any(k == key for k, f, _ in dump if f in FIELDS) or any(e[0] == key and e[2] for e in edits)
        starts = [None] + times if held else times
        for i, start in enumerate(starts):
            state = {f: v for k, f, v in dump if k == key and f in FIELDS}
            for k, f, v, _, t in sorted(edits, key=lambda e: e[3]):
                if k == key and start is not None and t <= start:
                    state[f] = v
            end = starts[i + 1] if i + 1 < len(starts) else None
            out[(key, start, end)] = tuple(state.get(f) for f in FIELDS)
    return out


def test_record_versions_match_brute_force(spark):
    dump, edits = _made_up_hash(7)
    hash_rows = spark.createDataFrame(dump, LOOKUP_HASH_SCHEMA)
    as_rows = [(seq, ts, key, field, value) for key, field, value, seq, ts in edits + edits[:20]]
    updates = spark.createDataFrame(as_rows, LOOKUP_UPDATES_SCHEMA)
    got = {(r["hkey"], r["valid_from"], r["valid_to"]): (r["brand"], r["country"])
           for r in record_versions(hash_rows, updates, FIELDS).collect()}
    assert got == _brute_force(dump, edits)
