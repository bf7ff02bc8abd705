"""Day-bucketed lookup of dimension versions against a plain validity check."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tickflow.operators.enrich import bucket_versions, with_version_bucket

D1 = datetime(2017, 5, 19)


def test_bucketed_versions_match_validity_intervals(spark):
    # Made-up versions: key "a" edited across several days (one edit exactly at
    # midnight), key "b" never edited, key "c" created by an edit.
    versions = [
        ("a", None, D1 + timedelta(hours=5), "a0"),
        ("a", D1 + timedelta(hours=5), D1 + timedelta(days=2), "a1"),
        ("a", D1 + timedelta(days=2), D1 + timedelta(days=4, minutes=7), "a2"),
        ("a", D1 + timedelta(days=4, minutes=7), None, "a3"),
        ("b", None, None, "b0"),
        ("c", D1 + timedelta(days=1, hours=3), None, "c0"),
    ]
    v = spark.createDataFrame(versions, "k string, valid_from timestamp, valid_to timestamp, label string")
    times = [D1 + timedelta(minutes=m) for m in range(-3000, 9000, 97)]
    times += [D1 + timedelta(hours=5), D1 + timedelta(days=2), D1 + timedelta(days=2) - timedelta(microseconds=1),
              D1 + timedelta(days=4, minutes=7), D1 + timedelta(days=1, hours=3)]
    lines = [(i, k, t) for i, t in enumerate(times) for k in ("a", "b", "c", "z")]
    df = spark.createDataFrame(lines, "id int, k string, ts timestamp")

    bucketed, spans = bucket_versions(v, "k")
    placed = with_version_bucket(df, "k", spans, "k", "ts").alias("l")
    b = bucketed.alias("v")
    valid = ((F.col("v.valid_from").isNull() | (F.col("v.valid_from") <= F.col("l.ts")))
             & (F.col("v.valid_to").isNull() | (F.col("l.ts") < F.col("v.valid_to"))))
    cond = (F.col("l.k") == F.col("v.k")) & (F.col("l._vb") == F.col("v._vb")) & valid
    got = {(r["id"], r["k"]): r["label"]
           for r in placed.join(b, cond, "left").select("l.id", "l.k", "v.label").collect()}

    def expected(k, t):
        hits = [lab for key, lo, hi, lab in versions
                if key == k and (lo is None or lo <= t) and (hi is None or t < hi)]
        assert len(hits) <= 1
        return hits[0] if hits else None

    assert len(got) == len(lines)
    assert got == {(i, k): expected(k, t) for i, k, t in lines}
