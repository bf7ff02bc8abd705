"""Change-log operators: a worked example on one cell, and a brute-force fold over whole logs."""

from __future__ import annotations

import os
import random
import re

import duckdb
import pytest

from table_folders import folder
from tickflow.operators import cells, changes
from tickflow.plans import stream_queries
from tickflow.plans.catalog import Catalog
from tickflow.schemas import CELL_MUTATIONS_SCHEMA
from tickflow.streaming.change_store import CompactedLog

# One cell's history: (seq, op, value, version) and the value the cell holds afterwards.
WORKED = [
    (1, "put", "a", 10, "a"),
    (2, "put", "b", 30, "b"),
    (3, "put", "c", 20, "b"),
    (4, "delete_version", None, None, "c"),
    (5, "delete_column", None, 10, "c"),
    (6, "delete_row", None, None, None),
    (7, "append", "x", None, "x"),
    (8, "append", "y", None, "xy"),
]


def _log(spark, rows):
    full = []
    for seq, op, value, version, *_ in rows:
        family = None if op == "delete_row" else "D"
        qualifier = None if op in ("delete_row", "delete_family") else "Q"
        full.append((seq, "r1", family, qualifier, op, value, None, version))
    return spark.createDataFrame(full, CELL_MUTATIONS_SCHEMA)


@pytest.mark.parametrize("upto", range(1, len(WORKED) + 1))
def test_worked_example(spark, upto):
    current = changes.apply_changes(_log(spark, WORKED[:upto])).collect()
    expected = WORKED[upto - 1][4]
    assert [r["value"] for r in current] == ([] if expected is None else [expected])


def test_invalid_changes_are_quarantined(spark):
    rows = [
        (1, "r", "D", "Q", "upsert", "v", None, None),
        (2, None, "D", "Q", "put", "v", None, None),
        (3, "r", "D", "Q", "put", "v", None, -1),
        (4, "r", None, "Q", "put", "v", None, None),
        (5, "r", "D", None, "increment", None, 1, None),
        (6, "r", "D", "Q", "append", None, None, None),
        (7, "r", "D", "Q", "increment", None, None, None),
        (8, "r", None, None, "delete_row", None, None, None),
        (8, "r", None, None, "delete_row", None, None, None),
    ]
    got = {r["seq"]: r["reason"] for r in changes.invalid_changes(spark.createDataFrame(rows, CELL_MUTATIONS_SCHEMA)).collect()}
    assert got == {1: "unknown_op", 2: "missing_row_key", 3: "negative_version", 4: "missing_family",
                   5: "missing_qualifier", 6: "missing_value", 7: "missing_amount"}


def test_increment_and_append(spark):
    rows = [
        (1, "r", "D", "N", "increment", None, 5, None),
        (2, "r", "D", "N", "put", "10", None, None),
        (3, "r", "D", "N", "increment", None, -3, None),
        (4, "r", "D", "T", "append", "a ", None, None),
        (5, "r", "D", "T", "put", "p", None, None),
        (6, "r", "D", "T", "append", "b", None, None),
        (7, "r", "D", "T", "append", "c ", None, None),
        (8, "r", "D", "X", "put", "x1", None, None),
        (9, "r", "D", "X", "increment", None, 1, None),
    ]
    log = spark.createDataFrame(rows, CELL_MUTATIONS_SCHEMA)
    inc = {r["qualifier"]: r["counter"] for r in changes.changes_increment(log).collect()}
    assert inc == {"N": 7, "X": None}
    app = {r["qualifier"]: r["text"] for r in changes.changes_append(log).collect()}
    assert app == {"T": "pbc "}


_INT = re.compile(r"-?[0-9]+")
_OPS = {"put", "increment", "append", "delete_version", "delete_column", "delete_family", "delete_row"}


def _valid(seq, row, fam, qual, op, value, amount, version):
    if op not in _OPS or row is None or (version is not None and version < 0):
        return False
    if fam is None and op != "delete_row":
        return False
    if qual is None and op in ("put", "increment", "append", "delete_version", "delete_column"):
        return False
    if value is None and op in ("put", "append"):
        return False
    return not (amount is None and op == "increment")


def brute_force(rows, ops=None):
    """Every cell's (version, value) after folding the distinct valid changes in seq order."""
    state: dict = {}
    for seq, row, fam, qual, op, value, amount, version in sorted(set(rows), key=lambda r: r[0]):
        if not _valid(seq, row, fam, qual, op, value, amount, version) or (ops and op not in ops):
            continue
        if op in ("delete_row", "delete_family"):
            targets = [c for c in state if c[0] == row and (op == "delete_row" or c[1] == fam)]
        else:
            targets = [(row, fam, qual)]
        for cell in targets:
            versions = state.setdefault(cell, {})
            top = max(versions) if versions else None
            if op == "put":
                versions[seq if version is None else version] = value
            elif op == "increment":
                current = versions[top] if versions else None
                if current is None:
                    versions[seq] = str(amount)
                elif _INT.fullmatch(current):
                    versions[seq] = str(int(current) + amount)
            elif op == "append":
                versions[seq] = (versions[top] if versions else "") + value
            elif op == "delete_version":
                if version is not None:
                    versions.pop(version, None)
                elif versions:
                    versions.pop(top)
            else:
                for v in [v for v in versions if version is None or v <= version]:
                    versions.pop(v)
    return {c: (max(v), v[max(v)]) for c, v in state.items() if v}


@pytest.mark.parametrize("where", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("kind", ["apply_changes", "changes_delete_version"])
def test_fold_matches_brute_force(spark, where, kind):
    path = folder(where)
    if not os.path.isdir(path):
        pytest.skip(f"no {where} tables")
    table = os.path.join(path, "cell_mutations.parquet")
    rows = duckdb.sql(f"SELECT seq, row_key, family, qualifier, op, value, amount, version "
                      f"FROM read_parquet('{table}')").fetchall()
    ops = {"put", "delete_version"} if kind == "changes_delete_version" else None
    expected = brute_force(rows, ops)
    log = spark.read.parquet(table)
    got = {(r["row_key"], r["family"], r["qualifier"]): (r["version"], r["value"])
           for r in getattr(changes, kind)(log).collect()}
    assert got == expected


def _hot_row_log(seed: int, n: int = 1500):
    """A made-up log where one row holds most changes, across many cells, with
    row and family deletes (bounded and unbounded) interleaved among them."""
    import random

    rnd = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        row = "hot" if rnd.random() < 0.8 else f"r{rnd.randrange(5)}"
        fam = rnd.choice(["A", "B"])
        qual = f"q{rnd.randrange(40)}"
        version = rnd.choice([None, None, rnd.randrange(0, n)])
        pick = rnd.random()
        if pick < 0.45:
            rows.append((seq, row, fam, qual, "put", f"v{seq}", None, version))
        elif pick < 0.55:
            rows.append((seq, row, fam, qual, "increment", None, rnd.randrange(-5, 6), None))
        elif pick < 0.65:
            rows.append((seq, row, fam, qual, "append", f"+{seq}", None, None))
        elif pick < 0.72:
            rows.append((seq, row, fam, qual, "delete_version", None, None, version))
        elif pick < 0.78:
            rows.append((seq, row, fam, qual, "delete_column", None, None, version))
        elif pick < 0.89:
            rows.append((seq, row, fam, None, "delete_family", None, None, version))
        else:
            rows.append((seq, row, None, None, "delete_row", None, None, version))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_fold_of_hot_row_matches_brute_force(spark, seed):
    rows = _hot_row_log(seed)
    log = spark.createDataFrame(rows, CELL_MUTATIONS_SCHEMA)
    got = {(r["row_key"], r["family"], r["qualifier"]): (r["version"], r["value"])
           for r in changes.apply_changes(log).collect()}
    assert got == brute_force(rows)


def test_row_deletes_are_not_paired_with_every_cell(spark):
    cells, deletes = 200, 500
    rows = [(i + 1, "r", "D", f"q{i}", "put", f"v{i}", None, None) for i in range(cells)]
    rows += [(cells + j + 1, "r", None, None, "delete_row", None, None, j % 7) for j in range(deletes)]
    log = changes.valid_changes(spark.createDataFrame(rows, CELL_MUTATIONS_SCHEMA))
    cell_level = log.filter(log.op.isin(*changes.CELL_OPS))
    scoped = changes._scoped_deletes(cell_level, log.filter(log.op == "delete_row"), ["row_key"]).count()
    assert scoped <= cells * 2 * deletes.bit_length()
    got = {(r["row_key"], r["family"], r["qualifier"]): (r["version"], r["value"])
           for r in changes.apply_changes(log).collect()}
    assert got == brute_force(rows)


def test_increment_may_leave_64_bits_in_between(spark):
    step = 6 * 10**18
    log = spark.createDataFrame(
        [(k, "r", "f", "q", "increment", None, amount, None) for k, amount in enumerate([step, step, -step])],
        CELL_MUTATIONS_SCHEMA)
    assert changes.changes_increment(log).first()["counter"] == step


def test_cells_whose_joined_names_are_equal_share_an_entry(spark):
    current = spark.createDataFrame([("r", "a:b", "c", 1, "old"), ("r", "a", "b:c", 2, "new")],
                                    "row_key string, family string, qualifier string, version long, value string")
    row = cells.cells_current_rows(current).first()
    assert (row["cells"], row["max_version"], row["columns"]) == (2, 2, {"a:b:c": "new"})


def test_compacting_in_parts_equals_the_whole_log(spark, tmp_path):
    ops = ["put", "put", "increment", "append", "delete_version", "delete_column", "delete_family", "delete_row"]
    chance = random.Random(4)
    rows = []
    for seq in range(1, 400):
        op = chance.choice(ops)
        rows.append((seq, chance.choice("rs"), None if op == "delete_row" else "f", None if op in ops[-2:] else chance.choice("abc"), op,
                     str(chance.randint(0, 9)) if op in ("put", "append") else None, 1 if op == "increment" else None,
                     chance.choice([None, chance.randint(0, 400)]) if op not in ("increment", "append") else None))
    log = spark.createDataFrame(rows, CELL_MUTATIONS_SCHEMA)
    whole = changes.held_versions(log)
    store = CompactedLog(str(tmp_path / "log"))
    for cut in (0, 90, 91, 250, 399):
        parts = store.compact(log.where(f"seq <= {cut}")) if cut else None
    assert sorted(parts.collect()) == sorted(whole.collect())
    assert store.covers(spark) == 399
    assert sorted(whole.where("is_current").drop("is_current").collect()) == sorted(changes.apply_changes(log).collect())


def test_a_hot_cell_of_all_kinds_of_changes(spark):
    """20,000 made-up changes of one cell: appends to a growing text, and versions that are put and deleted."""
    kinds = "CASE WHEN id % 10 < 6 THEN 'append' WHEN id % 10 < 8 THEN 'put' WHEN id % 100 = 99 THEN 'delete_column' ELSE 'delete_version' END"
    log = spark.range(20_000).selectExpr(
        "id AS seq", "'r' AS row_key", "'f' AS family", "'q' AS qualifier", f"{kinds} AS op",
        f"CASE WHEN {kinds} IN ('append', 'put') THEN cast(id AS string) END AS value", "cast(NULL AS long) AS amount",
        f"CASE WHEN {kinds} = 'delete_column' THEN id DIV 2 WHEN {kinds} = 'put' THEN id - 50 + id % 7 END AS version").where("version is null or version >= 0")
    got = changes.apply_changes(log).first()
    assert (got["version"], got["value"]) == brute_force([tuple(r) for r in log.collect()])[("r", "f", "q")]


def test_counters_may_leave_64_bits(spark):
    log = spark.createDataFrame([(1, "r", "f", "q", "put", str(2**63 - 1), None, None), (2, "r", "f", "q", "increment", None, 1, None)],
                                CELL_MUTATIONS_SCHEMA)
    assert changes.apply_changes(log).first()["value"] == str(2**63)


def test_cells_are_stored_beside_the_changes_that_were_refused(spark, tmp_path):
    path = folder("odd")
    stored = stream_queries.apply_changes(spark, path, str(tmp_path))
    log = Catalog(spark, path).cell_mutations()
    assert sorted(stored.collect()) == sorted(changes.apply_changes(log).collect())
    refused = spark.read.parquet(str(tmp_path / "quarantine" / "batches")).select("seq", "reason")
    assert sorted(refused.collect()) == sorted(changes.invalid_changes(log).collect())
