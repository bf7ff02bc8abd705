"""Per-cell fold of a mixed change log, run inside Spark tasks.

Input batches arrive sorted by cell and ``seq`` (``sortWithinPartitions``),
so each cell's changes are contiguous and only the versions that this cell holds
are in memory, however long its history is. The module imports
nothing from the rest of the package and is shipped to executors by value,
so workers do not need the package installed.
"""

from __future__ import annotations

import re
import sys
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import cloudpickle

FOLD_SCHEMA = "row_key string, family string, qualifier string, version bigint, value string, is_current boolean"
FOLD_ARROW_SCHEMA = pa.schema([("row_key", pa.string()), ("family", pa.string()), ("qualifier", pa.string()),
                               ("version", pa.int64()), ("value", pa.string()), ("is_current", pa.bool_())])

INTEGER_TEXT = re.compile(r"-?[0-9]+")


class Cell:
    """The values of one cell by version, changed in time that grows with the changes and not with their square.

    An appended text is kept as the value it continues and the new piece, so versions
    share their common beginning. Two heaps find the highest and the lowest
    version; they may hold versions that are gone, which are skipped.
    """

    __slots__ = ("values", "_highest", "_lowest")

    def __init__(self):
        self.values, self._highest, self._lowest = {}, [], []

    def top(self):
        """The highest version, or None for an empty cell."""
        while self._highest and -self._highest[0] not in self.values:
            heappop(self._highest)
        return -self._highest[0] if self._highest else None

    def text(self, version) -> str:
        pieces, value = [], self.values[version]
        while isinstance(value, tuple):
            value, piece = value
            pieces.append(piece)
        return value + "".join(reversed(pieces))

    def put(self, version, value) -> None:
        if version not in self.values:
            heappush(self._highest, -version)
            heappush(self._lowest, version)
        self.values[version] = value

    def remove_up_to(self, version) -> None:
        while self._lowest and self._lowest[0] <= version:
            self.values.pop(heappop(self._lowest), None)

    def apply(self, op: str, seq: int, value, amount, version) -> None:
        """Apply one change.

        put stores at its version (seq when none); increment and append read the
        value at the highest version and store the result at version seq (an
        increment over a non-integer does nothing); delete_version removes its
        version or, without one, the highest; the wider deletes remove every
        version up to their bound, or all without one.
        """
        if op == "put":
            self.put(seq if version is None else version, value)
        elif op == "increment":
            top = self.top()
            current = "0" if top is None else self.text(top)
            if INTEGER_TEXT.fullmatch(current):
                self.put(seq, str(int(current) + amount))
        elif op == "append":
            top = self.top()
            self.put(seq, value if top is None else (self.values[top], value))
        elif op == "delete_version":
            self.values.pop(self.top() if version is None else version, None)
        elif version is None:
            self.__init__()
        else:
            self.remove_up_to(version)


def fold_sorted_cells(batches, only_current: bool = False):
    """mapInArrow body: one output row per cell and version still held, or per cell; the highest version is the current one."""
    sys.set_int_max_str_digits(0)  # counters may have any number of digits
    key, cell = None, Cell()
    out = {name: [] for name in FOLD_ARROW_SCHEMA.names}

    def flush():
        top = cell.top()
        for version in ([] if top is None else [top] if only_current else cell.values):
            for name, entry in zip(FOLD_ARROW_SCHEMA.names, (*key, version, cell.text(version), version == top)):
                out[name].append(entry)

    for batch in batches:
        for *k, seq, op, value, amount, version in zip(*(column.to_pylist() for column in batch.columns)):
            if k != key:
                flush()
                key, cell = k, Cell()
            cell.apply(op, seq, value, amount, version)
        if out["row_key"]:
            yield pa.RecordBatch.from_pydict(out, schema=FOLD_ARROW_SCHEMA)
            out = {name: [] for name in FOLD_ARROW_SCHEMA.names}
    flush()
    if out["row_key"]:
        yield pa.RecordBatch.from_pydict(out, schema=FOLD_ARROW_SCHEMA)


def fold_current(batches):
    """:func:`fold_sorted_cells` for the current version of each cell alone."""
    return fold_sorted_cells(batches, only_current=True)


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
