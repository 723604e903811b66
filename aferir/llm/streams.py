"""Sorted rows as a stream of groups, for results that need a group's rows in order."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}


def stream_groups(
    rows: DataFrame, results: Callable[[object, Iterator[tuple]], Iterator[tuple]], columns: dict[str, str], most: int = 4096
) -> DataFrame:
    """Apply ``results`` to each group of neighbouring rows that agree in the first column.

    It gets the group's value and its rows, one at a time, so no group is held in memory, and
    returns values for ``columns`` (name to type); the first column is put before them. The
    caller distributes and sorts the rows. ``most`` is the number of rows in a batch.
    """
    key = rows.columns[0]

    def streamed(batches):
        first = next(batches, None)
        if first is None:
            return
        values = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in chain([first], batches))
        found = ((of, *row) for of, group in groupby(values, itemgetter(0)) for row in results(of, group))
        types = [first.schema.field(0).type, *(ARROW_TYPES[kind] for kind in columns.values())]
        while held := list(islice(found, most)):
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*held), types)]
            yield pa.RecordBatch.from_arrays(arrays, [key, *columns])

    schema = [f"{key} {rows.schema[key].dataType.simpleString()}", *(f"{name} {kind}" for name, kind in columns.items())]
    return rows.mapInArrow(streamed, ", ".join(schema))
