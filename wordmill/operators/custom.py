"""User functions: a per-record map, a pre-combine and a per-key-group reduce.

A user job is a chain: source, :func:`flat_map`, :func:`reduce_groups`, then
layout and a sink; :func:`map_reduce` runs a whole filled-in template.  The user's
Python code runs in Arrow-batched tasks and gets plain Python values: integers
keep all their digits and a null is ``None``.  Built-in aggregations
(``sum_by_key``) are much faster for plain sums; these operators are for logic the
built-ins cannot express.

Each step may have a ``setup``, run once per task before the first record, and a
``cleanup``, run after the last one, which may emit rows of its own.  ``cleanup``
gets what ``setup`` returned, and so does the step's function when it takes one
argument more than its records need.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Rows that a task holds of a user function's output.
BATCH_ROWS = 10_000
#: Values that a combine step holds in a task before it passes them on.
COMBINE_ROWS = 100_000


class Step(NamedTuple):
    """A user function, and what runs before and after all its calls in a task."""

    fn: Callable[..., Iterable]
    setup: Callable[..., Any] | None = None
    cleanup: Callable[[Any], Iterable[tuple]] | None = None


def emit_nothing(*_args, **_kwargs) -> Iterable:
    """A map or reduce step that emits no records (the untouched template)."""
    return ()


def _types(schema) -> pa.Schema:
    """A DDL schema or StructType as Arrow types, worked out where the job is built."""
    return to_arrow_schema(schema if isinstance(schema, StructType) else _parse_datatype_string(schema))


def _batches(rows: Iterable[tuple], types: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded length, taken as they are produced."""
    rows = iter(rows)
    while part := list(islice(rows, BATCH_ROWS)):
        columns = zip(*part, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.types, strict=True)], schema=types)


def _given_state(fn: Callable, records: int) -> Callable:
    """``fn`` called with the task's state last, which is left out if it takes ``records`` arguments only."""
    try:
        parameters = inspect.signature(fn).parameters.values()
    except ValueError:  # some built-in functions do not tell
        parameters = ()
    needed = sum(p.default is p.empty and p.kind in (p.POSITIONAL_ONLY, p.POSITIONAL_OR_KEYWORD) for p in parameters)
    if needed > records or any(p.kind is p.VAR_POSITIONAL for p in parameters):
        return fn
    return lambda *args: fn(*args[:records])


def flat_map(df: DataFrame, fn: Callable[..., Iterable[tuple]], schema,
             setup: Callable[..., Any] | None = None,
             cleanup: Callable[[Any], Iterable[tuple]] | None = None,
             files: Iterable[str] = ()) -> DataFrame:
    """Apply ``fn(record)`` or ``fn(record, state)`` to each record, a dict of its columns.

    It emits zero or more rows; ``setup``, ``cleanup`` and the state are described
    above.  Empty output keeps ``schema``.

    ``files`` are side files shipped to every task (``SparkContext.addFile``);
    when given, ``setup`` receives their local paths, in order, so it can load
    them once per task.
    """
    types, call = _types(schema), _given_state(fn, 1)
    names = []
    for f in files:
        df.sparkSession.sparkContext.addFile(f)
        names.append(f.rstrip("/").rsplit("/", 1)[-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if names:
            from pyspark import SparkFiles

            state = setup([SparkFiles.get(n) for n in names]) if setup else None
        else:
            state = setup() if setup else None
        yield from _batches((row for batch in batches for rec in batch.to_pylist() for row in call(rec, state)), types)
        if cleanup:
            yield from _batches(cleanup(state), types)

    return df.mapInArrow(run, schema)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(batch.column("k").to_pylist(), batch.column("v").to_pylist())


def _combined(pairs: Iterator[tuple], call: Callable, state) -> Iterator[tuple]:
    """Pairs after combining, with a bounded number of values held at a time."""
    held: dict = {}
    size = 0
    for k, v in pairs:
        held.setdefault(k, []).append(v)
        size += 1
        if size >= COMBINE_ROWS:
            held = {k: list(call(k, iter(vs), state)) for k, vs in held.items()}
            size = sum(map(len, held.values()))
            if size > COMBINE_ROWS // 2:
                yield from ((k, v) for k, vs in held.items() for v in vs)
                held, size = {}, 0
    yield from ((k, v) for k, vs in held.items() for v in call(k, iter(vs), state))


def reduce_groups(df: DataFrame, key: str, value: str, fn: Callable[..., Iterable[tuple]],
                  schema, combine: Callable[..., Iterable] | Step | None = None,
                  setup: Callable[[], Any] | None = None,
                  cleanup: Callable[[Any], Iterable[tuple]] | None = None) -> DataFrame:
    """Apply ``fn(key, values)`` or ``fn(key, values, state)`` to each key group, emitting zero or more rows.

    A task reads its groups one after another in order of their keys.  ``values``
    is an iterator, so a very large group is streamed rather than held in memory.
    ``setup`` and ``cleanup`` run around all groups of a task, so a state can
    gather something over many groups and ``cleanup`` can emit it.

    ``combine(key, values)``, when given, runs before the shuffle on parts of
    groups (any number of times) and must return values of the same type; it must
    be associative and commutative.  It shrinks a hot key to a few partial values
    per task.  As a :class:`Step` it may have a setup and a cleanup, which emits
    ``(key, value)`` pairs.
    """
    types, call = _types(schema), _given_state(fn, 2)
    src = df.select(F.col(key).alias("k"), F.col(value).alias("v"))

    if combine is not None:
        step = combine if isinstance(combine, Step) else Step(combine)
        pair_types, merge = _types(src.schema), _given_state(step.fn, 2)

        def pre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state = step.setup() if step.setup else None
            yield from _batches(_combined(_pairs(batches), merge, state), pair_types)
            if step.cleanup:
                yield from _batches(step.cleanup(state), pair_types)

        src = src.mapInArrow(pre, src.schema)

    def groups(pairs: Iterator[tuple], state) -> Iterator[tuple]:
        # NaN differs from itself, but its rows are one group.
        for _, group in groupby(pairs, lambda p: p[0] if p[0] == p[0] else groupby):
            k, first = next(group)
            yield from call(k, chain([first], (v for _, v in group)), state)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = setup() if setup else None
        yield from _batches(groups(_pairs(batches), state), types)
        if cleanup:
            yield from _batches(cleanup(state), types)

    return src.repartition("k").sortWithinPartitions("k").mapInArrow(run, schema)


def map_reduce(df: DataFrame, mapper: Step, pairs: str, reducer: Step, schema, combiner: Step | None = None) -> DataFrame:
    """A filled-in job template: map records to pairs, combine them, and reduce each key's values.

    ``pairs`` is the schema of what the mapper emits: a key column and a value column.
    """
    mapped = flat_map(df, mapper.fn, pairs, mapper.setup, mapper.cleanup)
    key, value = mapped.columns
    return reduce_groups(mapped, key, value, reducer.fn, schema, combiner, reducer.setup, reducer.cleanup)
