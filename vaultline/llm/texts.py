"""Helpers shared by the operators on document tables."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Texts handed to a Python function at a time, which bounds what it holds.
TEXTS_AT_ONCE = 256

Span = tuple[str, int, int]


def map_texts(
    docs: DataFrame,
    prepare: Callable[[], Callable[[list[str | None]], dict[str, list | pa.Array]]],
    fields: str,
    keep: Iterable[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """One output row per document: the kept columns and the computed ``fields``.

    ``prepare`` runs once in each task and returns a function from a list of
    texts to a column of values per field.  Only the named columns are read, so
    other columns of ``docs`` can have any name.
    """
    chosen = docs.select(*keep, text)
    width = len(chosen.columns) - 1
    computed = T._parse_datatype_string(fields)
    schema = T.StructType([*chosen.schema.fields[:width], *computed.fields])
    names = [f.name for f in computed.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        work = prepare()
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                part = whole.slice(start, TEXTS_AT_ONCE)
                values = work(part.column(width).to_pylist())
                columns = [part.column(i).cast(arrow.field(i).type) for i in range(width)]
                for i, name in enumerate(names):
                    made = values[name]
                    columns.append(made if isinstance(made, pa.Array) else pa.array(made, arrow.field(width + i).type))
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return chosen.mapInArrow(run, schema)


def joined_spans(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` by start and then by the order of ``kinds``, comma-joined."""
    rank = {k: i for i, k in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], rank[s[0]], s[2])))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def word_count(text: Column) -> Column:
    """Words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def left_after(text: Column, unwanted: str) -> Column:
    """Characters of ``text`` that remain once every match of ``unwanted`` is gone."""
    return F.length(F.regexp_replace(text, unwanted, ""))


def key_of(column: Column) -> Column:
    """A join key that tells null from every string and sorts null last."""
    return F.when(column.isNull(), F.lit("n")).otherwise(F.concat(F.lit("k"), column.cast("string")))
