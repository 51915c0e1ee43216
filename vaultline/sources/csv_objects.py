"""CSV objects in a bucket, read in parallel and bound by header name.

Objects are read as lines of text, large ones in several splits by different
tasks.  A quoted field may hold line breaks, so a line doesn't tell by itself
whether it begins a record, and a record can reach over the end of a split.
What tells is the number of quotes before the line: after an odd number the
line lies inside a quoted field.

The text is therefore read twice.  The first pass only counts the quotes of
each split and takes each object's header; running sums then say which splits
begin inside a field.  The second pass puts the records together and parses
them.  Pieces of records cut by a split's border are set aside and joined
afterwards.  Objects whose headers list the columns in other orders are bound
by name.

Fields that hold quotes must be quoted and their quotes doubled, as CSV writers
do.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.session import materialize

#: Different header lines among all objects of a read.
MOST_HEADERS = 10_000
#: Splits whose few numbers are sent to every task; more are joined by a shuffle.
MOST_SENT = 500_000
#: A field can be as long as its object.
LONGEST_FIELD = 2**31 - 1

SPLIT = ["path", "block"]


def object_paths(base_uri: str, keys: list[str]) -> list[str]:
    """The full paths of the listed objects, each distinct key once, in first-listed order."""
    return [f"{base_uri.rstrip('/')}/{k}" for k in dict.fromkeys(k.lstrip("/") for k in keys)]


def escaped(path: str) -> str:
    """A path that names only itself where patterns are expanded."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of the given files with their path and the place where their split begins."""
    return with_split(spark.read.option("lineSep", "\n").text([escaped(p) for p in paths]))


def with_split(lines: DataFrame) -> DataFrame:
    """``value`` of a text source with path and block, which name its split."""
    return lines.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"))


def parse_records(records: list[str]) -> list[list[str]]:
    """The fields of each record; a record that can't be parsed has none."""
    csv.field_size_limit(LONGEST_FIELD)
    records = [r.removesuffix("\r") for r in records]
    try:
        parsed = list(csv.reader(records))
        if len(parsed) == len(records):
            return parsed
    except csv.Error:
        pass
    parsed = []
    for record in records:
        try:
            rows = list(csv.reader([record]))
        except csv.Error:
            rows = []
        parsed.append(rows[0] if len(rows) == 1 else [])
    return parsed


def split_table(lines: DataFrame, names: list[str], n_objects: int | None) -> tuple[DataFrame, list[list[int]]]:
    """A stored row for each split, and for each different header the places of ``names``.

    Columns: path, block, split (a number), inside (whether it begins within a
    quoted field) and layout (the header's number).  Raises if a header lacks a
    name, or if fewer than ``n_objects`` objects have a header line.
    """
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    # A split is read by one task, in order, so its first value is its first line.
    splits = lines.groupBy(*SPLIT).agg(quotes.alias("quotes"), F.first("value").alias("header"))
    so_far = Window.partitionBy("path").orderBy("block")
    before = F.coalesce(F.sum("quotes").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    header = F.rtrim(F.first("header").over(so_far), F.lit("\r"))
    splits = materialize(splits.select(*SPLIT, (before % 2 == 1).alias("inside"), header.alias("header")), "csv-splits")

    begins = splits.where("block = 0")
    if n_objects is not None and (found := begins.count()) < n_objects:
        raise ValueError(f"{n_objects - found} of {n_objects} objects are empty: they lack a header column among {names}")
    headers = [r["header"] for r in begins.select("header").distinct().limit(MOST_HEADERS + 1).collect()]
    if len(headers) > MOST_HEADERS:
        raise ValueError(f"more than {MOST_HEADERS} different headers; are these objects CSV files with a header line?")
    layouts = []
    for fields in parse_records(headers):
        if missing := [n for n in names if n not in fields]:
            raise ValueError(f"objects lack a header column among {names}: {missing} not in {fields[:50]}")
        layouts.append([fields.index(n) for n in names])
    numbers = splits.sparkSession.createDataFrame([(h, i) for i, h in enumerate(headers)], "header string, layout int")
    numbered = splits.join(F.broadcast(numbers), "header").select(*SPLIT, F.monotonically_increasing_id().alias("split"), "inside", "layout")
    return materialize(numbered, "csv-splits"), layouts


def complete_records(lines: pa.Array, held: list[str], inside: bool) -> tuple[list[str], list[str], bool]:
    """From consecutive lines: the records that end in them, the lines of one still unfinished, and whether a field is open.

    ``held`` and ``inside`` are what the lines before left behind.
    """
    open_after = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside) % 2 == 1
    values, ends = lines.to_pylist(), (np.flatnonzero(~open_after) + 1).tolist()
    if not ends:
        return [], held + values, True
    records = values if len(ends) == len(values) else ["\n".join(values[i:j]) for i, j in zip([0, *ends], ends)]
    if held:
        records[0] = "\n".join([*held, records[0]])
    return records, values[ends[-1] :], bool(open_after[-1])


def read_records(lines: DataFrame, names: list[str], n_objects: int | None = None) -> DataFrame:
    """The records of CSV objects: path, record_no (from 1 in each object) and the named fields as text.

    ``lines`` has value, path and block as ``text_lines`` gives them.  Quoting is
    undone and text otherwise kept.  Fields that a short record lacks are NULL,
    surplus ones are ignored.
    """
    splits, layouts = split_table(lines, names, n_objects)
    info = splits.select(*SPLIT, "split", "inside", "layout")
    if splits.count() <= MOST_SENT:
        placed = lines.join(F.broadcast(info), SPLIT).select("split", "inside", "layout", "value")
    else:
        ordered = lines.withColumn("place", F.monotonically_increasing_id()).join(info, SPLIT)
        placed = ordered.repartition("split").sortWithinPartitions("split", "place").select("split", "inside", "layout", "value")
    fields = ", ".join(f"`{n}` string" for n in names)
    columns = ["split", "place", *names, "cut"]

    def bound(records: list[str], layout: int) -> list[pa.Array]:
        parsed = parse_records(records)
        return [pa.array([r[at] if at < len(r) else None for r in parsed], pa.string()) for at in layouts[layout]]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cut(split: int, place: int, text: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([split]), pa.array([place]), *[pa.nulls(1, pa.string())] * len(names), pa.array([text])], columns)

        split, place, held, inside = None, 0, [], False
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(numbers[1:] != numbers[:-1]) + 1).tolist(), len(numbers)]
            for start, end in zip(edges[:-1], edges[1:]):
                if start == end:
                    continue
                if numbers[start] != split:
                    if held:
                        yield cut(split, place, "\n".join(held))
                    split, held, inside = int(numbers[start]), [], batch.column(1)[start].as_py()
                    # The rest of a record that an earlier split began has place -1.
                    place = -1 if inside else 0
                records, held, inside = complete_records(batch.column(3).slice(start, end - start), held, inside)
                if place < 0 and records:
                    yield cut(split, place, records[0])
                    place, records = 0, records[1:]
                if records:
                    n = len(records)
                    places = pa.array(np.arange(place, place + n))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, split)), places, *bound(records, batch.column(2)[start].as_py()), pa.nulls(n, pa.string())], columns
                    )
                    place += n
        if held:
            yield cut(split, place, "\n".join(held))

    parsed = materialize(placed.mapInArrow(parse, f"split long, place long, {fields}, cut string"), "csv-records")

    # Records begun in earlier splits of the same object give each split its first number.
    begun = parsed.where("place >= 0").groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.join(begun, "split", "left").select(
        "split", *SPLIT, "layout", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    numbered = parsed.join(offsets, "split").withColumn("record_no", F.col("before") + F.col("place"))
    whole = numbered.where("cut IS NULL AND record_no > 0").select("path", "record_no", *names)

    parts = F.sort_array(F.collect_list(F.struct("block", "cut")))
    cut = numbered.where("cut IS NOT NULL").groupBy("path", "record_no", "layout").agg(parts.alias("parts")).where("record_no > 0")
    cut = cut.select("path", "record_no", "layout", F.array_join("parts.cut", "\n").alias("text"))

    def parse_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays([row.column(0), row.column(1), *bound(row.column(3).to_pylist(), row.column(2)[0].as_py())], ["path", "record_no", *names])

    return whole.unionByName(cut.mapInArrow(parse_joined, f"path string, record_no long, {fields}"))


def relative_key(path_col: F.Column, base_uri: str) -> F.Column:
    """The object key of a scanned file: its path with the base location removed."""
    def strip(p):
        return F.regexp_replace(F.regexp_replace(p, r"^[A-Za-z][A-Za-z0-9+.-]*:", ""), r"^/+", "")

    base = base_uri.rstrip("/")
    base = base.split(":", 1)[1] if ":" in base.split("/", 1)[0] else base
    base = base.lstrip("/")
    decoded = F.try_url_decode(F.regexp_replace(path_col, r"\+", "%2B"))
    return F.substring(strip(decoded), len(base) + 2, 1 << 30)


def ingest_objects(spark: SparkSession, base_uri: str, keys: list[str], names: list[str]) -> DataFrame:
    """The records of the listed objects under ``base_uri``, with object_key and record_no.

    A key listed twice is read once.  A listed key with no object, or with one
    that lacks a header line or a named column, fails the read before any row is
    returned.  The named fields are text, empty ones NULL.
    """
    paths = object_paths(base_uri, keys)
    records = read_records(text_lines(spark, paths), names, len(paths))
    fields = [F.when(F.col(n) != "", F.col(n)).alias(n) for n in names]
    return records.select(relative_key(F.col("path"), base_uri).alias("object_key"), "record_no", *fields)
