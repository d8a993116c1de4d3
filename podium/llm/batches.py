"""Columns computed by Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

#: Makes, once for each task, the function that turns a list of texts (UTF-8
#: bytes, null as ``None``) into one list or array for each new column.
Prepare = Callable[[], Callable[[list], Sequence]]
#: Rows are worked on and returned in parts with about this many bytes of text.
#: Spark's batches are larger, and a task would hold several copies of one.
PART_BYTES = 4_000_000


def parts(batch: pa.RecordBatch, texts: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``PART_BYTES``, by the texts in column number ``texts``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // PART_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for begin, end in zip(edges[:-1], edges[1:]):
        yield batch.slice(begin, end - begin)


def add_text_columns(df: DataFrame, text: str, ddl: str, prepare: Prepare, keep: Iterable[str] | None = None) -> DataFrame:
    """Add the columns described by ``ddl``, computed from the column ``text``.

    ``keep`` names the columns of ``df`` to return as well (default: all). One
    of them that shares its name with a new column is replaced by it. No rows
    are added, dropped or moved, so nothing is shuffled.
    """
    new = _parse_datatype_string(ddl)
    assert isinstance(new, StructType)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    quoted = [df[f"`{c}`"] for c in kept]
    if text in kept:
        at = kept.index(text)
    else:
        # The text travels to Python as one more column under a free name.
        at, source = len(kept), "_text"
        while source in kept:
            source = "_" + source
        quoted.append(df[f"`{text}`"].cast("binary").alias(source))
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    types = [to_arrow_type(f.dataType) for f in new.fields]
    names = [*kept, *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in chain.from_iterable(parts(b, at) for b in batches):
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            columns = [pa.array(values, kind) for values, kind in zip(compute(texts), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *columns], names=names)

    return df.select(*quoted).mapInArrow(run, schema)
