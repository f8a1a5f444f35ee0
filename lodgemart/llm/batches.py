"""Run array code over the texts of a DataFrame, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgemart.llm.frames import unique_column_name


def text_bytes() -> Column:
    """The column ``text`` in UTF-8, with null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[list[bytes]], Sequence],
    schema: str,
    chunk_bytes: int = 1 << 19,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` gives as arrays for a list of texts.

    Only the texts leave the JVM. A chunk exceeds ``chunk_bytes`` by at most its last text.
    """
    columns = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(columns))

    @F.arrow_udf(columns)
    def in_chunks(texts: pa.Array) -> pa.Array:
        parts = []
        for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), chunk_bytes):
            computed = compute(texts[chunk].to_pylist())
            arrays = [
                pa.array(values, field.type) for values, field in zip(computed, fields)
            ]
            parts.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(parts)

    return with_struct_fields(docs, in_chunks.asNondeterministic()(text_bytes()))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, which replace any columns of the same names.

    A costly function should be marked nondeterministic, or each filter on it runs it again.
    """
    name = unique_column_name(rows, "_fields")
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def chunk_slices(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Cut a list into slices whose sizes, without the last item, add up to less than ``limit``."""
    firsts = np.flatnonzero(change_mask(offsets(sizes)[:-1] // limit)).tolist()
    return (slice(*bounds) for bounds in pairwise([*firsts, len(sizes)]))


class PackedTexts:
    """Texts end to end in the array ``units``, each followed by a line feed.

    Text ``i`` starts at ``bounds[i]``. Bytes are packed as they are, strings as code points.
    """

    def __init__(self, texts: Sequence[bytes] | Sequence[str]):
        self.bounds = offsets([len(text) + 1 for text in texts])
        if texts and isinstance(texts[0], str):
            self.units = np.frombuffer(
                "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
            )
        else:
            self.units = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending positions lie in each text."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text in which each of the ascending positions lies."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.count(positions))


def offsets(sizes: Sequence[int]) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start, as many as its size, in one array."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them. The first one does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the stretches in which the mask holds."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Which bytes are not ASCII white space."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def slices(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes between each two neighbouring bounds of an array, without copying them."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
