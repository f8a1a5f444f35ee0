"""Column expressions for per-row array operations."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark does not reuse subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array.

    Appending copies the array, so long arrays are summed in blocks to avoid quadratic time.
    """

    def scan(array: Column) -> Column:
        return F.aggregate(
            array,
            F.array(F.lit(0)).cast("array<int>"),
            lambda sums, value: F.concat(sums, F.array(F.element_at(sums, -1) + value)),
        )

    def scan_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array), F.lit(_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: scan(F.slice(array, start, _BLOCK_SIZE))
        )

    def add_offsets(blocks: Column, offsets: Column) -> Column:
        return F.transform(
            blocks,
            lambda sums, i: F.transform(
                F.slice(sums, 2, _BLOCK_SIZE), lambda x: x + offsets[i]
            ),
        )

    def merge_blocks(blocks: Column) -> Column:
        offsets = scan(F.transform(blocks, lambda sums: F.element_at(sums, -1)))
        return F.flatten(let(offsets, lambda bound: add_offsets(blocks, bound)))

    return let(let(values, scan_blocks), merge_blocks)


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, given as a ``[start, exclusive end]`` array.

    Spark scans a string to find an offset, so each substring is read only from the blocks it spans.
    """

    def extract_span(blocks: Column, start: Column, end: Column) -> Column:
        first = (start / _BLOCK_SIZE).cast("int")
        last = (end / _BLOCK_SIZE).cast("int")
        block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(block_text, start % _BLOCK_SIZE + 1, end - start)

    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)
    return let(
        text_blocks,
        lambda blocks: F.transform(spans, lambda s: extract_span(blocks, s[0], s[1])),
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``start``, exclusive ``end`` and ``value``.

    Offsets are zero-based and count code points. The pattern must not match the empty string.
    """

    def build_spans(matches: Column, ends: Column) -> Column:
        return F.transform(
            matches,
            lambda value, i: F.struct(
                (ends[i] - F.length(value)).alias("start"),
                ends[i].alias("end"),
                value.alias("value"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.when(F.size(matches) > 0, prefix_sums(lengths))
        return let(ends, lambda bound: build_spans(matches, bound))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
