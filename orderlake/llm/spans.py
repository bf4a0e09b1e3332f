"""Column expressions for text spans. Each runs within a single row, in roughly linear time for any number of spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indexing into a UTF-8 string requires a linear scan, so long texts are split into chunks of this size for slicing.
_CHUNK_CHARACTERS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative numbers with a Hillis-Steele prefix scan."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(numbers: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers) + 1)).cast("INT")),
            numbers,
            scan_step,
        )

    return let(values, scan)


def matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, or null if there are none.

    The pattern must not produce empty matches. Each match has a ``start`` and an exclusive ``end`` in code points,
    a ``value``, and up to ``context_chars`` characters ``before`` and ``after`` it, truncated at adjacent matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        return F.transform(
            running(segment_lengths, lambda a, b: a + b),
            lambda end, i: F.struct(
                (end - F.length(F.get(values, i))).alias("start"),
                end.alias("end"),
                F.get(values, i).alias("value"),
                F.substring(F.get(gaps, i), -context_chars, context_chars).alias(
                    "before"
                ),
                F.substring(F.get(gaps, i + 1), 1, context_chars).alias("after"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: build_spans(values, gaps)),
        ),
    )


def replace(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by ``start``. Overlapping spans merge and use the first replacement."""

    def rebuild_text(sorted_spans: Column, chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                F.floor(offset / _CHUNK_CHARACTERS).cast("INT")
                for offset in (start, end)
            )
            joined = F.array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return F.substring(joined, start % _CHUNK_CHARACTERS + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), replacement(span)),
            )

        suffix = slice_text(
            F.element_at(max_ends, -1), F.size(chunks) * _CHUNK_CHARACTERS
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        chunks = F.regexp_extract_all(
            text, F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}+"), 0
        )
        bindings = F.struct(
            chunks.alias("pieces"),
            running(sorted_spans["end"], F.greatest).alias("covered"),
        )
        replaced_text = let(
            bindings,
            lambda bound: rebuild_text(sorted_spans, bound["pieces"], bound["covered"]),
        )
        return F.when(F.size(sorted_spans) > 0, replaced_text).otherwise(text)

    return let(spans, apply_replacements)
