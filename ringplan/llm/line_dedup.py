"""Corpus-wide passage deduplication over sliding windows of lines, using only native Spark expressions.

Every window of three consecutive lines is hashed, and the lines covered by any occurrence after the first in the corpus
are removed. If a duplicate overlaps the first occurrence, the shared lines are removed too: x y x y x becomes x y. A
single repeated line, such as a heading, is not removed, and the first occurrence of every line is always kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ringplan.llm.corpus import (
    digest,
    document_key,
    fetch_rows_by_key,
    select_keyed_texts,
    stripped,
    unique_column_name,
    sanitize_text,
)
from ringplan.workspace import materialize


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate passages from each row's `text`, and add `removed_spans` and `n_removed_lines`.

    Spans have a `start` and an exclusive `end`, as 0-based line numbers in the original text. Lines are split on line
    feeds and compared without surrounding whitespace. Blank lines are skipped when building windows, and are removed
    only if they fall inside a duplicate window. Occurrences are ordered by id (nulls last), text hash and line number,
    so passages are also deduplicated within a document.

    Texts with fewer lines than a window, including null and empty ones, are unchanged. Texts of any length are
    processed in full, and a text that loses all its lines becomes empty. Rows with the same id and text count as one
    document and get the same result. Existing output columns are overwritten and all other columns pass through. Empty
    input produces empty output.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    key_col, spans_col, lines_col = (
        unique_column_name(docs, name) for name in ("key", "spans", "lines")
    )
    # Never broadcast the spans: they grow with the corpus and take many times their stored size in memory.
    spans_df = (
        _find_repeated_spans(docs, window_lines).toDF(key_col, spans_col).hint("merge")
    )
    spans = coalesce(spans_col, array())
    kept_starts = array_prepend(spans["end"], 0)
    kept_ends = array_append(spans["start"], size(lines_col))
    kept_lines = flatten(
        zip_with(
            kept_starts,
            kept_ends,
            lambda start, end: F.slice(lines_col, start + 1, end - start),
        )
    )
    output_columns = {
        "text": when(isnull(spans_col), col("text")).otherwise(
            array_join(kept_lines, "\n")
        ),
        "removed_spans": spans,
        "n_removed_lines": aggregate(
            spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
        ),
    }
    return (
        docs.withColumn(key_col, document_key())
        .join(spans_df, key_col, "left")
        .withColumn(lines_col, when(isnotnull(spans_col), split(sanitize_text(), "\n")))
        .withColumns(output_columns)
        .drop(key_col, spans_col, lines_col)
    )


def recover_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the `key` of each document in `docs` that had lines removed, with its `text` from `originals`.

    An original matches if it has the same id, contains all of the document's lines, and has more lines. Documents with
    a null id, or that only share an id with an unrelated text, have no match. Only line hashes and matched texts are
    shuffled.
    """

    def select_line_hashes(df: DataFrame, key_col: str, hashes_col: str) -> DataFrame:
        hashes = transform(split(sanitize_text(), "\n"), lambda line: xxhash64(line))
        return df.select(
            "doc_id", document_key().alias(key_col), hashes.alias(hashes_col)
        ).distinct()

    pairs = select_line_hashes(docs, "cut_key", "rest").join(
        select_line_hashes(originals, "key", "lines").hint("merge"), "doc_id"
    )
    is_shortened = (size("rest") < size("lines")) & (
        size(array_except("rest", "lines")) == 0
    )
    matches = fetch_rows_by_key(
        materialize(pairs.filter(is_shortened).select("cut_key", "key"), "cut"),
        select_keyed_texts(originals),
        ["key"],
    )
    return materialize(
        matches.select(col("cut_key").alias("key"), "text"), "uncut-texts"
    )


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window, with its document `key`, its `hash`, and its `start` and `end` line numbers."""
    lines = split(sanitize_text(), "\n")
    numbered_lines = transform(
        lines,
        lambda line, i: struct(i.alias("number"), stripped(line).alias("content")),
    )
    non_blank_df = docs.select(
        document_key().alias("key"),
        F.filter(numbered_lines, lambda line: line["content"] != "").alias("lines"),
    )

    def build_window(first_line: Column, index: Column) -> Column:
        window = [col("lines")[index + offset] for offset in range(window_lines)]
        return struct(
            digest(*(line["content"] for line in window)).alias("hash"),
            first_line["number"].alias("start"),
            (window[-1]["number"] + 1).alias("end"),
        )

    start_lines = F.slice(
        "lines", 1, greatest(size("lines") - window_lines + 1, lit(0))
    )
    return non_blank_df.select("key", inline(transform(start_lines, build_window)))


def _find_repeated_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the key of each document with lines to remove, and the merged spans of those lines.

    A hot key, such as a window shared by a third of all documents, is partially aggregated before the shuffle. First
    occurrences are materialized before being joined back, so adaptive execution can split the skewed partition.
    """
    windows = materialize(_hash_line_windows(docs, window_lines), "line-windows")
    position = struct("key", "start")
    occurrences = windows.groupBy("hash").agg(
        F.min(position).alias("first"), count("*").alias("count")
    )
    repeated_hashes = materialize(
        occurrences.filter("count > 1").drop("count"), "repeated-windows"
    )
    duplicates = windows.join(repeated_hashes, "hash").filter(position != col("first"))
    by_doc = duplicates.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("windows")
    )
    return materialize(
        by_doc.select("key", _merge_windows(col("windows")).alias("spans")),
        "repeated-spans",
    )


def _merge_windows(windows: Column) -> Column:
    """Merge sorted windows that overlap or are adjacent. All have the same line count, so their ends are sorted too."""

    def has_gap_after(index: Column) -> Column:
        return coalesce(
            get(windows, index)["end"] < get(windows, index + 1)["start"], lit(True)
        )

    starts = F.filter(windows["start"], lambda _, i: has_gap_after(i - 1))
    ends = F.filter(windows["end"], lambda _, i: has_gap_after(i))
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
