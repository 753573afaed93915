"""Remove runs of lines that occur earlier in the corpus, using winnowing over line hashes.

Based on Schleimer, Wilkerson and Aiken, "Winnowing" (2003). A *window* is the shortest run starting
or ending at a line that is long enough to remove. Its minimum line hash is its fingerprint, so two
copies of a qualifying run always select the same line, regardless of the surrounding text.

Each occurrence of a fingerprint is joined to its first occurrence, and the match is extended
backwards and forwards over the neighbouring hashes stored with both. Every window has a
fingerprint, so matches never need extending beyond one window, and overlapping matches combine into
full runs. A common line may first occur in a different context, so windows that don't match the
first occurrence are compared with each other, which makes the result exact.

Only built-in Spark expressions are used. Texts are shuffled once, to join with the lines to remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from bayledger.functions.binding import let, with_column_once
from bayledger.operators.groups import with_salted_totals
from bayledger.workspace import ScratchSpace

# ``version`` is a hash of the text. It distinguishes and orders rows with the same id.
_DOCUMENT_KEYS = ["doc_id", "version"]


def find_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return ``doc_id, version, lines``, where ``lines`` holds the zero-based repeated line numbers.

    Text is split on line feeds, and lines are trimmed before comparison. Blank lines are skipped.
    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words. A line is repeated
    if it is part of a qualifying run that also starts in a document with a smaller id, or earlier in
    the same document. Documents without repeated lines are omitted.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("a run needs at least one line and one word")
    with ScratchSpace(docs.sparkSession) as scratch:
        fingerprints = scratch.table(
            _winnow(docs, min_lines, min_words), "line-fingerprints"
        )
        windows = scratch.table(_extend_first_matches(fingerprints), "line-matches")
        duplicates = windows.filter("matched").unionByName(
            _match_remaining_windows(windows)
        )
        lines = sort_array(array_distinct(flatten(collect_set("lines"))))
        return scratch.result(
            duplicates.groupBy(*_DOCUMENT_KEYS).agg(lines.alias("lines")), "line-cuts"
        )


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    drop_emptied: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the lines reported by ``find_repeated_lines`` from the ``text`` column of ``docs``.

    The first occurrence of each run, blank lines and all other columns are preserved. If
    ``drop_emptied`` is true, documents that lose all their non-blank lines are dropped. If
    ``count_as`` is set, the number of removed lines is written to a column of that name.

    Null and empty texts are unchanged. Rows with a null id cannot be ordered, so they are neither
    modified nor matched. Rows with the same id and text are treated as one document and modified
    identically. Texts are never truncated.
    """
    # The removals grow with the corpus, so force a sort-merge join instead of a broadcast.
    removals = find_repeated_lines(docs, min_lines, min_words).hint("merge")
    # Pack the caller's columns into a struct to avoid name collisions with internal columns.
    packed = docs.select(*_document_key_columns(), struct("*").alias("row"))
    text = col("row.text")
    repeated_lines = col("lines")

    def remove_lines(all_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), repeated_lines
        )
        return array_join(transform(retained_indices, lambda i: all_lines[i]), "\n")

    deduped_text = when(repeated_lines.isNull(), text).otherwise(
        let(split(text, "\n"), remove_lines)
    )
    deduped = with_column_once(
        packed.join(removals, _DOCUMENT_KEYS, "left"), "text", deduped_text
    )
    if drop_emptied:
        deduped = deduped.filter(repeated_lines.isNull() | col("text").rlike(r"\S"))
    row = col("row").withField("text", col("text"))
    if count_as:
        row = row.withField(count_as, zeroifnull(array_size(repeated_lines)))
    return deduped.select(row.alias("row")).select("row.*")


def _document_key_columns() -> list[Column]:
    return [col("doc_id").cast("long"), F.hash("text").alias("version")]


def _hash_lines(text: Column, min_words: int) -> Column:
    """Return the line number, hash and word count (capped at ``min_words``) of each non-blank line."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        n_words = when(line == "", 0).otherwise(size(split(line, r"\s+", min_words)))
        return struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            n_words.alias("n_words"),
        )

    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r\f\v")))
    return F.filter(
        transform(trimmed, build_line_struct), lambda line: line["n_words"] > 0
    )


def _winnow(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return one row per line that is a window's minimum, with its windows and neighbouring hashes.

    Each window is described by the number of lines it extends ``back`` and ``ahead`` from that line.
    Ties for the minimum hash go to the first line.
    """
    radius = min_lines - 1

    def build_neighbourhoods(lines: Column) -> Column:
        return transform(
            lines,
            lambda _, i: array(
                *(get(lines, i + offset) for offset in range(-radius, radius + 1))
            ),
        )

    def get_line_field(offset: int, field: str) -> Column:
        return col("around")[radius + offset][field]

    def count_words(offsets: range) -> Column:
        return sum((get_line_field(offset, "n_words") for offset in offsets), lit(0))

    def build_window(back: int, ahead: int) -> Column:
        offsets = range(-back, ahead + 1)
        is_selected = (count_words(offsets[:-1]) < min_words) | (
            count_words(offsets[1:]) < min_words
        )
        is_selected &= count_words(offsets) >= (
            1 if len(offsets) == min_lines else min_words
        )
        for offset in offsets:
            line_hash = get_line_field(0, "hash")
            other_hash = get_line_field(offset, "hash")
            is_selected &= (
                line_hash < other_hash if offset < 0 else line_hash <= other_hash
            )
        lines = array(*(get_line_field(offset, "number") for offset in offsets))
        fields = [
            lit(back).alias("back"),
            lit(ahead).alias("ahead"),
            lines.alias("lines"),
        ]
        return when(is_selected, struct(*fields))

    def get_neighbour_hashes(direction: int) -> Column:
        nearest_first = (
            get_line_field(direction * offset, "hash")
            for offset in range(1, radius + 1)
        )
        return array(*nearest_first).cast("array<bigint>")

    window_bounds = [
        (back, ahead) for back in range(min_lines) for ahead in range(min_lines - back)
    ]
    neighbourhoods = let(_hash_lines(col("text"), min_words), build_neighbourhoods)
    return (
        docs.filter(col("doc_id").isNotNull())
        .select(*_document_key_columns(), "text")
        .select(*_DOCUMENT_KEYS, explode(neighbourhoods).alias("around"))
        .select(
            *_DOCUMENT_KEYS,
            get_line_field(0, "number").alias("number"),
            get_line_field(0, "hash").alias("fingerprint"),
            get_neighbour_hashes(-1).alias("before"),
            get_neighbour_hashes(1).alias("after"),
            array_compact(
                array(*(build_window(*bounds) for bounds in window_bounds))
            ).alias("windows"),
        )
        .filter(size("windows") > 0)
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays of line hashes."""
    is_equal = zip_with(left, right, lambda a, b: coalesce(a == b, lit(False)))
    return array_position(array_append(is_equal, False), False) - 1


def _extend_first_matches(fingerprints: DataFrame) -> DataFrame:
    """Return the windows of each later fingerprint occurrence, flagging those matching the first."""
    position_cols = [*_DOCUMENT_KEYS, "number"]
    aggregations = {
        "first": (F.min, struct(*position_cols, "before", "after")),
        "uses": (F.sum, lit(1)),
    }
    back, ahead = col("back"), col("ahead")
    content_cols = [
        back,
        F.slice("before", 1, back),
        "fingerprint",
        F.slice("after", 1, ahead),
    ]
    return (
        with_salted_totals(
            fingerprints,
            ["fingerprint"],
            aggregations,
            position_cols,
            having=col("uses") > 1,
        )
        .filter(
            struct(*position_cols)
            != struct(*(f"first.{name}" for name in position_cols))
        )
        .select(
            *_DOCUMENT_KEYS,
            *("fingerprint", "before", "after"),
            _common_prefix_length(col("before"), col("first.before")).alias(
                "extends_back"
            ),
            _common_prefix_length(col("after"), col("first.after")).alias(
                "extends_ahead"
            ),
            inline("windows"),
        )
        .select(
            *_DOCUMENT_KEYS,
            "lines",
            xxhash64(*content_cols).alias("content"),
            ((col("extends_back") >= back) & (col("extends_ahead") >= ahead)).alias(
                "matched"
            ),
        )
    )


def _match_remaining_windows(windows: DataFrame) -> DataFrame:
    """Return unmatched windows that duplicate an earlier one, which must itself be unmatched."""
    position = struct(*_DOCUMENT_KEYS, col("lines")[0].alias("start"))
    unmatched = windows.filter(~col("matched"))
    return (
        with_salted_totals(
            unmatched,
            ["content"],
            {"first": (F.min, position)},
            [*_DOCUMENT_KEYS, "lines"],
        )
        .filter(position != col("first"))
        .drop("first")
    )
