"""Read and write the history tables as CSV.

There are two layouts. :func:`append_history` and :func:`read_history` store all centres in one
directory of part files. :func:`scan_centre_lines` reads the legacy layout of one append-only
``parking.csv`` and ``traffic.csv`` per centre, which crashes and merges have often corrupted.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_csv,
    greatest,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    row_number,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from bayledger.functions.binding import let, with_column_once
from bayledger.schemas import HISTORY_SCHEMAS
from bayledger.sources.folders import Folder
from bayledger.workspace import materialise

_LINE_END = "\r\n"

# CSV dialect: a header row, doubled quotes, second precision and no whitespace trimming.
_CSV_OPTIONS = {
    "header": "true",
    "lineSep": _LINE_END,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Quoted fields may span lines, so part files are not splittable. This caps them at about 100 MB.
# As a power of two, it also divides each partition's first monotonically increasing id.
_ROWS_PER_FILE = 2**21

# An empty gzip file still contains a header and trailer.
_EMPTY_GZIP_BYTES = 20

# Length of the UTF-8 byte order mark, which the line reader skips at the start of a file.
_BOM_BYTES = 3

# Accepted format for each data type. Spark's own parsing is more lenient, e.g. it allows "1,234".
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "date": _DATE_PATTERN,
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
}
_TEXT_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+'


def append_history(rows: DataFrame, path: str, feed: str, gzip: bool = False) -> None:
    """Append ``rows`` to the feed's CSV history, creating the directory if needed.

    Each append writes new part files, each with a header. Existing files are not modified and
    nothing is deduplicated. Lines are formatted here because Spark's CSV writer would convert a
    line feed inside a label to CRLF. This way labels round-trip through any CSV reader.

    With ``gzip``, the same content is written to much smaller ``.csv.gz`` files. A directory may
    contain both compressed and uncompressed files.
    """
    lines = rows.select(
        format_csv_fields(feed, *HISTORY_SCHEMAS[feed].names).alias("line")
    )
    append_lines(lines, path, feed, gzip)


def format_csv_fields(feed: str, *column_names: str) -> Column:
    """Format the given columns of the feed's history as comma-separated CSV fields."""
    return concat_ws(
        ",", *(_format_field(HISTORY_SCHEMAS[feed][name]) for name in column_names)
    )


def append_lines(lines: DataFrame, path: str, feed: str, gzip: bool = False) -> None:
    """Like :func:`append_history`, for a ``line`` column built with :func:`format_csv_fields`."""
    header = ",".join(HISTORY_SCHEMAS[feed].names) + _LINE_END
    is_first_in_file = monotonically_increasing_id() % _ROWS_PER_FILE == 0
    with_headers = lines.select(
        concat(when(is_first_in_file, header).otherwise(""), "line")
    )

    folder = Folder(lines.sparkSession, path)
    staging = f"_staging-{uuid.uuid4().hex}"
    writer = with_headers.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer = writer.option("zlib.compress.level", "BEST_SPEED")
    writer.text(
        f"{folder.path}/{staging}", "gzip" if gzip else "none", lineSep=_LINE_END
    )
    for part_file in folder.matches(f"{staging}/part-*"):
        target_name = part_file.removeprefix(f"{staging}/").replace(".txt", ".csv")
        if folder.size(part_file) > (_EMPTY_GZIP_BYTES if gzip else 0):
            folder.move(part_file, target_name)
        else:
            folder.create_text(target_name.removesuffix(".gz"), header)
    folder.remove(staging)


def _format_field(field: StructField) -> Column:
    text = col(field.name).cast(field.dataType).cast("string")
    if field.dataType == TimestampNTZType():
        text = substring_index(text, ".", 1)
    elif field.dataType == StringType():
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        text = when(greatest(*map(text.contains, ',"\r\n')), quoted).otherwise(text)
    return coalesce(text, lit(""))


def read_history(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read :func:`append_history` output, failing on malformed data. Empty strings become null."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        HISTORY_SCHEMAS[feed],
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def scan_centre_lines(
    spark: SparkSession, root: str, feed: str, centre_id: int | None = None
) -> DataFrame:
    """Read and parse every data line of the files ``<root>/centre_id=<centre>/<feed>.csv``.

    ``root`` may also be a single centre's directory or file, identified by ``centre_id``.
    Returns ``centre_id``, ``feed``, ``line`` and ``row`` (the typed fields, or null if malformed).
    Files are split by line, so large files are read in parallel and a truncated line does not
    affect any other.
    """
    fields = [field for field in HISTORY_SCHEMAS[feed] if field.name != "centre_id"]
    header = ",".join(field.name for field in fields)
    text = spark.read.text(root, lineSep="\n", pathGlobFilter=f"{feed}.csv")
    is_partitioned = "centre_id" in text.columns
    if not is_partitioned and centre_id is None and text.inputFiles():
        raise ValueError(
            f"no folder in {root} names a centre, so a centre id must be given"
        )
    centre_col = col("centre_id") if is_partitioned else lit(centre_id)
    lines = (
        _strip_line_endings(text)
        .filter(~col("line").isin("", header))
        .select(
            centre_col.cast("bigint").alias("centre_id"),
            lit(feed).alias("feed"),
            "line",
        )
    )
    return with_column_once(lines, "row", _parse_line(col("line"), fields))


def _strip_line_endings(text: DataFrame) -> DataFrame:
    """Add a ``line`` column: the LF-delimited ``value`` without the CR of a CRLF ending.

    A CR at the very end of a file is data and is preserved. Those lines are materialised first, so
    Spark knows how few there are and can avoid shuffling the rest. If a file contains duplicates
    of its last line, an arbitrary one of them keeps the CR.
    """
    join_keys = {"file": xxhash64("_metadata.file_path"), "reading": xxhash64("value")}
    lines = text.select(
        "*", "_metadata.file_size", "_metadata.file_block_start"
    ).withColumns(join_keys)
    last_lines = materialise(_find_trailing_cr_lines(lines), "cut-lines")
    keeps_cr = row_number().over(Window.partitionBy("file").orderBy("reading")) == 1
    matched = lines.join(last_lines, list(join_keys), "semi").withColumn(
        "ended", ~keeps_cr
    )
    unmatched = lines.join(last_lines, list(join_keys), "anti").withColumn(
        "ended", lit(True)
    )
    has_crlf = col("value").endswith("\r") & col("ended")
    line = when(has_crlf, left("value", length("value") - 1)).otherwise(col("value"))
    return unmatched.union(matched).withColumn("line", line)


def _find_trailing_cr_lines(lines: DataFrame) -> DataFrame:
    """Return the ``file`` and ``reading`` hashes of each last line that ends in CR without LF.

    The reader does not report whether an LF followed. If none did, the total length of the lines,
    counting one LF each, exceeds the file size by one byte.
    """
    cr_line_hash = when(col("value").endswith("\r"), col("reading"))
    return (
        lines.withColumn("at", monotonically_increasing_id())
        .groupBy("file", "file_size", "file_block_start")
        .agg(
            F.sum(octet_length("value") + 1).alias("n_bytes"),
            max_by(cr_line_hash, "at").alias("reading"),
        )
        .groupBy("file", "file_size")
        .agg(
            (F.sum("n_bytes") - col("file_size")).alias("surplus"),
            max_by("reading", "file_block_start").alias("reading"),
        )
        .filter(col("reading").isNotNull() & col("surplus").isin(1, 1 - _BOM_BYTES))
        .select("file", "reading")
    )


def get_valid_rows(lines: DataFrame) -> DataFrame:
    """Return the successfully parsed history rows, including duplicates."""
    return lines.filter(col("row").isNotNull()).select("centre_id", "feed", "row.*")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the scanned lines that failed to parse."""
    return lines.filter(col("row").isNull()).select("centre_id", "feed", "line")


def _field_pattern(field: StructField) -> str:
    type_regex = _TYPE_PATTERNS.get(field.dataType.simpleString())
    pattern = (
        f'(?:{type_regex}|"(?:{type_regex})?")'
        if type_regex
        else f"(?:{_TEXT_FIELD_PATTERN})"
    )
    return f"{pattern}?"


def _parse_line(line: Column, fields: list[StructField]) -> Column:
    is_well_formed = line.rlike("^" + ",".join(map(_field_pattern, fields)) + r"\z")
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in fields]
    )

    def cast_fields(raw_row: Column) -> Column:
        values = [raw_row[f.name].try_cast(f.dataType).alias(f.name) for f in fields]
        return let(struct(*values), lambda row: when(is_valid_row(raw_row, row), row))

    def is_valid_row(raw_row: Column, row: Column) -> Column:
        is_valid = row["retrieved_at"].isNotNull()
        for field in fields:
            is_valid &= raw_row[field.name].isNull() | row[field.name].isNotNull()
        return is_valid

    raw_row = from_csv(line, string_schema.simpleString(), {"escape": '"'})
    return when(is_well_formed, let(raw_row, cast_fields))
