"""Read a feed's CSV files line by line, so every parse error can be traced to its file and line.

Files are split into blocks, so one large file parallelizes as well as many small ones.
"""

import re
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null
from tillhouse.functions.sql_text import string_literal
from tillhouse.operators.frames import repartition_across_cores
from tillhouse.sources.file_tree import LINE_DDL, LISTING_DDL, FileTree
from tillhouse.sources.schemas import CsvFormat, Feed, to_ddl
from tillhouse.storage.folder import Folder
from tillhouse.storage.scratch import materialize

# Line kinds, determined from the line alone. A header never parses as a record, because no column name is numeric.
RECORD = "record"
HEADER = "header"
EMPTY = "empty"
BAD_FIELD_COUNT = "bad_field_count"
BAD_VALUE = "bad_value"

# Accepted value formats by type. A cast alone is too lenient: it would accept "2024" as a timestamp.
TYPE_PATTERNS = {
    "bigint": r"-?\d+",
    "int": r"-?\d+",
    "decimal": r"-?(\d+(\.\d*)?|\.\d+)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?",
}

# from_csv limitations: it raises on too many fields, and it treats this Unicode noncharacter as end of line.
MAX_FIELDS = 20_480
NON_CHARACTER = chr(0xFFFF)

# Escape sequences used during parsing, for the noncharacter and for the escape character itself.
ESCAPES = {"\ue000": "\ue000\ue001", NON_CHARACTER: "\ue000\ue002"}

BYTE_ORDER_MARK = "\ufeff"

MAX_FOLDERS_PER_LISTING_TASK = 64
MAX_BLOCK_BYTES = 16 << 20
MIN_TASK_BYTES = 4 << 20
FILE_OPEN_COST_BYTES = 64 << 10

VALID_FILE_CONDITION = "header_ok AND malformed_records = 0"


class FeedFolder:
    """The files of one feed in a landing area. ``file_path`` columns are relative to the landing area."""

    def __init__(self, spark: SparkSession, landing: str, feed: Feed):
        self.spark = spark
        self.feed = feed
        self.folder = Folder(spark, f"{landing}/{feed.name}")
        self._tree = FileTree(Folder(spark, landing).uri, feed.csv.file_pattern)

    def files(self) -> DataFrame:
        """Return a materialized recursive file listing: ``file_path``, ``bytes`` and ``modified_ns``.

        A single task lists the first folders. Any remaining folders are listed in parallel across all cores.
        """
        tree, root_folders = self._tree, [self.feed.name]
        seed = self.spark.range(1, numPartitions=1)
        initial_listing = materialize(
            seed.mapInArrow(
                lambda _: tree.walk(root_folders, MAX_FOLDERS_PER_LISTING_TASK),
                LISTING_DDL,
            )
        )
        pending_folders = initial_listing.filter(F.isnull("bytes"))
        if pending_folders.isEmpty():
            return initial_listing
        remaining_files = materialize(
            repartition_across_cores(pending_folders).mapInArrow(
                tree.walk_each, LISTING_DDL
            )
        )
        return initial_listing.filter(F.isnotnull("bytes")).union(remaining_files)

    def lines(self, files: DataFrame | None = None) -> DataFrame:
        """Read every line of ``files``, a materialized listing that defaults to all files, into a ``text`` column.

        Each row also has ``file_path``, ``block_start``, the line's ``position`` in that block, and a ``checksum``
        of its bytes and offset. The XOR of a file's line checksums is the file checksum.
        """
        files = self.files() if files is None else files
        max_partition_bytes = self.spark._jconf.filesMaxPartitionBytes()
        (cost_bytes,) = files.agg(
            zero_if_null(F.sum(F.col("bytes") + FILE_OPEN_COST_BYTES))
        ).first()
        min_partitions = min(
            self.spark.sparkContext.defaultParallelism, cost_bytes // MIN_TASK_BYTES + 1
        )
        block_size = min(max_partition_bytes, MAX_BLOCK_BYTES)
        blocks = (
            files.filter("bytes > 0")
            .selectExpr(
                "file_path",
                "bytes",
                f"explode(sequence(0, bytes - 1, {block_size})) AS block_start",
            )
            .withColumn(
                "block_end", F.least(F.col("block_start") + block_size, "bytes")
            )
            .repartition(
                max(
                    min_partitions,
                    ceil(cost_bytes / max(max_partition_bytes, FILE_OPEN_COST_BYTES)),
                )
            )
        )
        text = F.col("text")
        has_bom = (F.col("offset") == 0) & text.startswith(BYTE_ORDER_MARK)
        return (
            blocks.mapInArrow(self._tree.lines, LINE_DDL)
            .selectExpr(
                "*", "string(line) AS text", "xxhash64(offset, line) AS checksum"
            )
            .withColumn(
                "text", F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text)
            )
            .withColumn(
                "text",
                F.expr(r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"),
            )
            .drop("offset", "line")
        )


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns and each line's ``kind``: record, header, empty or a parse error type."""
    options = {
        "sep": feed.csv.separator,
        "quote": feed.csv.quote,
        "escape": feed.csv.quote,
    }
    string_schema = to_ddl(
        {**{f"{name}_text": "string" for name in feed.columns}, "misfit": "string"}
    )
    parsed_struct = F.from_csv(
        _sanitize_csv_line(feed.csv),
        string_schema,
        {**options, "columnNameOfCorruptRecord": "misfit"},
    )
    # The generator blocks predicate pushdown, so each line is parsed once regardless of downstream use.
    raw_fields = lines.select("*", F.inline(F.array(parsed_struct)))
    typed_fields = raw_fields.selectExpr(
        "*",
        *(
            _build_cast_expr(name, data_type)
            for name, data_type in feed.columns.items()
        ),
    )
    is_header = F.expr(" AND ".join(f"{name}_text = '{name}'" for name in feed.columns))
    has_invalid_value = F.expr(
        " OR ".join(
            f"{name}_text IS NOT NULL AND {name} IS NULL" for name in feed.columns
        )
    )
    kind = (
        F.when(F.col("text") == "", EMPTY)
        .when(F.isnotnull("misfit"), BAD_FIELD_COUNT)
        .when(is_header, HEADER)
        .when(has_invalid_value, BAD_VALUE)
        .otherwise(RECORD)
    )
    return typed_fields.select(*lines.columns, *feed.columns, kind.alias("kind"))


def _sanitize_csv_line(csv_format: CsvFormat) -> Column:
    """Apply ``ESCAPES`` to the line so that ``from_csv`` can parse it.

    A line over the parser's field limit is replaced with a placeholder that still fails the field count check.
    """
    quote = re.escape(csv_format.quote)
    outside_quotes = F.regexp_replace("text", f"{quote}[^{quote}]*{quote}", "")
    separator_count = F.regexp_count(
        outside_quotes, F.lit(re.escape(csv_format.separator))
    )
    has_too_many_fields = (F.octet_length("text") >= MAX_FIELDS) & (
        separator_count >= MAX_FIELDS
    )
    escaped = F.col("text")
    for char, escape in ESCAPES.items():
        escaped = F.replace(escaped, F.lit(char), F.lit(escape))
    return F.when(
        has_too_many_fields, F.repeat(F.lit(csv_format.separator), MAX_FIELDS - 1)
    ).otherwise(escaped)


def _build_cast_expr(name: str, data_type: str) -> str:
    if data_type == "string":
        expr = f"{name}_text"
        for char, escape in reversed(ESCAPES.items()):
            expr = f"replace({expr}, {string_literal(escape)}, {string_literal(char)})"
        return f"{expr} AS {name}"
    pattern = string_literal(rf"\A{TYPE_PATTERNS[data_type.partition('(')[0]]}\z")
    return f"IF({name}_text RLIKE {pattern}, try_cast({name}_text AS {data_type}), NULL) AS {name}"


def with_validation_results(files: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Add each file's ``header_ok``, ``records``, ``malformed_records`` and ``checksum``, from its parsed lines.

    The first non-empty line is treated as the header regardless of content. Later non-empty lines count as records.
    """
    kind = F.col("kind")

    def find_first_position(condition: Column) -> Column:
        # A block has no more lines than bytes, so this sum preserves line order across the whole file.
        return F.min(F.when(condition, F.col("block_start") + F.col("position")))

    record_count = F.greatest(F.count_if(kind != EMPTY) - 1, F.lit(0))
    starts_with_record = find_first_position(kind == RECORD) == find_first_position(
        kind != EMPTY
    )
    valid_record_count = F.count_if(kind == RECORD) - zero_if_null(
        starts_with_record.cast("int")
    )
    validation_results = parsed_lines.groupBy("file_path").agg(
        find_first_position(kind == HEADER)
        .eqNullSafe(find_first_position(kind != EMPTY))
        .alias("header_ok"),
        record_count.alias("records"),
        (record_count - valid_record_count).alias("malformed_records"),
        F.bit_xor("checksum").alias("checksum"),
    )
    empty_file_defaults = {
        "header_ok": True,
        "records": 0,
        "malformed_records": 0,
        "checksum": 0,
    }
    return files.join(validation_results, "file_path", "left").fillna(
        empty_file_defaults
    )
