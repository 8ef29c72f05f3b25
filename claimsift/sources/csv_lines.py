"""Split CSV files of any size into raw records, using many tasks per file with the same result as a sequential read.

Lines end in LF, CR or CRLF. A record runs from the start of a line to the first line ending outside quotes. If that
text is not an acceptable record, or a quote is never closed, the line becomes its own record and parsing resumes on
the next line, so a truncated record cannot corrupt others. A single regular expression implements this rule.

Each page of lines is matched independently and needs only two inputs from other pages. The first is its continuation
(the ``overhang`` column): the text that would complete a record left open at the end of the page, which is the same
wherever that record starts. The second is whether the page starts inside a record. Each page's end state is computed
for both cases, and a running total over those flags, with one row per page, then determines which case applies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    flatten,
    greatest,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from claimsift.functions.sequences import bind
from claimsift.operators.lookup import Lookup
from claimsift.runtime import materialize, materialize_with_metrics
from claimsift.sources.text_pages import TextFiles

_QUOTED = '(?:[^"]++|"")*+'
FIELD = rf'(?:"{_QUOTED}"|(?!")[^,\r\n]*+)'
ANY_RECORD = f"{FIELD}(?:,{FIELD})*+"
_LINE_END = r"\r\n|\r|\n"
_RECORD_END = rf"(?:{_LINE_END}|\z)"
# For a page that starts inside quotes, these match the rest of the open record and a page that never closes it.
_CLOSES_OPEN_RECORD = rf'\A{_QUOTED}"(?:,{FIELD})*+{_RECORD_END}'
_CONTINUES_OPEN_RECORD = rf'\A{_QUOTED}(?:"(?:,{FIELD})*+,"{_QUOTED})?\z'
_MAY_END_IN_QUOTES = rf'"(?<![^,\r\n]"){_QUOTED}\z'

PAGE_LINES = 2048
# A quote is treated as unterminated if the full pages that its record spans exceed this many bytes.
MAX_RECORD_BYTES = 1 << 28


def _file_order_window() -> Window:
    return Window.partitionBy("file_name").orderBy("offset", "page_id")


def _with_quote_state(pages_df: DataFrame) -> DataFrame:
    text = col("text")
    return pages_df.withColumns(
        {
            "passes": text.rlike(_CONTINUES_OPEN_RECORD),
            "closed_after": length(regexp_extract(text, _CLOSES_OPEN_RECORD, 0)),
            "may_end_open": text.rlike(_MAY_END_IN_QUOTES),
        }
    )


def _with_record_continuations(pages_df: DataFrame) -> DataFrame:
    """Add each page's continuation as ``overhang``, which is empty if no record can be open or be validly closed."""
    layout_df = pages_df.drop("text").withColumn(
        "end", F.sum("size").over(_file_order_window())
    )
    reverse_window = Window.partitionBy("file_name").orderBy(desc("end"))
    stop_page = when(
        ~col("passes"), struct("page_id", "closed_after", expr("end - size AS start"))
    )
    for name, frame_end in {"own_stop": 0, "next_stop": -1}.items():
        lookahead_window = reverse_window.rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        layout_df = layout_df.withColumn(
            name, last(stop_page, ignorenulls=True).over(lookahead_window)
        )
    closing_page_sql = (
        "if({0}.closed_after > 0 AND {0}.start - end <= {1}, {0}.page_id, NULL)".format
    )
    layout_df, metrics = materialize_with_metrics(
        layout_df.selectExpr(
            "page_id",
            "end",
            f"{closing_page_sql('own_stop', MAX_RECORD_BYTES)} AS lends_up_to",
            f"if(may_end_open, {closing_page_sql('next_stop', MAX_RECORD_BYTES)}, NULL) AS borrows_up_to",
        ),
        borrowers=count("borrows_up_to"),
    )
    if not metrics["borrowers"]:
        return pages_df.withColumn("overhang", lit(""))

    open_pages_df = layout_df.selectExpr(
        "page_id AS borrower", "end AS after", "borrows_up_to AS lends_up_to"
    )
    links_by_page = (
        layout_df.join(open_pages_df, "lends_up_to")
        .where("end > after")
        .groupBy("page_id", "end")
    )
    continuation_pages_df = Lookup.of(
        links_by_page.agg(collect_list("borrower").alias("borrowers")), "page_id"
    ).join(pages_df, "inner")
    parts_df = continuation_pages_df.selectExpr(
        "borrowers", "end", "lead || if(passes, text, left(text, closed_after)) AS part"
    )
    sorted_parts = sort_array(collect_list(struct("end", "part")))["part"]
    parts_by_page = parts_df.selectExpr(
        "explode(borrowers) AS page_id", "end", "part"
    ).groupBy("page_id")
    joined_df = Lookup.of(
        parts_by_page.agg(array_join(sorted_parts, "").alias("overhang")), "page_id"
    ).join(pages_df)
    return joined_df.withColumn("overhang", coalesce("overhang", lit("")))


def _strip_leading_continuation(starts_in_record: Column) -> Column:
    """Return the page text without the prefix that continues a record from an earlier page."""
    return when(
        starts_in_record, expr("if(passes, '', substr(text, closed_after + 1))")
    ).otherwise(col("text"))


def _compute_page_context(pages_df: DataFrame, record: Column) -> DataFrame:
    """Compute each page's record and line offsets, and whether it starts or ends inside a record."""

    def summarize_page(text: Column) -> Column:
        def summarize_records(records: Column) -> Column:
            continuation_bytes = octet_length("overhang")
            ends_in_record = (continuation_bytes > 0) & (
                octet_length(try_element_at(records, lit(-1))) > continuation_bytes
            )
            record_count = when(
                ends_in_record | (continuation_bytes == 0), size(records)
            ).otherwise(regexp_count(text, record))
            return struct(
                ends_in_record.cast("int").alias("open"), record_count.alias("starts")
            )

        return bind(
            regexp_extract_all(concat(text, "overhang"), record, 0), summarize_records
        )

    summary_if_open = when(
        col("closed_after") > 0, summarize_page(_strip_leading_continuation(lit(True)))
    )
    states_df = pages_df.select(
        *("file_name", "offset", "page_id", "size", "file_size"),
        regexp_count("text", lit(_LINE_END)).alias("lines"),
        summarize_page(col("text")).alias("if_closed"),
        summary_if_open.otherwise(
            expr("struct(int(passes) AS open, 0 AS starts)")
        ).alias("if_open"),
    )

    # Each page sets, preserves or flips the state, so the state is the last value set, inverted once per later flip.
    file_window = _file_order_window()
    state_if_closed = col("if_closed.open")
    state_if_open = col("if_open.open")
    states_df = states_df.withColumn(
        "flips", count_if(state_if_closed > state_if_open).over(file_window)
    )
    last_set_state = last(
        when(state_if_closed == state_if_open, state_if_open + col("flips")),
        ignorenulls=True,
    ).over(file_window)
    states_df = states_df.withColumn(
        "leaves_open", (coalesce(last_set_state, lit(0)) + col("flips")) % 2 == 1
    )
    states_df = states_df.withColumn(
        "enters_open", lag("leaves_open", default=False).over(file_window)
    )
    record_count = expr("if(enters_open, if_open, if_closed).starts")
    # Pages gain one byte if the file has no trailing line ending, and exclude any three-byte byte order mark.
    has_added_newline = (F.sum("size").over(file_window) - col("file_size")).isin(
        1, 1 - 3
    )
    return states_df.select(
        *("page_id", "enters_open", "leaves_open"),
        (has_added_newline & lead("page_id").over(file_window).isNull()).alias(
            "end_is_added"
        ),
        (F.sum(record_count).over(file_window) - record_count).alias("records_before"),
        (F.sum("lines").over(file_window) - col("lines")).alias("lines_before"),
    )


def _strip_line_ending(record: Column) -> Column:
    return left(
        record,
        length(record)
        - length(regexp_extract(right(record, lit(2)), rf"{_RECORD_END}\z", 0)),
    )


def _with_line_offsets(records: Column) -> Column:
    """Pair each record with its zero-based line offset within the page."""
    line_counts = transform(
        records, lambda text: greatest(regexp_count(text, lit(_LINE_END)), lit(1))
    )
    line_positions = flatten(
        transform(line_counts, lambda line_count: sequence(lit(1), line_count))
    )
    start_offsets = array_compact(
        transform(line_positions, lambda position, offset: when(position == 1, offset))
    )
    return arrays_zip(records, start_offsets).cast(
        "array<struct<text: string, lines_before: int>>"
    )


def build_record_pattern(fields: int) -> str:
    """Build a regex that matches a correctly quoted record with the given number of fields."""
    return f"{FIELD}(?:,{FIELD}){{{fields - 1}}}+"


def _next_record_pattern(acceptable: str) -> str:
    return rf"(?!\z)(?:(?:{acceptable}){_RECORD_END}|[^\r\n]*+{_RECORD_END})"


@dataclass(frozen=True, eq=False)
class CsvScan:
    """CSV files read once into ``pages``, so their headers can be inspected before choosing a record pattern."""

    pages: DataFrame

    @classmethod
    def of(cls, files: TextFiles) -> CsvScan:
        """Read the files, raising an error if there are none."""
        return cls(
            _with_record_continuations(
                materialize(_with_quote_state(files.pages(PAGE_LINES)))
            )
        )

    def headers(self) -> DataFrame:
        """Return the first ``record`` of each ``file_name``."""
        first_record = regexp_extract(
            concat("text", "overhang"), _next_record_pattern(ANY_RECORD), 0
        )
        return self.pages.where("opens_file").select(
            "file_name", bind(first_record, _strip_line_ending).alias("record")
        )

    def records(
        self, acceptable: str = ANY_RECORD, header_line: bool = False
    ) -> DataFrame:
        """Return the raw records, joining lines into a multiline record only if it matches ``acceptable``.

        If ``header_line`` is set, the first line of each file is always its own record.

        Each row has a unique ``record_id``, the ``file_name`` as a URI, the 1-based ``record_no`` and starting ``line``,
        and the ``record`` text without its line ending. Every line, even a blank one, belongs to exactly one record.
        Line endings inside quotes are preserved.
        """
        pages_df = self.pages
        record_pattern = lit(_next_record_pattern(acceptable))
        if header_line:
            record_pattern = when(
                col("opens_file"), _next_record_pattern(rf"(?!\A)(?:{acceptable})")
            ).otherwise(record_pattern)
        page_context = Lookup.of(
            _compute_page_context(pages_df, record_pattern), "page_id"
        )

        pages_df = page_context.join(pages_df).withColumn(
            "text", expr("if(end_is_added, left(text, len(text) - 1), text)")
        )
        continuation = expr(
            "if(leaves_open AND NOT (enters_open AND passes), overhang, '')"
        )
        text = concat(_strip_leading_continuation(col("enters_open")), continuation)
        exploded_records = posexplode(
            bind(regexp_extract_all(text, record_pattern, 0), _with_line_offsets)
        ).alias("place", "found")
        skipped_lines = regexp_count(
            expr("left(text, if(enters_open, closed_after, 0))"), lit(_LINE_END)
        )
        pages_df = pages_df.withColumn(
            "lines_before", col("lines_before") + skipped_lines
        )
        return pages_df.select(
            "file_name", "records_before", "lines_before", exploded_records
        ).select(
            monotonically_increasing_id().alias("record_id"),
            "file_name",
            expr("records_before + place + 1 AS record_no"),
            expr("lines_before + found.lines_before + 1 AS line"),
            _strip_line_ending(col("found.text")).alias("record"),
        )


def read_records(
    spark: SparkSession,
    path: str,
    pattern: str = "*.csv",
    acceptable: str = ANY_RECORD,
    header_line: bool = False,
) -> DataFrame:
    """Read :class:`CsvScan` records from all matching files at or under ``path``, raising an error if there are none."""
    return CsvScan.of(TextFiles(spark, path, pattern)).records(acceptable, header_line)
