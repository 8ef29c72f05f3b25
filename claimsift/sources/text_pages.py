"""Splittable reader that loads text files of any size as pages of complete lines, preserving line endings.

Spark's text reader either splits on LF, CR and CRLF without recording which it found, or splits on a single separator.
Files are therefore split on LF (or on CR, for large files that mostly use it) and the separator is then restored.
The choice of separator only affects page boundaries, not the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    try_url_decode,
    when,
)

from claimsift.runtime import map_concurrently, require_path
from claimsift.sources.files import JsonFolder

_PAGE_BYTES = 1 << 20
_PROBE_BYTES = 1 << 16


def percent_decode(uri: Column) -> Column:
    """Decode a percent-encoded URI, returning it unchanged if the encoding is invalid."""
    return coalesce(try_url_decode(replace(uri, lit("+"), lit("%2B"))), uri)


@dataclass(frozen=True)
class TextFiles:
    """The files at or under ``root`` whose names match a glob, optionally restricted to the URIs in ``only``."""

    spark: SparkSession
    root: str
    pattern: str = "*.csv"
    only: Sequence[str] | None = None

    def name_below_root(self, uri_col: str) -> Column:
        """Return the URI in ``uri_col`` as a path relative to the root, or the file name if the root is that file."""
        root = JsonFolder(self.spark, self.root)
        base_uri = (
            (root.parent if root.is_file() else root)
            .uri.rstrip("/")
            .replace(":///", ":/", 1)
        )
        return substr(
            regexp_replace(percent_decode(col(uri_col)), r"\A(\w+):///", "$1:/"),
            lit(len(base_uri) + 2),
        )

    def pages(self, page_lines: int) -> DataFrame:
        """Read ``text`` pages of about ``page_lines`` lines, ordered per ``file_name`` by ``offset`` and ``page_id``.

        ``opens_file`` marks a file's first page; ``size`` and ``file_size`` are in bytes. ``lead`` holds the LF, if
        any, of a CRLF that began on the previous page. A file's last page always ends with the separator, even if
        the file does not. Raises ``FileNotFoundError`` if no non-empty file matches.
        """
        uri = col("_metadata.file_path")
        cr_uris = self._large_with_returns()
        pages = self._cut(b"\n", ~uri.isin(cr_uris), page_lines)
        if cr_uris:
            pages = pages.union(self._cut(b"\r", uri.isin(cr_uris), page_lines))
        text = make_valid_utf8(col("text").cast("string"))
        return pages.withColumns(
            {"text": text, "page_id": monotonically_increasing_id()}
        )

    def _load(self, file_format: str, **options: str) -> DataFrame:
        escaped_paths = [
            re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", unquote(uri)) for uri in self.only or ()
        ]
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=self.pattern, **options
        )
        return reader.load(
            require_path(self.root) if self.only is None else escaped_paths, file_format
        )

    def _large_with_returns(self) -> list[str]:
        """Return the URIs of files larger than one input split whose first lines mostly end in a bare CR."""
        split_bytes = (
            self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        uri_if_large = when(col("length") > split_bytes, col("_metadata.file_path"))
        file_count, large_uris = (
            self._load("binaryFile")
            .select(count("*"), collect_list(uri_if_large))
            .first()
        )
        if not file_count:
            raise FileNotFoundError(
                f"No file with content below {self.root} matches {self.pattern}"
            )

        def has_cr_endings(uri: str) -> bool:
            sample = JsonFolder(self.spark, unquote(uri)).first_bytes(_PROBE_BYTES)
            return sample.count(b"\r") > sample.count(b"\n")

        return [
            uri
            for uri, uses_cr in zip(
                large_uris,
                map_concurrently(self.spark, has_cr_endings, large_uris),
                strict=True,
            )
            if uses_cr
        ]

    def _cut(self, separator: bytes, file_filter: Column, page_lines: int) -> DataFrame:
        metadata_fields = {
            "file_name": "file_path",
            "offset": "file_block_start",
            "file_size": "file_size",
        }
        lines = self._load("text", lineSep=separator.decode()).where(file_filter)
        lines = lines.selectExpr(
            *(
                f"_metadata.{field} AS {name}"
                for name, field in metadata_fields.items()
            ),
            "binary(value)",
        )
        schema = "file_name string, offset long, file_size long, opens_file boolean, size int, lead string, text binary"
        return lines.mapInArrow(partial(_page_batches, separator, page_lines), schema)


def _page_batches(
    separator: bytes, page_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines of each input split into pages, map-side to avoid a shuffle."""
    last_split = None
    for batch in filter(len, batches):
        files, offsets, _, lines = batch.columns
        is_new_split = np.diff(
            [files.dictionary_encode().indices.to_numpy(), offsets.to_numpy()],
            prepend=-1,
        ).any(axis=0)
        is_new_split[0], last_split = last_split != (files[0], offsets[0]), (
            files[-1],
            offsets[-1],
        )
        page_buckets = [
            np.arange(len(batch)) // page_lines,
            np.cumsum(pc.binary_length(lines).to_numpy()) // _PAGE_BYTES,
        ]
        page_starts = np.flatnonzero(
            is_new_split | np.diff(page_buckets, prepend=-1).any(axis=0)
        )

        lines_by_page = pa.ListArray.from_arrays(
            np.append(page_starts, len(batch)).astype(np.int32), lines.cast(pa.binary())
        )
        raw_text = pc.binary_join_element_wise(
            pc.binary_join(lines_by_page, separator), b"", separator
        )
        is_first_page = (is_new_split & (offsets.to_numpy() == 0))[page_starts]
        has_leading_lf = pc.and_(
            pc.starts_with(raw_text, "\n"), ~is_first_page & (separator == b"\r")
        )
        text = pc.if_else(
            has_leading_lf, pc.binary_replace_slice(raw_text, 0, 1, ""), raw_text
        )
        metadata = {
            name: batch[name].take(page_starts)
            for name in ("file_name", "offset", "file_size")
        }
        metadata |= {
            "opens_file": is_first_page,
            "size": pc.binary_length(raw_text),
            "lead": pc.if_else(has_leading_lf, "\n", ""),
        }
        yield pa.record_batch(metadata | {"text": text})
