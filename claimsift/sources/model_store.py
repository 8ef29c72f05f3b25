"""Model persistence: a directory of Parquet tables, with a commit log of the current model's tables and metadata."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimsift.runtime import map_concurrently, require_path
from claimsift.sources.files import CommitLog


class StoredModel(NamedTuple):
    """A model's weights, its metadata, and the auxiliary ``tables`` needed for inference, keyed by name."""

    weights: DataFrame
    description: dict[str, Any]
    tables: dict[str, DataFrame]


def _journal(spark: SparkSession, path: str) -> CommitLog:
    return CommitLog(spark, f"{require_path(path)}/journal")


def save_model(
    weights: DataFrame,
    description: dict[str, Any],
    path: str,
    tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Save a model, atomically replacing any previous version without affecting that version's readers.

    The directory is self-contained, so it can be copied anywhere.
    """
    commit_log = _journal(weights.sparkSession, path)
    version = uuid.uuid4().hex
    all_tables = {**(tables or {}), "weights": weights}

    def write_table(name: str) -> tuple[str, dict]:
        all_tables[name].write.parquet(f"{path}/{name}-{version}")
        return name, {
            "table": f"{name}-{version}",
            "schema": all_tables[name].schema.jsonValue(),
        }

    table_entries = dict(
        map_concurrently(weights.sparkSession, write_table, all_tables)
    )
    commit_log.append(
        {
            **table_entries.pop("weights"),
            "description": description,
            "tables": table_entries,
        }
    )


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a committed model exists at ``path``."""
    return _journal(spark, path).latest is not None


def load_model(spark: SparkSession, path: str) -> StoredModel:
    """Load the latest model saved by :func:`save_model`."""
    commit = _journal(spark, path).latest
    if commit is None:
        raise FileNotFoundError(f"{path} holds no complete model")

    def read_table(table_entry: dict) -> DataFrame:
        return spark.read.schema(StructType.fromJson(table_entry["schema"])).parquet(
            f"{path}/{table_entry['table']}"
        )

    tables = {
        name: read_table(table_entry)
        for name, table_entry in commit.get("tables", {}).items()
    }
    return StoredModel(read_table(commit), commit["description"], tables)
