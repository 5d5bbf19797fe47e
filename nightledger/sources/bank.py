"""Readers for the bank's client, account and card tables, via JDBC or Parquet exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from nightledger.schemas import Dimension, Table

# Maps source column names to warehouse column names.
_COLUMN_RENAMES = {"account": "account_num"}


class Bank(Protocol):
    def read(self, dimension: Dimension) -> DataFrame:
        """Read a dimension's full source table, with columns renamed to match the dimension."""


def read_export(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read ``<location>/<name>.parquet`` with the table's schema."""
    return spark.read.schema(table.ddl).parquet(f"{location}/{table.name}.parquet")


@dataclass(frozen=True)
class BankExport:
    """Reads source tables from a directory of Parquet exports."""

    spark: SparkSession
    location: str

    def read(self, dimension: Dimension) -> DataFrame:
        return read_export(
            self.spark, self.location, dimension.source
        ).withColumnsRenamed(_COLUMN_RENAMES)


@dataclass(frozen=True)
class BankDatabase:
    """Reads the live database over JDBC, with predicate pushdown and column pruning.

    Each read is partitioned into ``connections`` primary key ranges. Unlike date ranges, these
    are evenly sized, use an index, and don't miss rows that are updated during the read.
    ``properties`` holds the user, password and any other JDBC options. The source table name is
    ``table_prefix`` followed by the dimension name.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_prefix: str = "BANK."
    connections: int = 8

    def read(self, dimension: Dimension) -> DataFrame:
        table = self.table_prefix + dimension.name
        source_df = self._load(
            table, self._key_ranges(table, dimension.source.columns[0])
        )
        return dimension.source.conform(source_df).withColumnsRenamed(_COLUMN_RENAMES)

    def _load(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=options
        )

    def _key_ranges(self, table: str, key: str) -> list[str] | None:
        """Build predicates that partition the table evenly, using the database's key ordering."""
        n_rows = int(
            self._load(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]
        )
        offsets = {n_rows * i // self.connections for i in range(self.connections)} - {
            0
        }
        if not offsets:
            return None
        bounds_query = " UNION ALL ".join(
            f"SELECT {offset} AS place, {key} FROM (SELECT {key} FROM {table} ORDER BY {key} "
            f"OFFSET {offset} ROWS FETCH NEXT 1 ROWS ONLY) probe"
            for offset in offsets
        )
        boundary_rows = sorted(self._load(f"({bounds_query}) bounds").collect())
        bounds = ["'{}'".format(value.replace("'", "''")) for _, value in boundary_rows]
        if not bounds:
            return None
        range_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [f"{key} < {bounds[0]}", *range_predicates, f"{key} >= {bounds[-1]}"]
