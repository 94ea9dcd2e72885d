"""A Python data source that loads a paginated web endpoint into a table.

Pages are numbered from 1. A page body is a list of records, an object with
an ``items`` list, or a single record (taken as the final one). Reading
stops at the first empty page or after ``max_pages``. Reader partition
``p`` of ``P`` reads pages ``p + 1, p + 1 + P, ...`` until it meets an empty
page, so pages load in parallel; a transport error fails the task (and so
the job) instead of returning a partial table.

The transport is a function ``(endpoint, page, per_page) -> body`` given to
:func:`register` and shipped to the executors with the data source.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType


def page_records(body) -> tuple[list, bool]:
    """(records, is_last) of one page body."""
    if body is None:
        return [], True
    if isinstance(body, list):
        return body, len(body) == 0
    if isinstance(body, dict) and isinstance(body.get("items"), list):
        return body["items"], len(body["items"]) == 0
    return [body], True


class _Stride(InputPartition):
    def __init__(self, first: int, stride: int):
        super().__init__(first)
        self.first = first
        self.stride = stride


class _PagesReader(DataSourceReader):
    def __init__(self, transport, options: dict, schema: StructType):
        self.transport = transport
        self.endpoint = options["endpoint"]
        self.per_page = int(options.get("per_page", 100))
        self.max_pages = int(options["max_pages"]) if options.get("max_pages") else None
        self.readers = int(options.get("readers", 4))
        self.fields = [f.name for f in schema.fields]

    def partitions(self):
        return [_Stride(i + 1, self.readers) for i in range(self.readers)]

    def read(self, partition) -> Iterator[tuple]:
        page = partition.first
        while self.max_pages is None or page <= self.max_pages:
            records, last = page_records(self.transport(self.endpoint, page, self.per_page))
            for r in records:
                yield tuple(r.get(f) for f in self.fields)
            if last:
                return
            page += partition.stride


def register(spark: SparkSession, transport: Callable, name: str = "paginated") -> str:
    """Register a data source ``name`` that reads pages through ``transport``."""

    class PagedSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            raise ValueError("a declared schema is required")

        def reader(self, schema: StructType):
            return _PagesReader(transport, self.options, schema)

    spark.dataSource.register(PagedSource)
    return name


def read_paginated(spark: SparkSession, transport: Callable, endpoint: str, schema: StructType | str,
                   per_page: int = 100, max_pages: int | None = None, readers: int = 4) -> DataFrame:
    name = register(spark, transport)
    r = (spark.read.format(name).schema(schema).option("endpoint", endpoint).option("per_page", per_page)
              .option("readers", readers))
    if max_pages:
        r = r.option("max_pages", max_pages)
    return r.load()
