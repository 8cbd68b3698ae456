"""REST query results as Spark input: page envelopes and a paged Python data source.

An ERP's SQL-over-REST endpoint answers a query one page at a time with a
JSON envelope ``{count, hasMore, offset, items[]}``; each item maps column
names to values and may lack a column (a NULL is left out) or carry extra
keys such as ``links``.

* ``parse_pages`` turns landed envelopes (one JSON text per row) into one
  row per item, every requested column as text, absent keys as NULL.  It is
  one ``from_json`` and one ``explode``, so it runs inside whole-stage code
  generation and scales with the number of pages.
* ``PagedQuerySource`` reads a query straight from the endpoint as a Spark
  data source: the driver asks for the row count once, plans one input
  partition per page, and the executors fetch the pages in parallel.  A 401
  answer renews the bearer token and repeats the page, a bounded number of
  times; any other failure fails the task, so Spark retries it (and a lost
  executor's pages are simply fetched again).  The network call itself is a
  caller-supplied transport, named by an importable ``module:attribute``
  option, so the source carries no client library or credentials of its own.
"""

from __future__ import annotations

import importlib
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

PAGE_DDL = "count bigint, hasMore boolean, offset bigint, items array<map<string,string>>"
DEFAULT_PAGE_SIZE = 1000
MAX_TOKEN_RENEWALS = 3


def parse_pages(pages: DataFrame, columns: Sequence[str], value: str = "value") -> DataFrame:
    """One row per item of every envelope in column ``value``; ``columns`` as text, absent keys NULL.

    Item values that are themselves JSON (arrays, objects) arrive as their
    JSON text; keys not in ``columns`` (such as ``links``) are dropped.
    Repeated items stay repeated.
    """
    page = F.from_json(F.col(value), PAGE_DDL)
    items = pages.select(F.explode(page["items"]).alias("_item"))
    return items.select(*[F.col("_item")[c].alias(c) for c in columns])


# ---------------------------------------------------------------- paged source

class Unauthorized(Exception):
    """The endpoint answered 401: the token has expired or was revoked."""


class Transport:
    """What the paged source needs from an endpoint client.

    ``token()`` returns a fresh bearer token; ``count(query, token)`` the
    number of rows the query returns; ``page(query, offset, limit, token)``
    the envelope of one page as a dict.  Both requests raise
    ``Unauthorized`` on a 401 answer.
    """

    def token(self) -> str:
        raise NotImplementedError

    def count(self, query: str, token: str) -> int:
        raise NotImplementedError

    def page(self, query: str, offset: int, limit: int, token: str) -> dict:
        raise NotImplementedError


def load_transport(spec: str, argument: str | None = None) -> Transport:
    """The transport named ``module:attribute`` (a class or factory), built with ``argument`` if given."""
    module, _, attribute = spec.partition(":")
    factory = getattr(importlib.import_module(module), attribute)
    return factory(argument) if argument is not None else factory()


def with_renewal(call, transport: Transport, token: str, renewals: int = MAX_TOKEN_RENEWALS):
    """Run ``call(token)``; on 401 renew the token and repeat, at most ``renewals`` times.

    Returns the result and the token that worked, so the next request reuses it.
    """
    for attempt in range(renewals + 1):
        try:
            return call(token), token
        except Unauthorized:
            if attempt == renewals:
                raise
            token = transport.token()
    raise AssertionError("unreachable")


@dataclass
class PageRange(InputPartition):
    """Pages ``first`` to ``last`` (inclusive) of the query; the final range follows ``hasMore``."""

    first: int
    last: int
    final: bool


class PagedQueryReader(DataSourceReader):
    def __init__(self, schema: StructType, options):
        self.schema = schema
        self.query = options["query"]
        self.page_size = int(options.get("pageSize", DEFAULT_PAGE_SIZE))
        self.pages_per_partition = int(options.get("pagesPerPartition", 1))
        self.transport_spec = options["transport"]
        self.transport_arg = options.get("transportArgument")
        self.token = options.get("token")

    def _transport(self) -> Transport:
        return load_transport(self.transport_spec, self.transport_arg)

    def partitions(self) -> list[PageRange]:
        transport = self._transport()
        token = self.token or transport.token()
        total, _ = with_renewal(lambda t: transport.count(self.query, t), transport, token)
        pages = max(1, math.ceil(total / self.page_size))
        step = self.pages_per_partition
        return [PageRange(p, min(p + step, pages) - 1, p + step >= pages) for p in range(0, pages, step)]

    def read(self, partition: PageRange) -> Iterator[pa.RecordBatch]:
        """The rows of the pages, one Arrow batch per page."""
        transport = self._transport()
        token = self.token or transport.token()
        columns = [f.name for f in self.schema.fields]
        number = partition.first
        while True:
            offset = number * self.page_size
            envelope, token = with_renewal(
                lambda t: transport.page(self.query, offset, self.page_size, t), transport, token)
            items = envelope.get("items") or []
            yield pa.RecordBatch.from_arrays(
                [pa.array([_text(item.get(c)) for item in items], pa.string()) for c in columns], names=columns)
            if not envelope.get("hasMore") or (number >= partition.last and not partition.final):
                break
            number += 1


def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


class PagedQuerySource(DataSource):
    """``spark.read.format("paged_query")``: a REST query read in parallel pages.

    Options: ``query``, ``transport`` (``module:attribute``), optional
    ``transportArgument``, ``token``, ``pageSize`` (default 1000) and
    ``pagesPerPartition`` (default 1).  The schema names the item keys to
    read; every column is text, as the endpoint sends it.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_query"

    def schema(self) -> str:
        raise ValueError("give the paged_query source a schema naming the columns to read")

    def reader(self, schema: StructType) -> PagedQueryReader:
        return PagedQueryReader(schema, self.options)


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_paged(spark, query: str, columns: Sequence[str], transport: str, transport_argument: str | None = None,
               page_size: int = DEFAULT_PAGE_SIZE, pages_per_partition: int = 1, token: str | None = None) -> DataFrame:
    """All rows of ``query`` as text columns ``columns``, fetched page by page on the executors.

    ``token`` is a token already held (it may be stale; a 401 renews it).
    """
    spark.dataSource.register(PagedQuerySource)
    reader = (spark.read.format(PagedQuerySource.name()).schema(text_schema(columns))
              .option("query", query).option("transport", transport)
              .option("pageSize", page_size).option("pagesPerPartition", pages_per_partition))
    if transport_argument is not None:
        reader = reader.option("transportArgument", transport_argument)
    if token is not None:
        reader = reader.option("token", token)
    return reader.load()
