"""Writers to other systems: relational tables and per-partition clients."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

KV_BATCH = 500


def write_kv_with_client(entries: DataFrame, client_factory: Callable[[], object], batch: int = KV_BATCH) -> None:
    """Upsert entries into an external key-value store, one connection per partition.

    ``client_factory`` builds a client on the executor; the client needs a
    ``put_many(rows)`` method taking ``(db, type, key, field, value)`` tuples
    and an optional ``close()``.  Writes are upserts by key, so a retried
    task rewrites the same values.
    """

    def push(rows: Iterable) -> None:
        client = client_factory()
        try:
            buf = []
            for r in rows:
                buf.append((r["db"], r["type"], r["key"], r["field"], r["value"]))
                if len(buf) >= batch:
                    client.put_many(buf)
                    buf = []
            if buf:
                client.put_many(buf)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    entries.select("db", "type", "key", "field", "value").foreachPartition(push)


@dataclass
class StagedPart(WriterCommitMessage):
    """Names what one successful task staged."""

    part: str


class StagedWriter(DataSourceWriter):
    """Stages entries from the tasks and publishes them together at the end."""

    def __init__(self, client_factory: Callable[[], object], publication: str, batch: int):
        self.client_factory, self.publication, self.batch = client_factory, publication, batch

    def _ask(self, action: Callable[[object], None]) -> None:
        client = self.client_factory()
        try:
            action(client)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    def write(self, iterator: Iterator) -> StagedPart:
        part = uuid.uuid4().hex  # another attempt at the same task gets a part of its own

        def stage(client: object) -> None:
            for rows in batched(iterator, self.batch):
                client.stage(self.publication, part, [tuple(r) for r in rows])

        self._ask(stage)
        return StagedPart(part)

    def commit(self, messages: list[StagedPart | None]) -> None:
        parts = [m.part for m in messages if m]
        self._ask(lambda client: client.publish(self.publication, parts))

    def abort(self, messages: list[StagedPart | None]) -> None:
        self._ask(lambda client: client.discard(self.publication))


def publish_kv_with_client(entries: DataFrame, client_factory: Callable[[], object], batch: int = KV_BATCH) -> None:
    """Publish entries to an external key-value store all at once or not at all.

    Tasks only stage their entries; a single call makes them visible when all
    have succeeded.  A failed job discards them, and what a lost or repeated
    task staged is never published.  The client needs these methods:

    - ``stage(publication, part, rows)`` keeps ``(db, type, key, field, value)`` tuples aside;
    - ``publish(publication, parts)`` upserts the rows of these parts in one
      transaction and drops all others of the publication;
    - ``discard(publication)`` drops everything staged for it;
    - ``close()``, optional.
    """
    publication = uuid.uuid4().hex
    name = f"kv_publication_{publication}"

    class Publication(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def writer(self, schema, overwrite: bool) -> StagedWriter:
            return StagedWriter(client_factory, publication, batch)

    entries.sparkSession.dataSource.register(Publication)
    entries.select("db", "type", "key", "field", "value").write.format(name).mode("append").save()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batchsize: int = 1000, **props) -> None:
    """Batched parameterised inserts into a relational table."""
    options = {k: str(v) for k, v in props.items()}
    df.write.option("batchsize", str(batchsize)).jdbc(url, table, mode=mode, properties=options)
