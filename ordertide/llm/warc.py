"""Web archives (WARC 1.1): written by Spark, read through a data source.

Pages with equal payloads are stored once; the others become revisit records
that name it.  Records are written as text whose line end is the one that
closes a record, so any file system of Spark's takes them.  The reader plans a
partition for each file, parses headers first, and steps over the payloads of
records that a filter on type or address leaves out.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from ordertide.llm.rows import written
from ordertide.sources.store import session_work_root

END = "\r\n\r\n"
#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT = 1000
SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
_HEADERS = {"WARC-Record-ID": "record_id", "WARC-Type": "record_type", "WARC-Target-URI": "target_uri", "WARC-Refers-To": "refers_to", "WARC-Payload-Digest": "payload_digest", "X-Payload-Length": "payload_bytes"}
_ID = "urn:page:"


def write_pages(pages: DataFrame, path: str, id_column: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record for each row of ``pages`` into new files under ``path``.

    Of equal payloads of at least LEAST_REVISIT bytes, those with the largest
    id are responses, the others revisits.  A null payload is empty, a null id
    is never referred to, and line breaks in an address count as blanks.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"),
        F.col(id_column).alias("number"),
        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]+", " ").alias("url"),
        body.alias("html"),
        F.octet_length(body).alias("size"),
        F.sha1(body.cast("binary")).alias("digest"),
    )
    repeated = rows.filter(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.max("number").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # Written first, so that Spark knows its size and spares the payloads a shuffle where it is small.
    repeated = written(repeated, "payloads")
    rows = rows.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("size") >= LEAST_REVISIT, F.lit(False)) & F.col("first").isNotNull() & ~F.col("number").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    headers = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit(f"WARC-Record-ID: <{_ID}"), F.col("id"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{_ID}"), F.col("first").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("X-Payload-Length: "), F.col("size").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    ]
    # concat_ws leaves out the headers that are null.
    records = rows.withColumn("block", block).select(F.concat(F.concat_ws("\r\n", *headers), F.lit(END), F.col("block")).alias("value"))
    records.write.option("lineSep", END).text(path)


def archive(pages: DataFrame) -> str:
    """:func:`write_pages` to a new folder in the shared checkpoint folder;
    returns its path."""
    path = f"{session_work_root(pages.sparkSession)}/warc-{uuid.uuid4().hex[:12]}"
    write_pages(pages, path)
    return path


@dataclass
class _File(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """Options: ``path``, and ``payload`` (false: payloads stay null)."""

    def __init__(self, options: dict):
        self.path, self.payload = options["path"], options.get("payload", "true").lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In) and len(f.attribute) == 1 and f.attribute[0] in ("record_type", "target_uri"):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        fs, root = pyarrow.fs.FileSystem.from_uri(self.path)
        files = fs.get_file_info(pyarrow.fs.FileSelector(root, recursive=True))
        return [_File(f.path) for f in files if f.is_file and f.size and not f.base_name.startswith(("_", "."))]

    def _records(self, file) -> Iterator[dict]:
        while first := file.readline():
            if not first.startswith(b"WARC/"):
                raise ValueError(f"no record at byte {file.tell() - len(first)}")
            record, length = {}, 0
            while line := file.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                if name == "Content-Length":
                    length = int(value)
                elif name in _HEADERS:
                    record[_HEADERS[name]] = value
            end = file.tell() + length + len(END)
            if all(record.get(k) in v for k, v in self.wanted.items()):
                if self.payload and record.get("record_type") == "response":
                    record["payload"] = file.read(length).partition(END.encode())[2]
                record["payload_bytes"] = int(record.get("payload_bytes", 0))
                record["payload_digest"] = record.get("payload_digest", "").removeprefix("sha1:")
                yield record
            file.seek(end)

    def read(self, partition: _File | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # there are no files
            return
        fs, _ = pyarrow.fs.FileSystem.from_uri(self.path)
        schema = pa.schema([(c.split()[0], {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in SCHEMA.split(", ")])
        rows, size = [], 0
        with io.BufferedReader(fs.open_input_file(partition.path), 1 << 20) as file:
            for record in self._records(file):
                rows.append(record)
                size += len(record.get("payload", b"")) + 500
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records under ``path``, an URI that pyarrow can open (local, HDFS, S3 or
    GCS).  Turns on filter push-down to Python data sources in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload)).load(path)


def page_number(record_id: str) -> F.Column:
    """The page id in a column of record ids; null if it has none."""
    return F.regexp_extract(record_id, f"{_ID}(-?[0-9]+)", 1).try_cast("bigint")
