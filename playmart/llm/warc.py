"""Write pages to WARC archives with deduplicated payloads, and read them back.

Tasks write the archives through PyArrow, to any file system that both it and Spark can access.
Files are content-addressed and are committed only once the folder's manifest lists them. A failed
or retried task can therefore leave an orphan file, but never a partial or duplicate record.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.bloom import bloom_filtered_join
from playmart.llm.documents import null_to_empty, sanitise_text
from playmart.llm.sharing import limit_arrow_batches
from playmart.llm.warc_records import (
    Fetch,
    decode_record,
    encode_record,
    iter_gzip_members,
)
from playmart.sources.filesystem import Folder

MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint"
CAPTURE_SCHEMA = (
    "file string, offset bigint, length bigint, record_id string, record_type string, "
    "page_id bigint, url string, date string, payload_digest string, payload_bytes bigint, "
    "refers_to bigint"
)

_BYTES_AT_ONCE = 8 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to a folder with no existing archives.

    Among identical payloads of at least `min_revisit_bytes`, the smallest `page_id` is written as
    a response and the others as revisits of it. A row with a null id, or one that duplicates that
    smallest id, is also a response. Null HTML becomes an empty payload, a null or empty URL becomes
    `about:blank`, and a missing `fetched_at` defaults to the Unix epoch. Other columns are ignored.
    """
    epoch_seconds = (
        F.lit(0)
        if fetched_at is None
        else F.coalesce(F.unix_seconds(fetched_at), F.lit(0))
    )
    fetched_at_utc = F.timestamp_add(
        "SECOND", epoch_seconds, F.expr("TIMESTAMP_NTZ'1970-01-01'")
    )
    fetch = F.struct(
        F.col("page_id").cast("bigint").alias("page_id"),
        sanitise_text("url").alias("url"),
        F.concat(
            F.translate(fetched_at_utc.cast("string"), " ", "T"), F.lit("Z")
        ).alias("date"),
    )
    payload = null_to_empty("html").cast("binary")
    # Deduplicate payloads by SHA-256, since SHA-1 is vulnerable to collision attacks.
    fetches = pages.select(
        fetch.alias("fetch"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("sha"),
    )
    originals = (
        fetches.where(F.col("fetch.page_id").isNotNull())
        .where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha")
        .agg(F.min("fetch").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    original = F.when(
        F.col("original.page_id") < F.col("fetch.page_id"), F.col("original")
    )
    records = bloom_filtered_join(fetches, originals, ["sha"], "left").select(
        "fetch", "payload", original.alias("original")
    )

    limit_arrow_batches(pages.sparkSession)
    target = Folder(pages.sparkSession, folder)
    write_partition = partial(_write_partition, target.uri(), archive_bytes)
    records.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        (target / "manifest").path
    )


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read `write_archives` output as `CAPTURE_SCHEMA` rows, optionally with a response's `payload`.

    Every payload is validated against its digest, and a corrupt archive fails the job.
    """
    source = Folder(spark, folder)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet((source / "manifest").path)
    schema = StructType.fromDDL(CAPTURE_SCHEMA + ", payload binary" * with_payloads)
    read_files = partial(_read_files, source.uri(), to_arrow_schema(schema))
    return manifest.repartitionByRange(max(1, manifest.count()), "file").mapInArrow(
        read_files, schema
    )


def _write_partition(
    folder: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    records = (
        encode_record(Fetch(**fetch), payload.as_py(), original and Fetch(**original))
        for batch in batches
        for fetch, payload, original in zip(
            batch["fetch"].to_pylist(), batch["payload"], batch["original"].to_pylist()
        )
    )
    for first_record in records:
        fs.create_dir(path)
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        content_hash = hashlib.sha256()
        n_records = 0
        with fs.open_output_stream(temp_path) as archive:
            for record in chain([first_record], records):
                archive.write(record)
                content_hash.update(record)
                n_records += 1
                if (n_bytes := archive.tell()) >= archive_bytes:
                    break
        filename = f"{content_hash.hexdigest()[:32]}.warc.gz"
        fs.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            {"file": [filename], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _read_files(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    rows, n_bytes = [], 0
    for filename in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        with fs.open_input_stream(
            f"{path}/{filename}", None, _BYTES_AT_ONCE
        ) as archive:
            for offset, length, record in iter_gzip_members(archive):
                rows.append(
                    dict(
                        decode_record(record),
                        file=filename,
                        offset=offset,
                        length=length,
                    )
                )
                n_bytes += len(record)
                if n_bytes >= _BYTES_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
