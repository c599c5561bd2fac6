"""Read and write files of concatenated records, where each record may be a separate gzip member.

Reads and writes use Spark's built-in file sources, so they work on any file system Spark supports,
and the output of a failed or re-executed task is committed only once.
"""

import gzip
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speedspan.sinks.filesystem import FileSystem

Parser = Callable[[BinaryIO], Iterator[dict]]

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 10_000
_READ_BYTES = 16 << 20
# Object stores implement rename as a copy, so renaming sequentially would take longer than the write job itself.
_MAX_CONCURRENT_RENAMES = 32


def read_records(
    spark: SparkSession, path: str, parser: Parser, fields_ddl: str
) -> DataFrame:
    """Parse plain or gzipped files with ``parser`` into one row per record.

    The columns are ``file``, ``number`` (the record's position in the file), those in ``fields_ddl``,
    and ``error``. Files are not splittable and must be under 2 GB as stored. A file that cannot be
    fully decompressed produces its intact records followed by an error row.
    """
    schema = StructType.fromDDL(f"file string, number long, {fields_ddl}, error string")
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, buffered_bytes = [], 0
                for record_number, record in enumerate(
                    _parse_file(content.as_buffer(), parser)
                ):
                    rows.append({"file": file_path, "number": record_number, **record})
                    buffered_bytes += len(record.get("payload") or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_files, schema)
    )


def write_records(
    df: DataFrame,
    record_col: Column,
    path: str,
    suffix: str,
    compression_level: int,
    records_per_file: int = 0,
) -> None:
    """Write ``part-*<suffix>`` files to a new directory, with one gzip member per binary ``record_col`` value.

    Spark's text writer copies each value's bytes unchanged and appends a line separator. Using a zero
    byte as the separator and stripping each member's trailing zero byte produces valid gzip files.
    """

    @F.arrow_udf("binary")
    def compress_records(records: pa.Array) -> pa.Array:
        return pa.array(
            [
                _gzip_with_trailing_zero(record.as_buffer(), compression_level)[:-1]
                for record in records
            ],
            pa.binary(),
        )

    options = {
        "lineSep": "\0",
        "compression": "none",
        "maxRecordsPerFile": records_per_file,
    }
    df.select(compress_records(record_col).cast("string")).write.options(
        **options
    ).text(path)
    fs = FileSystem(df.sparkSession, path)
    part_paths = [f"{path}/{name}" for name in fs.names(path) if name.endswith(".txt")]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                fs.rename,
                part_paths,
                (part_path.removesuffix(".txt") + suffix for part_path in part_paths),
            )
        )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes.

    A corrupt header can declare any length, so the block is read in chunks instead of being allocated up front.
    """
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """Split an HTTP response into its head (status line, headers and blank line) and its body.

    Return ``(None, block)`` if the block is not an HTTP response.
    """
    if not block.startswith(b"HTTP/"):
        return None, block
    end = block.find(b"\n")
    while end >= 0 and not block.startswith((b"\n", b"\r\n"), end + 1):
        end = block.find(b"\n", end + 1)
    end = len(block) if end < 0 else block.index(b"\n", end + 1) + 1
    return block[:end], block[end:]


def _parse_file(content: pa.Buffer, parser: Parser) -> Iterator[dict]:
    stream = io.BytesIO(content)
    try:
        yield from parser(
            gzip.GzipFile(fileobj=stream)
            if content[:2].to_pybytes() == _GZIP_MAGIC
            else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield {"error": f"damaged gzip: {exc}"}


def _gzip_with_trailing_zero(record: pa.Buffer, compression_level: int) -> bytes:
    """Gzip a record, ensuring that the output ends with a zero byte.

    A gzip member ends with the high byte of its uncompressed length, which is zero below 16 MiB.
    If that byte is nonzero, an empty member is appended.
    """
    compressor = zlib.compressobj(compression_level, zlib.DEFLATED, _GZIP_WBITS)
    member = compressor.compress(record) + compressor.flush()
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)
