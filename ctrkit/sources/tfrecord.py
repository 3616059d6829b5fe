"""TFRecord files of ``Example`` records, as a Python data source.

Register once per session with ``register(spark)``; then

* ``df.write.format("tfrecord").mode("overwrite").save(path)`` writes one
  record file per partition (repartition to choose the shard count);
* ``spark.read.format("tfrecord").schema(ddl).load(path)`` reads the files
  back, one input partition per file, taking each schema column from the
  record's feature of that name.

Framing is the standard one: little-endian uint64 length, masked CRC32C of
the length bytes, payload, masked CRC32C of the payload.  Readers verify
both checksums and fail on a mismatch.  ``Example`` payloads are encoded
and decoded by hand (three feature kinds: bytes, float and int64 lists).

Files are written with pyarrow's filesystem layer, so paths may be local or
on any filesystem pyarrow supports.  Tasks write into a work folder; when all
are done, their files are moved into place, over those of an earlier write,
and the marker ``_SUCCESS`` is written last.  A write with fewer files than
the folder holds is refused, as the others would stay.
"""

from __future__ import annotations

import functools
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, FloatType,
                               IntegerType, LongType, StringType, StructType,
                               TimestampNTZType, TimestampType)

# CRC32C (Castagnoli), reflected.
_CRC_POLY = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
# Bytes that are looked up at once; shorter strings go byte by byte.
_CRC_BLOCK, _CRC_SHORT = 4096, 64


@functools.cache
def _crc_tables() -> tuple[list[int], np.ndarray]:
    """What a byte adds to the checksum: as the last byte, and at each place of a block."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = np.where(last & 1, (last >> 1) ^ np.uint32(_CRC_POLY), last >> 1)
    places = np.empty((_CRC_BLOCK, 256), np.uint32)
    places[-1] = last
    for i in range(_CRC_BLOCK - 2, -1, -1):
        places[i] = last[places[i + 1] & 0xFF] ^ (places[i + 1] >> 8)
    return last.tolist(), places


def crc32c(data: bytes) -> int:
    last, places = _crc_tables()
    crc, start = 0xFFFFFFFF, 0
    while len(data) - start >= _CRC_SHORT:
        block = np.frombuffer(data, np.uint8, min(_CRC_BLOCK, len(data) - start), start).copy()
        block[:4] ^= np.frombuffer(struct.pack("<I", crc), np.uint8)
        crc = int(np.bitwise_xor.reduce(places[np.arange(_CRC_BLOCK - len(block), _CRC_BLOCK), block]))
        start += len(block)
    for b in data[start:]:
        crc = last[(crc ^ b) & 0xFF] ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> int:
    c = crc32c(data)
    return (((c >> 15) | (c << 17)) + _MASK_DELTA) & 0xFFFFFFFF


# ------------------------------------------------------------ protobuf wire

def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _field(num: int, payload: bytes) -> bytes:
    return _varint((num << 3) | 2) + _varint(len(payload)) + payload


def _feature(kind: str, values: list) -> bytes:
    if kind == "bytes":
        body = b"".join(_field(1, v) for v in values)
        return _field(1, body)
    if kind == "float":
        packed = struct.pack(f"<{len(values)}f", *values)
        return _field(2, _field(1, packed) if values else b"")
    packed = b"".join(_varint(int(v)) for v in values)
    return _field(3, _field(1, packed) if values else b"")


def encode_example(features: dict[str, tuple[str, list]]) -> bytes:
    """Serialise ``{name: (kind, values)}`` as an ``Example`` message."""
    entries = b"".join(_field(1, _field(1, name.encode()) + _field(2, _feature(kind, vals)))
                       for name, (kind, vals) in features.items())
    return _field(1, entries)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = shift = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def _fields(buf: bytes) -> Iterator[tuple[int, int, object]]:
    pos = 0
    while pos < len(buf):
        key, pos = _read_varint(buf, pos)
        num, wt = key >> 3, key & 7
        if wt == 2:
            n, pos = _read_varint(buf, pos)
            yield num, wt, buf[pos:pos + n]
            pos += n
        elif wt == 0:
            v, pos = _read_varint(buf, pos)
            yield num, wt, v
        elif wt == 5:
            yield num, wt, buf[pos:pos + 4]
            pos += 4
        elif wt == 1:
            yield num, wt, buf[pos:pos + 8]
            pos += 8
        else:
            raise ValueError(f"unsupported wire type {wt}")


def decode_example(buf: bytes) -> dict[str, tuple[str, list]]:
    """Parse an ``Example`` into ``{name: (kind, values)}``."""
    out = {}
    for num, _, features in _fields(buf):
        if num != 1:
            continue
        for fnum, _, entry in _fields(features):
            if fnum != 1:
                continue
            name, feat = None, b""
            for enum, _, v in _fields(entry):
                if enum == 1:
                    name = bytes(v).decode()
                elif enum == 2:
                    feat = v
            kind, values = "bytes", []
            for knum, _, lst in _fields(feat):
                if knum == 1:
                    kind = "bytes"
                    values = [bytes(v) for n, _, v in _fields(lst) if n == 1]
                elif knum == 2:
                    kind = "float"
                    for n, wt, v in _fields(lst):
                        if wt == 2:
                            values += list(struct.unpack(f"<{len(v) // 4}f", v))
                        elif wt == 5:
                            values.append(struct.unpack("<f", v)[0])
                elif knum == 3:
                    kind = "int64"
                    for n, wt, v in _fields(lst):
                        if wt == 2:
                            p = 0
                            while p < len(v):
                                x, p = _read_varint(v, p)
                                values.append(x - (1 << 64) if x >= 1 << 63 else x)
                        elif wt == 0:
                            values.append(v - (1 << 64) if v >= 1 << 63 else v)
            out[name] = (kind, values)
    return out


def frame(record: bytes) -> bytes:
    header = struct.pack("<Q", len(record))
    return (header + struct.pack("<I", masked_crc(header)) + record
            + struct.pack("<I", masked_crc(record)))


def unframe(stream: BinaryIO) -> Iterator[bytes]:
    """The records of an open file, one at a time."""
    while header := stream.read(12):
        if len(header) < 12 or struct.unpack("<I", header[8:])[0] != masked_crc(header[:8]):
            raise ValueError("corrupt record length checksum")
        (length,) = struct.unpack("<Q", header[:8])
        record, checksum = stream.read(length), stream.read(4)
        if len(checksum) < 4 or struct.unpack("<I", checksum)[0] != masked_crc(record):
            raise ValueError("corrupt record payload checksum")
        yield record


# ------------------------------------------------------------ value mapping

def _kind(dtype) -> str:
    if isinstance(dtype, ArrayType):
        return _kind(dtype.elementType)
    if isinstance(dtype, (StringType,)):
        return "bytes"
    if isinstance(dtype, (FloatType, DoubleType)):
        return "float"
    return "int64"


def _to_values(value, dtype) -> list:
    import datetime as dt
    if value is None:
        return []
    items = list(value) if isinstance(dtype, ArrayType) else [value]
    base = dtype.elementType if isinstance(dtype, ArrayType) else dtype
    out = []
    for v in items:
        if v is None:
            continue
        if isinstance(base, StringType):
            out.append(v.encode("utf-8"))
        elif isinstance(base, (TimestampType, TimestampNTZType)):
            if v.tzinfo is None:
                v = v.replace(tzinfo=dt.timezone.utc)
            out.append(int(round(v.timestamp() * 1_000_000)))
        elif isinstance(base, DateType):
            out.append((v - dt.date(1970, 1, 1)).days)
        elif isinstance(base, BooleanType):
            out.append(int(v))
        else:
            out.append(v)
    return out


def _from_values(kind_values, dtype):
    import datetime as dt
    if kind_values is None:
        return None
    _, values = kind_values
    base = dtype.elementType if isinstance(dtype, ArrayType) else dtype

    def conv(v):
        if isinstance(base, StringType):
            return bytes(v).decode("utf-8")
        if isinstance(base, (TimestampType, TimestampNTZType)):
            return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(v)))
        if isinstance(base, DateType):
            return dt.date(1970, 1, 1) + dt.timedelta(days=int(v))
        if isinstance(base, (FloatType, DoubleType)):
            return float(v)
        if isinstance(base, BooleanType):
            return bool(v)
        if isinstance(base, (IntegerType, LongType)):
            return int(v)
        return v
    if isinstance(dtype, ArrayType):
        return [conv(v) for v in values]
    return conv(values[0]) if values else None


# ------------------------------------------------------------ data source

def _fs(path: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class _Commit(WriterCommitMessage):
    def __init__(self, file: str, records: int):
        self.file = file
        self.records = records


class TFRecordWriter(DataSourceWriter):
    def __init__(self, path: str, schema: StructType, shards: int | None = None):
        self.path, self.schema, self.shards = path, schema, shards
        self.work = f"_work-{uuid.uuid4().hex[:12]}"

    def _folder(self) -> str:
        return _fs(self.path)[1].rstrip("/")

    def write(self, rows) -> _Commit:
        from pyspark import TaskContext
        filesystem, _ = _fs(self.path)
        task = TaskContext.get()
        work = f"{self._folder()}/{self.work}"
        filesystem.create_dir(work, recursive=True)
        name = f"{work}/part-{task.partitionId():05d}.{task.taskAttemptId()}.tfrecord"
        fields = [(f.name, f.dataType, _kind(f.dataType)) for f in self.schema.fields]
        n = 0
        with filesystem.open_output_stream(name) as out:
            for row in rows:
                feats = {}
                for col, dtype, kind in fields:
                    vals = _to_values(row[col], dtype)
                    if row[col] is not None:
                        feats[col] = (kind, vals)
                out.write(frame(encode_example(feats)))
                n += 1
        return _Commit(name, n)

    def commit(self, messages) -> None:
        filesystem, _ = _fs(self.path)
        folder = self._folder()
        # Partitions that held no rows may not have run; their shards
        # exist all the same, as empty record files.
        written = {shard_of(m.file): m.file for m in messages if isinstance(m, _Commit)}
        shards = range(self.shards) if self.shards else sorted(written)
        filesystem.create_dir(f"{folder}/{self.work}", recursive=True)
        left = {shard_of(f) for f in record_files(self.path)} - set(shards)
        if left:
            raise ValueError(f"{self.path} holds {len(left)} record files that this write would not replace")
        for part in shards:
            target = f"{folder}/part-{part:05d}.tfrecord"
            if part in written:
                filesystem.move(written[part], target)
            else:
                filesystem.open_output_stream(target).close()
        filesystem.delete_dir(f"{folder}/{self.work}")
        filesystem.open_output_stream(f"{folder}/_SUCCESS").close()

    def abort(self, messages) -> None:
        filesystem, _ = _fs(self.path)
        for m in messages:
            if isinstance(m, _Commit):
                filesystem.delete_file(m.file)


SHARD_COLUMN = "_shard"
READ_AHEAD = 2**20


def shard_of(path: str) -> int:
    """The shard number in a ``part-NNNNN.tfrecord`` file name."""
    return int(path.rsplit("part-", 1)[1].split(".")[0])


def record_files(path: str) -> list[str]:
    """The record files in the folder ``path``."""
    from pyarrow import fs
    filesystem, folder = _fs(path)
    infos = filesystem.get_file_info(fs.FileSelector(folder, recursive=False))
    return sorted(i.path for i in infos
                  if i.type == fs.FileType.File and i.path.endswith(".tfrecord"))


class _File(InputPartition):
    def __init__(self, path: str):
        self.path = path


class TFRecordReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema

    def partitions(self):
        return [_File(f) for f in record_files(self.path)]

    def read(self, partition: _File):
        filesystem, _ = _fs(self.path)
        fields = [(fl.name, fl.dataType) for fl in self.schema.fields]
        shard = shard_of(partition.path)
        with filesystem.open_input_stream(partition.path, buffer_size=READ_AHEAD) as stream:
            for rec in unframe(stream):
                ex = decode_example(rec)
                yield tuple(shard if name == SHARD_COLUMN else _from_values(ex.get(name), dtype)
                            for name, dtype in fields)


class TFRecordDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "tfrecord"

    def schema(self):
        raise ValueError("the tfrecord source needs an explicit schema")

    def writer(self, schema: StructType, overwrite: bool) -> TFRecordWriter:
        shards = int(self.options["shards"]) if "shards" in self.options else None
        return TFRecordWriter(self.options["path"], schema, shards)

    def reader(self, schema: StructType) -> TFRecordReader:
        return TFRecordReader(self.options["path"], schema)


def register(spark) -> None:
    spark.dataSource.register(TFRecordDataSource)
