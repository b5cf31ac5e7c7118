"""Stored tables that change part by part, one whole version at a time.

An update writes the parts it changes into a new folder of the table, then adds
a small list of all parts of the new version. Readers follow the newest list, so
they see the table before or after an update, never between. An update that
stops halfway leaves files that no list names, and can simply run again.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PART = "part"
_LIST = "version-"


@dataclass(frozen=True)
class Version:
    """What a table holds: its schema, the folder and row count of each part, and the last batch of input it covers."""

    number: int
    batch: int
    schema: str
    folders: dict[str, str]
    rows: dict[str, int]


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The newest version of the table at ``path``; None if it has none."""
    fs, folder = _file_system(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    newest = max((name for name in names if name.startswith(_LIST)), default=None)
    return Version(**json.loads(spark.read.text(f"{path}/{newest}", wholetext=True).first()[0])) if newest else None


def read_version(spark: SparkSession, version: Version, parts: list[str] | None = None) -> DataFrame:
    """The rows of a version, or of some of its parts; parts it does not have are left out."""
    schema = T.StructType.fromJson(json.loads(version.schema))
    folders = [version.folders[part] for part in (version.folders if parts is None else parts) if part in version.folders]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def publish(spark: SparkSession, path: str, rows: DataFrame, replaced: list[str], batch: int = 0) -> Version:
    """Store ``rows`` (with a column ``part``) in place of the replaced parts, as the next version.

    Other parts stay as they are; a replaced part without rows goes. Fails if
    another update published the same version number first.
    """
    before = current_version(spark, path)
    schema = T.StructType([field for field in rows.schema.fields if field.name != PART])
    written = f"{path}/data-{uuid.uuid4().hex}"
    rows.hint("rebalance", PART).write.partitionBy(PART).parquet(written)
    whole = T.StructType([*schema.fields, T.StructField(PART, T.StringType())])
    found = {row[PART]: row["count"] for row in spark.read.schema(whole).parquet(written).groupBy(PART).count().collect()}
    kept = [] if before is None else [part for part in before.folders if part not in replaced and part not in found]
    after = Version(
        number=1 if before is None else before.number + 1,
        batch=batch,
        schema=schema.json(),
        folders={part: before.folders[part] for part in kept} | {part: f"{written}/{PART}={part}" for part in found},
        rows={part: before.rows[part] for part in kept} | found,
    )
    _write_list(spark, path, after)
    return after


def replace_table(spark: SparkSession, path: str, rows: DataFrame) -> int:
    """Store ``rows`` as the whole next version of a table; returns their number."""
    before = current_version(spark, path)
    written = f"{path}/data-{uuid.uuid4().hex}"
    rows.write.parquet(written)
    count = spark.read.schema(rows.schema).parquet(written).count()
    _write_list(spark, path, Version(1 if before is None else before.number + 1, 0, rows.schema.json(), {"all": written}, {"all": count}))
    return count


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the table at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise ValueError(f"no table is stored at {path}")
    return read_version(spark, version)


def _write_list(spark: SparkSession, path: str, version: Version) -> None:
    name = f"{_LIST}{version.number:012d}"
    fs, draft = _file_system(spark, f"{path}/.{name}-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(asdict(version)).encode()))
    out.close()
    target = _file_system(spark, f"{path}/{name}")[1]
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another update of {path} published {name} first; run this one again")
