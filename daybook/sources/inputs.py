"""Reading input tables and validating them against their declared schemas."""

import hashlib
from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import MAX_LOOKUP_BYTES, get_setting
from daybook.sources.files import SharedPath
from daybook.sources.schemas import EARLIER_PREFIX, SCHEMAS, VERSION_KEY

CATALOG_PREFIX = "catalog:"

# SQL templates for lossless conversions, keyed by (stored type, declared type).
_TYPE_CONVERSIONS = {
    ("tinyint", "bigint"): "CAST({} AS bigint)",
    ("smallint", "bigint"): "CAST({} AS bigint)",
    ("int", "bigint"): "CAST({} AS bigint)",
    ("date", "timestamp_ntz"): "CAST({} AS timestamp_ntz)",
    ("timestamp", "timestamp_ntz"): (
        "timestampadd(MICROSECOND, unix_micros({}), TIMESTAMP_NTZ '1970-01-01')"
    ),
}


class InputError(ValueError):
    """An input table is missing, or lacks a required column or type."""


def conform_to_schema(
    df: DataFrame, name: str, extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Select the declared columns of table ``name`` and cast them to their declared types.

    Keys are never null. Filtering on that at the scan keeps Spark from adding its own null checks
    to only some branches of a plan, which would prevent them from reusing one shuffle.
    """
    schema = SCHEMAS[name]
    actual_types = dict(df.dtypes)
    select_exprs, errors = [], []
    for column, expected_type in schema.columns.items():
        actual_type = actual_types.get(column)
        if actual_type == expected_type:
            select_exprs.append(column)
        elif (actual_type, expected_type) in _TYPE_CONVERSIONS:
            select_exprs.append(
                f"{_TYPE_CONVERSIONS[actual_type, expected_type].format(column)} AS {column}"
            )
        else:
            errors.append(
                f"{column} must be {expected_type} but is {actual_type or 'missing'}"
            )
    if errors:
        raise InputError(f"{name}: {'; '.join(errors)}")
    select_exprs += [
        f"`{column}`" for column in extra_columns if column not in schema.columns
    ]
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in schema.key)
    return df.selectExpr(*select_exprs).filter(key_not_null)


class Inputs:
    """The input tables of a run.

    ``source`` is a folder that holds ``NAME.parquet`` for each table (a file or a folder of files),
    or ``catalog:NAMESPACE`` for tables in the session's catalog. A DataFrame passed as a keyword
    argument overrides the table of that name.
    """

    def __init__(self, spark: SparkSession, source: str = "", **overrides: DataFrame):
        self.spark = spark
        self.source = str(source).rstrip("/")
        self._given = overrides
        self._opened = dict(overrides)
        self._stored_as: dict[str, str] = {}
        self._digests: dict[str, int | None] = {}

    def replacing(self, **overrides: DataFrame) -> "Inputs":
        """Return a copy with the named tables overridden by DataFrames."""
        replaced = Inputs(self.spark, self.source, **{**self._given, **overrides})
        replaced._opened = {**self._opened, **overrides}
        replaced._stored_as = self._stored_as
        return replaced

    def as_earlier(self, *names: str) -> "Inputs":
        """Return a copy that reads the named tables from their earlier snapshots."""
        earlier = Inputs(self.spark, self.source, **self._given)
        earlier._stored_as = {name: f"{EARLIER_PREFIX}{name}" for name in names}
        return earlier

    def table(self, name: str, extra_columns: Iterable[str] = ()) -> DataFrame:
        return conform_to_schema(self._open(name), name, extra_columns)

    @cached_property
    def log(self) -> DataFrame:
        """The version log with all its columns, not deduplicated."""
        return self.table("profile_versions")

    def versions(self, *columns: str) -> DataFrame:
        """Select the version key and the given columns from the log, without deduplicating."""
        return self.log.select(*VERSION_KEY, *columns)

    @property
    def accounts(self) -> DataFrame:
        return self.table("user_accounts").withColumnRenamed("id", "user_id")

    def lookup(self, name: str) -> DataFrame:
        """Read a lookup table, with a broadcast hint only if its files are within the size limit."""
        df = self.table(name)
        if not self._is_in_folder(name):
            return df
        size = SharedPath(self.spark, self._path(name)).size()
        return (
            F.broadcast(df) if size <= get_setting(self.spark, MAX_LOOKUP_BYTES) else df
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table in the source folder as a stream that picks up newly added files."""
        if not self._is_in_folder(name):
            raise InputError(f"{name}: only tables in a folder can be read as a stream")
        self.require([name])
        reader = self.spark.readStream.schema(SCHEMAS[name].ddl)
        # A file stream rejects the plain path of a single file, but accepts it as a glob pattern.
        pattern = f"{self.source}/{{{name}}}.parquet"
        return conform_to_schema(
            reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern), name
        )

    def require(self, names: Iterable[str]) -> None:
        """Validate the named tables and raise a single ``InputError`` listing all failures."""
        errors = []
        for name in names:
            try:
                self.table(name)
            except InputError as error:
                errors.append(str(error))
        if errors:
            raise InputError("\n".join(errors))

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a digest that changes when the tables' files are added, removed or rewritten."""
        names = list(names)
        if uncached := [name for name in names if name not in self._digests]:
            file_hashes = reduce(DataFrame.union, map(self._file_hashes, uncached))
            table_hashes = dict(
                file_hashes.groupBy("name").agg(F.bit_xor("hash")).collect()
            )
            self._digests |= {name: table_hashes.get(name) for name in uncached}
        plan_hashes = {
            name: self._given[name].semanticHash()
            for name in names
            if name in self._given
        }
        components = [
            (name, self._digests[name], plan_hashes.get(name)) for name in names
        ]
        return hashlib.sha256(repr(components).encode()).hexdigest()

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        self.require([name])
        if self._is_in_folder(name):
            return SharedPath(self.spark, self._path(name)).size()
        return self._files(name).agg(F.sum("length")).first()[0] or 0

    def _files(self, name: str) -> DataFrame:
        paths = (
            [self._path(name)]
            if self._is_in_folder(name)
            else self._open(name).inputFiles()
        )
        return self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)

    def _file_hashes(self, name: str) -> DataFrame:
        """Hash each file's path, size and modification time without reading its contents."""
        files = self._files(name)
        return files.selectExpr(
            f"'{name}' name", "xxhash64(path, length, modificationTime) hash"
        )

    def _is_in_folder(self, name: str) -> bool:
        return name not in self._given and not self.source.startswith(CATALOG_PREFIX)

    def _path(self, name: str) -> str:
        return f"{self.source}/{self._stored_as.get(name, name)}.parquet"

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            physical_name = self._stored_as.get(name, name)
            try:
                if self._is_in_folder(name):
                    self._opened[name] = self.spark.read.parquet(self._path(name))
                else:
                    namespace = self.source.removeprefix(CATALOG_PREFIX)
                    self._opened[name] = self.spark.table(
                        f"{namespace}.{physical_name}"
                    )
            except AnalysisException as error:
                raise InputError(
                    f"{physical_name}: cannot be read from '{self.source}'"
                ) from error
        return self._opened[name]
