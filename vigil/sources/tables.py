"""Checked reads of the monitor's tables.

A source is either a directory holding ``<table>.parquet`` files or a catalog
database name prefixed with ``catalog:`` (for example ``catalog:dq``).  Every
read is checked against the declared schema: a missing column or a type that
cannot be widened safely raises instead of yielding wrong results later.
"""

from __future__ import annotations

import copy
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.periods import to_date
from vigil.sources.results import visible
from vigil.sources.schemas import DATA_OWNERS, RESULT_FEED, RULE_METADATA, RULE_RESULTS, TABLE_SCHEMAS

# Source types that widen to the declared type without loss.
_SAFE_WIDENING = {
    T.LongType: (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    T.DoubleType: (T.FloatType, T.DoubleType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType),
    T.TimestampNTZType: (T.TimestampNTZType,),
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
    T.DateType: (T.DateType,),
}


#: Folders that results are laid out in; see ``sources.results``.
LOAD_COLUMNS = {"load_id", "run_day"}


class SchemaMismatch(ValueError):
    """A table does not carry the columns or types the monitor relies on."""


def table_path(source: str, name: str) -> str:
    return os.path.join(source, f"{name}.parquet")


def _load(spark: SparkSession, source: str, name: str) -> DataFrame:
    if source.startswith("catalog:"):
        return spark.read.table(f"{source[len('catalog:'):]}.{name}")
    path = table_path(source, name)
    stored = spark.read.parquet(path)
    return stored.where(visible(spark, path)) if LOAD_COLUMNS <= set(stored.columns) else stored


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns in declared order, checking their types.

    Zoned timestamps are converted to UTC wall-clock time, so that a table
    written with time zones compares like the naive timestamps the monitor
    uses.  Extra columns are dropped.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{name}: missing column {field.name!r}")
        src = actual[field.name]
        want = field.dataType
        col = F.col(field.name)
        if src == want:
            cols.append(col)
        elif isinstance(want, T.TimestampNTZType) and isinstance(src, T.TimestampType):
            # Counted from the epoch: local clock time would be ambiguous when clocks are set back.
            since = F.make_dt_interval(secs=(F.unix_micros(col) / 1_000_000).cast("decimal(18,6)"))
            cols.append((F.lit("1970-01-01").cast(want) + since).alias(field.name))
        elif isinstance(src, _SAFE_WIDENING.get(type(want), ())):
            cols.append(col.cast(want).alias(field.name))
        else:
            raise SchemaMismatch(f"{name}: column {field.name!r} is {src.simpleString()}, expected {want.simpleString()}")
    return df.select(*cols)


def results_of_days(stored: DataFrame, first=None, last=None) -> DataFrame:
    """Measurement history, of a table laid out by load and run day only the folders of the given days.

    Without days, and for any other layout, this is the whole table; runs still
    have to be selected by their time.  Rows without a run time lie in a folder
    of their own, which only the whole table includes.
    """
    if first is not None and LOAD_COLUMNS <= set(stored.columns) and isinstance(stored.schema["run_day"].dataType, T.DateType):
        stored = stored.where(F.col("run_day").between(F.lit(to_date(first)), F.lit(to_date(last))))
    return conform(stored, RULE_RESULTS, "rule_results")


def read_rule_results(spark: SparkSession, source: str, first=None, last=None) -> DataFrame:
    """Measurement history, one row per rule run as loaded; see ``results_of_days``."""
    return results_of_days(_load(spark, source, "rule_results"), first, last)


def read_rule_metadata(spark: SparkSession, source: str) -> DataFrame:
    """Rule catalogue: where each rule checks and which domain it belongs to."""
    return conform(_load(spark, source, "rule_metadata"), RULE_METADATA, "rule_metadata")


def read_data_owners(spark: SparkSession, source: str) -> DataFrame:
    """Routing of alerts to owners, with each owner's volume threshold."""
    return conform(_load(spark, source, "data_owners"), DATA_OWNERS, "data_owners")


def read_result_feed(spark: SparkSession, source: str) -> DataFrame:
    """Raw runner messages that are not yet loaded into rule_results."""
    return conform(_load(spark, source, "result_feed"), RESULT_FEED, "result_feed")


class Tables:
    """The three monitor tables of one source, each read once per run.

    ``sums`` may hold stored daily sums of the results (see
    ``operators.baselines.rule_day_sums``), which baselines are then made from
    instead of the results themselves.  With a ``report_hour``, every report
    knows only the results that were loaded before that hour of its day.
    """

    sums: DataFrame | None = None
    report_hour: int | None = None

    def __init__(self, spark: SparkSession, source: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.source = source
        self._cache: dict[str, DataFrame] = {}
        names = {"results": "rule_results", "metadata": "rule_metadata", "owners": "data_owners", "feed": "result_feed"}
        self._stored = frames.get("results", frames.get("rule_results"))
        for key, df in frames.items():
            name = names.get(key, key)
            self._cache[name] = conform(df, TABLE_SCHEMAS[name], name)

    def _get(self, name, reader):
        if name not in self._cache:
            if self.source is None:
                raise ValueError(f"no source for table {name}")
            self._cache[name] = reader(self.spark, self.source)
        return self._cache[name]

    @property
    def results(self) -> DataFrame:
        return self._get("rule_results", read_rule_results)

    def results_between(self, first, last) -> DataFrame:
        """Results for selecting runs of the days [first, last], without the folders of other days."""
        if self._stored is None:
            if self.source is None:
                raise ValueError("no source for table rule_results")
            self._stored = _load(self.spark, self.source, "rule_results")
        return results_of_days(self._stored, first, last)

    def as_sent(self, hour: int) -> Tables:
        """The same tables for reports that were made at ``hour`` o'clock of their day."""
        then = copy.copy(self)
        then.__dict__.pop("_reports", None)
        then.report_hour = hour
        return then

    def keep(self, *names: str) -> None:
        """Read tables now and write them to the checkpoint folder, for analyses that use them several times."""
        for name in names:
            self._cache[name] = getattr(self, {"rule_metadata": "metadata", "data_owners": "owners"}[name]).checkpoint()

    @property
    def metadata(self) -> DataFrame:
        return self._get("rule_metadata", read_rule_metadata)

    @property
    def owners(self) -> DataFrame:
        return self._get("data_owners", read_data_owners)

    @property
    def feed(self) -> DataFrame:
        return self._get("result_feed", read_result_feed)


def stream_location(source: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter for reading a table as a file stream.

    A table stored as one ``<name>.parquet`` file is streamed from its folder
    with a file-name filter; a table stored as a folder is streamed whole.
    """
    path = table_path(source, name)
    local = "://" not in path or path.startswith("file:")
    if local and os.path.isfile(path.removeprefix("file:")):
        return source, f"{name}.parquet"
    return path, None
