"""Sinks: staged table writes, table versions, single published files and locale CSV.

Writes never replace a table in place. New content is staged and checked first, then put in
place through the Hadoop FileSystem API (the cluster's storage, not the local disk), in
one of three ways:

* ``write_replace`` swaps a folder with two renames. The previous content is kept beside
  the target as ``<target>.previous-<id>`` and can be restored by ``recover``.
* ``write_version`` adds a version to a table with one rename. ``current`` names the newest, so
  readers find the old or the new table at any moment.
* ``write_csv_file`` and ``write_parquet_file`` publish one file, replaced in one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catqual.session import scratch_path

# CSV conventions of the spreadsheet export: ';' separator, decimal comma,
# header line, fields quoted only when they hold ';', a quote or a line break,
# inner quotes doubled, NULL as an empty field.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
    "multiLine": "true",
}

# What a task reads of stored tables at most, and the setting for it.
TASK_BYTES = 12 << 20
_MOST_READ = "spark.sql.files.maxPartitionBytes"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def make_dir(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, for steps that use it several
    times. Its size is then known to the joins after it.

    While writing, a task reads at most ``TASK_BYTES`` of a table's files. Repetitive records are
    many times larger in memory than stored, so at Spark's 128 MB the values that a task
    counts would fill an executor."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(_MOST_READ)
    spark.conf.set(_MOST_READ, str(TASK_BYTES))
    try:
        # Tasks share a file by its row groups.
        df.write.option("parquet.block.size", TASK_BYTES).parquet(path)
    finally:
        spark.conf.set(_MOST_READ, before)
    return spark.read.schema(df.schema).parquet(path)


def staging_path(target: str) -> str:
    return f"{target.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"


def swap_in(spark: SparkSession, staged: str, target: str) -> str | None:
    """Move a complete staged directory to ``target``; the old content moves to
    ``<target>.previous-<id>``, whose path is returned."""
    previous = None
    if exists(spark, target):
        previous = f"{target.rstrip('/')}.previous-{uuid.uuid4().hex[:12]}"
        rename(spark, target, previous)
    try:
        rename(spark, staged, target)
    except Exception:
        if previous is not None:
            rename(spark, previous, target)
        raise
    return previous


def recover(spark: SparkSession, target: str) -> None:
    """Restore the newest previous version if a swap stopped between its renames."""
    if exists(spark, target):
        return
    fs, p = _fs(spark, target)
    parent, name = p.getParent(), p.getName()
    if not fs.exists(parent):
        return
    candidates = sorted(
        (s for s in fs.listStatus(parent)
         if s.getPath().getName().startswith(name + ".previous-")),
        key=lambda s: s.getModificationTime())
    if candidates:
        fs.rename(candidates[-1].getPath(), p)


def write_replace(df: DataFrame, target: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None,
                  partition_by: list[str] | None = None,
                  expected_rows: int | None = None) -> str | None:
    """Write ``df`` to a staging directory, verify its row count when given, and
    swap it in at ``target``."""
    spark = df.sparkSession
    staged = staging_path(target)
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staged)
    written = spark.read.format(fmt).schema(df.schema).options(**(options or {})).load(staged)
    _check_rows(written, expected_rows, target)
    return swap_in(spark, staged, target)


def _versions(spark: SparkSession, table: str) -> list[str]:
    return sorted(d for d in list_dirs(spark, f"{table}/_versions") if d.startswith("v"))


def current(spark: SparkSession, table: str) -> str:
    """Where the newest version of a table lies: the table's own folder until it is rewritten."""
    versions = _versions(spark, table)
    return f"{table}/_versions/{versions[-1]}" if versions else table


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None,
                  expected_rows: int | None = None) -> str:
    """Store ``df`` as the newest version of the table kept at ``table`` and return its folder.

    It is written beside the versions, its rows are counted, and one rename makes it the newest.
    A job that stops before that leaves the previous version current. Older versions
    stay for readers that have begun on them."""
    spark = df.sparkSession
    staged = f"{table}/_versions/.staging-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by or []).parquet(staged)
    _check_rows(spark.read.schema(df.schema).parquet(staged), expected_rows, table)
    number = int((_versions(spark, table) or ["v0"])[-1][1:]) + 1
    version = f"{table}/_versions/v{number:09d}"
    rename(spark, staged, version)
    return version


def _check_rows(written: DataFrame, expected: int | None, target: str) -> None:
    if expected is not None and (rows := written.count()) != expected:
        raise RuntimeError(f"staged table has {rows} rows, expected {expected}; {target} left unchanged")


def _put_file(spark: SparkSession, staged: str, target: str) -> None:
    """Move a finished file to ``target``. A file there is replaced in one step; a folder is
    kept as ``<target>.previous-<id>``."""
    if exists(spark, target) and not is_file(spark, target):
        rename(spark, target, f"{target.rstrip('/')}.previous-{uuid.uuid4().hex[:12]}")
    sc = spark.sparkContext
    fs, source = _fs(spark, staged)
    options = sc._gateway.new_array(sc._jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = sc._jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(source), fs.makeQualified(_fs(spark, target)[1]), options)


def _parts(spark: SparkSession, folder: str) -> list:
    fs, p = _fs(spark, folder)
    return sorted((s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")),
                  key=lambda part: part.getName())


def write_parquet_file(df: DataFrame, target: str) -> None:
    """Publish ``df`` as one Parquet file, which a single task streams out. For reports; a table
    too large for that belongs in a folder."""
    spark = df.sparkSession
    staged = staging_path(target)
    df.repartition(1).write.parquet(staged)
    _put_file(spark, _parts(spark, staged)[0].toString(), target)


def write_csv_file(df: DataFrame, target: str) -> None:
    """Publish ``df`` as one file of ';'-separated text with decimal commas and one header line.

    All tasks write their lines; the storage then joins their files. Where it can't join
    files itself, their bytes are copied through a small buffer, so rows are never held."""
    spark = df.sparkSession
    staged = staging_path(target)
    csv_lines(df).write.text(staged)
    fs, whole = _fs(spark, f"{staged}/whole.csv")
    parts = _parts(spark, staged)
    out = fs.create(whole)
    out.write(bytearray(f"{csv_header(df)}\n".encode()))
    jvm = spark.sparkContext._jvm
    if fs.getScheme() == "hdfs":
        out.close()
        sources = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
        for i, part in enumerate(parts):
            sources[i] = part
        fs.concat(whole, sources)
    else:
        for part in parts:
            source = fs.open(part)
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
            source.close()
        out.close()
    _put_file(spark, whole.toString(), target)


def locale_csv_frame(df: DataFrame) -> DataFrame:
    """Fractional columns as text with a decimal comma and no exponent; other
    columns unchanged."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            plain = F.regexp_replace(
                F.regexp_replace(c.cast("decimal(38,15)").cast("string"), r"0+$", ""),
                r"\.$", "")
            text = F.when(F.isnan(c), F.lit("NaN")).otherwise(plain)
            cols.append(F.translate(text, ".", ",").alias(field.name))
        elif isinstance(field.dataType, T.DecimalType):
            cols.append(F.translate(c.cast("string"), ".", ",").alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def csv_field(c: Column, dtype: T.DataType) -> Column:
    """One field of a locale CSV line: NULL as empty, dates as yyyy-MM-dd,
    fractional numbers with a decimal comma, text quoted (inner quotes doubled)
    only when it holds ';', a quote or a line break."""
    if isinstance(dtype, T.StringType):
        needs = c.rlike('[;"\\r\\n]')
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(needs, quoted).otherwise(c)
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_lines(df: DataFrame) -> DataFrame:
    """Each row as its locale CSV line (without the line break)."""
    loc = locale_csv_frame(df)
    fields = [csv_field(F.col(f"`{f.name}`"), f.dataType) for f in loc.schema.fields]
    return loc.select(F.concat_ws(";", *fields).alias("line"))


def csv_header(df: DataFrame) -> str:
    return ";".join(df.columns)
