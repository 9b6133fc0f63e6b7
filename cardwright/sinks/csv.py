"""CSV sinks.

Escaped CSV (the partner delivery format): a header line, then one ``\\n``
ended line per row; fields are never quoted; a backslash goes before every
backslash, comma, carriage return and line feed; NULL and '' are written as
an empty field. Spark's CSV writer cannot produce this (without quoting it
wraps such fields in NUL characters), so each line is built as a column
expression and written with the text writer, all inside whole-stage codegen.

Each output file must start with the header. The header is prepended to the
first row of every write task: the row whose ``monotonically_increasing_id``
has zero in its low 33 bits (the per-partition row counter). The id is
computed directly above the write, so task and file coincide.

Quoted CSV uses Spark's own writer, configured so that empty text stays
distinct from NULL and surrounding spaces survive.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwright.sinks import fs

_ESCAPED = r"([\\,\r\n])"
_ESCAPE_WITH = r"\\$1"
_FIRST_ROW_MASK = (1 << 33) - 1


def field_text(field: T.StructField) -> Column:
    """The text of one field as the escaped CSV writes it (NULL stays NULL)."""
    c, t = F.col(field.name), field.dataType
    if isinstance(t, T.StringType):
        return c
    if isinstance(t, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return c.cast("string")
    if isinstance(t, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def escaped_line(df: DataFrame) -> Column:
    """One escaped CSV line (without its line feed) for each row."""
    parts = [F.coalesce(F.regexp_replace(field_text(f), _ESCAPED, _ESCAPE_WITH), F.lit(""))
             for f in df.schema.fields]
    return F.concat_ws(",", *parts)


def header_line(df: DataFrame) -> str:
    return ",".join(df.columns)


def _finish_text_output(spark: SparkSession, path: str, header: str, gzip_it: bool, suffix: str) -> list[str]:
    """Give part files a CSV suffix, drop empty ones, and make sure at least
    one file (header only) exists. Returns the final file paths."""
    files = []
    for p, size, _ in fs.list_files(spark, path, recursive=False):
        name = p.rsplit("/", 1)[-1]
        if not name.startswith("part-"):
            continue
        if size == 0:
            fs.delete_own(spark, p)
            continue
        stem = name.split(".", 1)[0]
        target = p.rsplit("/", 1)[0] + "/" + stem + suffix
        fs.rename(spark, p, target)
        files.append(target)
    if not files:
        target = path.rstrip("/") + "/part-00000-header" + suffix
        fs.write_text(spark, target, header + "\n", gzip_it=gzip_it)
        files.append(target)
    return files


def write_escaped_csv(df: DataFrame, path: str, compression: str | None = None,
                      single_file: bool = False) -> list[str]:
    """Write ``df`` as escaped CSV files under ``path``, replacing its contents.

    Every file starts with the header; an empty input writes one header-only
    file. ``single_file`` funnels the rows into one file (for small daily
    extracts); upstream work keeps its parallelism. Returns the file paths.
    """
    spark = df.sparkSession
    header = header_line(df)
    src = df.repartition(1) if single_file else df
    line = escaped_line(src)
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(_FIRST_ROW_MASK)) == 0
    out = src.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    gz = compression == "gzip"
    writer = out.write.mode("overwrite").option("maxRecordsPerFile", 0)
    if gz:
        writer = writer.option("compression", "gzip")
    writer.text(path)
    return _finish_text_output(spark, path, header, gz, ".csv.gz" if gz else ".csv")


def write_escaped_csv_files(df: DataFrame, file_col: str, order_col: str, path: str,
                            last_file: str | None = None, columns=None, hold_last: bool = False):
    """Write escaped CSV files named by ``file_col`` values directly under ``path``.

    Rows of one file are clustered into one task with a window (ordered by
    ``order_col``), the header goes on each file's first row, and the files
    are written in one job partitioned by file, then renamed into place. The
    file named ``last_file`` is renamed last, so its presence marks that all
    the others are complete. ``path`` is replaced.

    With ``hold_last`` the last file stays staged and a callable that puts it
    in place is returned with the paths, so a caller can order markers
    across several folders.
    """
    spark = df.sparkSession
    data = df.select(*(columns or [c for c in df.columns if c != file_col]))
    header = header_line(data)
    rn = F.row_number().over(Window.partitionBy(file_col).orderBy(order_col))
    staged = df.select(F.col(file_col).alias("_file"), rn.alias("_rn"), escaped_line(data).alias("_line"))
    out = staged.select("_file", F.when(F.col("_rn") == 1, F.concat(F.lit(header + "\n"), F.col("_line")))
                        .otherwise(F.col("_line")).alias("value"))
    out.write.mode("overwrite").option("maxRecordsPerFile", 0).partitionBy("_file").text(path)
    moves = []
    for d in fs.list_dirs(spark, path):
        leaf = d.rsplit("/", 1)[-1]
        if not leaf.startswith("_file="):
            continue
        name = leaf[len("_file="):]
        parts = [p for p, size, _ in fs.list_files(spark, d, recursive=False)
                 if p.rsplit("/", 1)[-1].startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for {name}, found {len(parts)}")
        moves.append((name, parts[0], d))
    moves.sort(key=lambda m: (m[0] == last_file, m[0]))

    def place(batch):
        placed = []
        for name, src, d in batch:
            target = path.rstrip("/") + "/" + name
            fs.rename(spark, src, target)
            fs.delete_own(spark, d, recursive=True)
            placed.append(target)
        return placed

    if not hold_last:
        return place(moves)
    held = [m for m in moves if m[0] == last_file]
    done = place([m for m in moves if m[0] != last_file])
    return done, (lambda: place(held))


def stage_escaped_csv_groups(df: DataFrame, group_cols, order_col: str, staging: str,
                             columns=None) -> dict[tuple, str]:
    """Write one escaped CSV file (with its header) per distinct value of
    ``group_cols`` under ``staging``, all in one job.

    A window over each group clusters its rows into one task and marks its
    first row for the header; the write is partitioned by the group columns,
    so each group becomes exactly one file. Part files get a ``.csv`` suffix.
    Returns {group values: staged file path}; groups are strings as they
    appear in folder names.
    """
    spark = df.sparkSession
    groups = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    data = df.select(*(columns or [c for c in df.columns if c not in groups]))
    header = header_line(data)
    rn = F.row_number().over(Window.partitionBy(*groups).orderBy(order_col))
    out = df.select(*[F.col(g).cast("string").alias(g) for g in groups], rn.alias("_rn"),
                    escaped_line(data).alias("_line"))
    out = out.select(*groups, F.when(F.col("_rn") == 1, F.concat(F.lit(header + "\n"), F.col("_line")))
                     .otherwise(F.col("_line")).alias("value"))
    out.write.mode("errorifexists").option("maxRecordsPerFile", 0).partitionBy(*groups).text(staging)
    root = fs.qualify(spark, staging).rstrip("/") + "/"
    staged = {}
    for p, _, _ in fs.list_files(spark, staging):
        rel = p[len(root):]
        parts = rel.split("/")
        if not parts[-1].startswith("part-"):
            continue
        values = tuple(unquote(seg.split("=", 1)[1]) for seg in parts[:-1])
        if values in staged:
            raise RuntimeError(f"expected one file for {values}")
        target = p.rsplit("/", 1)[0] + "/" + parts[-1].split(".", 1)[0] + ".csv"
        fs.rename(spark, p, target)
        staged[values] = target
    return staged


# Options that make Spark's CSV writer keep '' apart from NULL and keep
# surrounding whitespace.
QUOTED_CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "escapeQuotes": "true",
    "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}


def write_quoted_csv_gzip(df: DataFrame, path: str) -> None:
    """Ordinary quoted CSV with a header, gzip-compressed, replacing ``path``."""
    df.write.mode("overwrite").options(**QUOTED_CSV_OPTIONS).option("compression", "gzip").csv(path)


_NULL_SENTINEL = "\u0000<null>\u0000"


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read quoted CSV written by :func:`write_quoted_csv_gzip` back to ``schema``.

    Unquoted empty fields are NULL and quoted empty fields are ''. Columns are
    read as text and then cast, so text is kept exactly.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.schema(text_schema)
           .options(header="true", quote='"', escape='"', multiLine="true", mode="FAILFAST",
                    nullValue=_NULL_SENTINEL, emptyValue="", ignoreLeadingWhiteSpace="false",
                    ignoreTrailingWhiteSpace="false", lineSep="\n")
           .csv(path))
    return raw.select([cast_text(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def cast_text(c: Column, t: T.DataType) -> Column:
    """Cast CSV text to a type; text that does not parse becomes NULL."""
    if isinstance(t, T.StringType):
        return c
    return c.try_cast(t)
