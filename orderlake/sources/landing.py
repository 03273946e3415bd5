"""The raw landing prefix: choosing batch files and reading their JSON Lines.

Two shapes of input are supported:

* a listing table (``file_id, path, modified_at, size_bytes``) with the files'
  text lines (``file_id, line_no, line``) or parsed records, as an archive
  keeps them;
* the files themselves under a root path, read with Spark's file sources.

Only object metadata is ever collected to the driver (one path at most).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.json_text import is_blank, parse_json_fields
from orderlake.schemas import FEED_COLUMNS, RECORD_TYPES

JSONL_SUFFIX = ".jsonl"
#: Put before the name of a copied file.
REVEALED = "hidden-file"


def jsonl_objects(listing: DataFrame) -> DataFrame:
    """Listing rows that are JSON Lines batch objects: the path ends with ``.jsonl``
    (case-sensitive) at any depth. Names starting with ``_`` and zero-byte objects count."""
    return listing.filter(F.col("path").endswith(JSONL_SUFFIX))


def newest_first() -> list:
    """Order of recency: newest modification time, ties by smallest path (binary order)."""
    return [F.col("modified_at").desc_nulls_last(), F.col("path").asc_nulls_last()]


def latest_raw_file(listing: DataFrame) -> DataFrame:
    """The one ``.jsonl`` object with the greatest modification time; no row when none.

    Planned as a top-1 (``TakeOrderedAndProject``): each partition keeps its best row,
    so no full sort or shuffle of the listing happens.
    """
    return (
        jsonl_objects(listing)
        .filter(F.col("modified_at").isNotNull())
        .orderBy(*newest_first())
        .limit(1)
        .select("file_id", "path", "modified_at")
    )


def readable_path(spark: SparkSession, path: str, folder: str) -> str:
    """``path``, or a copy of the file in ``folder`` under another name if Spark's readers would
    skip it because its name starts with an underscore or a dot."""
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(path)
    if not source.getName().startswith(("_", ".")):
        return path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(folder, REVEALED + source.getName())
    copy = jvm.org.apache.hadoop.fs.FileUtil.copy
    if not copy(source.getFileSystem(conf), source, target.getFileSystem(conf), target, False, conf):
        raise OSError(f"could not copy {path}")
    return target.toString()


def file_paths(spark: SparkSession, root: str) -> tuple[str, list[str]]:
    """The full path of ``root`` and the paths below it of all files there, at any depth; none if there is no such folder.

    Only object names are read."""
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    start, place = fs.makeQualified(top).toString().rstrip("/"), fs.makeQualified(top).toUri()
    if place.getScheme() == "file":
        # Hadoop starts a process for the owner of each local file that it lists.
        folders = os.walk(place.getPath(), followlinks=True)
        return start, [os.path.relpath(os.path.join(folder, name), place.getPath()) for folder, _, names in folders for name in names]
    files, found = fs.listFiles(top, True) if fs.exists(top) else None, []
    while files is not None and files.hasNext():
        found.append(files.next().getPath().toString()[len(start) + 1 :])
    return start, found


def reveal_hidden_files(spark: SparkSession, root: str, folder: str) -> int:
    """Copy the ``.jsonl`` files below ``root`` that Spark's readers skip into ``folder``, at the same
    place below it, and return their number. A copy that is there already stays, so a stream over
    ``folder`` sees every file once. :func:`original_path` gives back where a copy comes from."""
    start, paths = file_paths(spark, root)
    hidden = [p.rpartition("/") for p in paths if p.rpartition("/")[2].startswith(("_", ".")) and p.endswith(JSONL_SUFFIX)]
    there = set(file_paths(spark, folder)[1]) if hidden else set()
    for below, slash, name in hidden:
        if f"{below}{slash}{REVEALED}{name}" not in there:
            readable_path(spark, f"{start}/{below}{slash}{name}", f"{folder.rstrip('/')}{slash}{below}")
    return len(hidden)


def original_path(path: Column, root: str, folder: str) -> Column:
    """The path below ``root`` of a file that :func:`reveal_hidden_files` copied into ``folder``;
    other paths stay."""
    copy = F.contains(path, F.lit(folder.rstrip("/") + "/"))
    return F.when(copy, F.replace(F.replace(path, F.lit(folder.rstrip("/")), F.lit(root.rstrip("/"))), F.lit("/" + REVEALED), F.lit("/"))).otherwise(path)


def parse_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse JSON Lines text into the 25 feed fields, all as text.

    Blank lines give no row. A line that is not one JSON object gives ``malformed`` true and
    null fields. Nothing is trimmed or case-folded.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    parsed = lines.filter(~is_blank(F.col(line_col))).select(*keep, parse_json_fields(F.col(line_col), FEED_COLUMNS).alias("_fields"))
    return parsed.select(*keep, F.col("_fields").isNull().alias("malformed"), "_fields.*")


def parse_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """Rows of ``file_id, line_no, line`` parsed into ``file_id, line_no, malformed`` and the
    25 feed fields as text."""
    return parse_lines(feed_lines, keep=["file_id", "line_no"])


def readable_records(parsed: DataFrame) -> DataFrame:
    """Parsed lines that are JSON objects; malformed lines contribute nothing."""
    return parsed.filter(~F.col("malformed")).drop("malformed")


def line_verdicts(feed_lines: DataFrame) -> DataFrame:
    """Every non-blank line with ``reason``: ``malformed`` when it is not one JSON object,
    ``unknown_record_type`` when its record type is not exactly customer, order or payment
    (null or missing included), null when the line passes."""
    fields = parse_json_fields(F.col("line"), ["record_type"])
    reason = F.when(fields.isNull(), F.lit("malformed")).when(
        ~F.coalesce(fields["record_type"].isin(*RECORD_TYPES), F.lit(False)), F.lit("unknown_record_type")
    )
    keep = [c for c in feed_lines.columns if c != "line"]
    return feed_lines.filter(~is_blank(F.col("line"))).select(*keep, reason.alias("reason"), "line")


def quarantine_lines(feed_lines: DataFrame) -> DataFrame:
    """Lines set aside by validation, with the reason (see :func:`line_verdicts`)."""
    return line_verdicts(feed_lines).filter(F.col("reason").isNotNull())


def passed_lines(feed_lines: DataFrame) -> DataFrame:
    """Lines validation passes on unchanged: the complement of :func:`quarantine_lines`."""
    return line_verdicts(feed_lines).filter(F.col("reason").isNull()).drop("reason")
