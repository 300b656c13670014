"""The bronze layer: raw source rows with the change envelope, append-only.

Layout: ``<bronze_root>/<table>/gen-<n>/<batch>/part-*.parquet``, where merges of small
batches lie beside them as ``merged-<first>-<last>``. A *generation* is one
replication run: it starts with a full snapshot (batch ``snapshot``) and then receives
change batches (``batch-<id>``). A reload starts a new generation; readers only read
the newest generation holding a complete snapshot, so nothing ever has to be deleted.
Every row carries ``op`` ('I', 'U' or 'D'), ``extracted_at`` and ``change_seq``
(-1 for snapshot rows) ahead of the source columns.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.frames import union_all
from marketlake.sources import fs

ENVELOPE = ["op", "extracted_at", "change_seq"]
MAX_FILE_BYTES = 128 * 1024 * 1024
SNAPSHOT_BATCH = "snapshot"


def bronze_envelope(df: DataFrame, extracted_at: dt.datetime | str) -> DataFrame:
    """Give snapshot rows the change rows' envelope: op 'I', the snapshot time, seq -1."""
    ts = F.lit(extracted_at).cast("timestamp") if isinstance(extracted_at, str) else F.lit(extracted_at)
    return df.select(F.lit("I").alias("op"), ts.cast("timestamp").alias("extracted_at"),
                     F.lit(-1).cast("long").alias("change_seq"), *df.columns)


def _fixed_width(t: T.DataType) -> int:
    return {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.FloatType: 4, T.DateType: 4,
            T.BooleanType: 1}.get(type(t), 8)


def _widest_row(df: DataFrame):
    widths = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, (T.StringType, T.BinaryType))
              else F.lit(_fixed_width(f.dataType)) for f in df.schema.fields]
    return F.max(sum(widths, F.lit(16)))


def rows_per_file(df: DataFrame, max_bytes: int = MAX_FILE_BYTES) -> int:
    """Rows per file that keep every file under ``max_bytes``.

    Spark limits files by rows, not bytes, so a per-row byte bound is needed: from the
    source files' metadata when ``df`` is read from files, otherwise the widest row
    (text measured in bytes, everything else at its fixed width), which bounds the
    uncompressed size of a file.
    """
    return rows_per_file_all({"t": df}, max_bytes)["t"]


# Bound on the stored bytes of a row, relative to the densest source file: gzip packs
# rows at least as tightly as the usual Parquet codecs, so twice the source's bytes per
# row leaves ample room. The envelope adds a flag, a timestamp and a sequence number.
STORED_ROW_MARGIN = 2.0
ENVELOPE_BYTES = 32


def _file_rows(df: DataFrame, name: str) -> DataFrame | None:
    """``(t, f, s)`` per row: table name, source file and its size; None if not a file scan."""
    try:
        return df.select(F.lit(name).alias("t"), F.col("_metadata.file_path").alias("f"),
                         F.col("_metadata.file_size").alias("s"))
    except AnalysisException:
        return None


def rows_per_file_all(tables: dict[str, DataFrame], max_bytes: int = MAX_FILE_BYTES) -> dict[str, int]:
    """:func:`rows_per_file` for several tables, measured in a single job.

    A table read from files is bounded from the files' own metadata: bytes per row of the
    densest file (row counts come from Parquet footers, no column is read). All such
    tables are stacked first, so one two-level aggregation sizes every table at once.
    Any other input is measured exactly by its widest row, at the price of a scan.
    """
    parts, files = [], []
    for name, df in tables.items():
        rows = _file_rows(df, name)
        if rows is None:
            parts.append(df.agg(_widest_row(df).alias("w")).select(F.lit(name).alias("t"), "w"))
        else:
            files.append(rows)
    if files:
        per_file = union_all(files).groupBy("t", "f", "s").agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_file.groupBy("t").agg(
            (F.max(F.col("s") / F.col("n")) * STORED_ROW_MARGIN + ENVELOPE_BYTES).alias("w")))
    out = union_all(parts)
    return {r.t: max(1, int(0.9 * max_bytes) // max(16, int(r.w or 16))) for r in out.collect()}


def for_each_table(fn, items, workers: int = 4) -> list:
    """Run an independent Spark job per table from a few driver threads.

    Small tables then share the cluster instead of queueing one job after another; a
    large table's job still uses every executor.
    """
    from concurrent.futures import ThreadPoolExecutor
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def generations(spark: SparkSession, table_dir: str) -> list[str]:
    return [d for d in fs.list_dirs(spark, table_dir) if d.startswith("gen-")]


def current_generation(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest generation whose snapshot is complete."""
    for gen in reversed(generations(spark, table_dir)):
        if fs.exists(spark, f"{table_dir}/{gen}/{SNAPSHOT_BATCH}/_SUCCESS"):
            return f"{table_dir}/{gen}"
    return None


def _next_generation(spark: SparkSession, table_dir: str) -> str:
    gens = generations(spark, table_dir)
    n = int(gens[-1].split("-")[1]) + 1 if gens else 1
    return f"{table_dir}/gen-{n:06d}"


def _write_limited(df: DataFrame, folder: str, max_rows: int | None, max_bytes: int) -> str:
    """Write gzip Parquet files of at most ``max_bytes`` to a new folder below ``folder``; returns its path.

    Rows differ in length, so a file can pass the limit that its average row keeps. The files
    are measured and, where one is too large, written again with fewer rows each.
    """
    rows = max_rows or rows_per_file(df, max_bytes)
    while True:
        path = f"{folder}/{uuid.uuid4().hex}"
        (df.write.mode("errorifexists").option("compression", "gzip").option("maxRecordsPerFile", rows)
         .parquet(path))
        largest = max((size for _, size in fs.file_sizes(df.sparkSession, path)), default=0)
        if largest <= max_bytes or rows == 1:
            return path
        fs.remove_own(df.sparkSession, path)
        rows = max(1, int(0.8 * rows * max_bytes / largest))


def bronze_write(df: DataFrame, gen_dir: str, batch: str, max_rows: int | None = None,
                 max_bytes: int = MAX_FILE_BYTES) -> str:
    """Write one batch folder of gzip Parquet, each file below the size limit, and move it into place."""
    spark, path = df.sparkSession, f"{gen_dir}/{batch}"
    if fs.exists(spark, path):
        raise FileExistsError(path)
    if not fs.rename(spark, _write_limited(df, f"{gen_dir}/_staging/{batch}", max_rows, max_bytes), path):
        raise RuntimeError(f"could not publish {path}")
    return path


def bronze_snapshot(spark: SparkSession, tables: dict[str, DataFrame], bronze_root: str,
                    extracted_at, max_rows: int | None = None, max_bytes: int = MAX_FILE_BYTES) -> dict[str, str]:
    """Copy a full snapshot of each table into a new bronze generation; returns table -> generation.

    Each table's snapshot lands in the folder of a fresh generation, so earlier files are
    never rewritten; the snapshot becomes the one readers use once it is complete.
    """
    enveloped = {name: bronze_envelope(df, extracted_at) for name, df in tables.items()}
    limits = {name: max_rows for name in tables} if max_rows else rows_per_file_all(enveloped, max_bytes)

    def copy(name: str) -> tuple[str, str]:
        gen = _next_generation(spark, f"{bronze_root}/{name}")
        bronze_write(enveloped[name], gen, SNAPSHOT_BATCH, limits[name], max_bytes)
        return name, gen

    return dict(for_each_table(copy, tables))


def bronze_reload(spark: SparkSession, tables: dict[str, DataFrame], bronze_root: str,
                  extracted_at, max_rows: int | None = None) -> dict[str, str]:
    """Restart replication from a fresh snapshot: a new generation replaces what readers see.

    Downstream change processing keys its checkpoints by generation
    (:func:`checkpoint_for`), so streams over the new generation start afresh.
    """
    return bronze_snapshot(spark, tables, bronze_root, extracted_at, max_rows)


def bronze_append_batch(spark: SparkSession, df: DataFrame, gen_dir: str, batch_id: int,
                        max_rows: int | None = None) -> bool:
    """Land one batch of change rows idempotently; returns False if it was already landed.

    The batch is written to a private staging folder and moved into place only when
    complete, so a batch replayed after a restart finds its folder and adds nothing,
    and a crash mid-write leaves nothing a reader would pick up. Where a store moves folders
    file by file, a stop can leave part of a batch in place; a retry first moves it aside.
    """
    batch = f"batch-{batch_id:012d}"
    if fs.exists(spark, f"{gen_dir}/{batch}/_SUCCESS") or any(a <= batch_id <= b for a, b, _ in merged_ranges(spark, gen_dir)):
        return False
    if fs.exists(spark, f"{gen_dir}/{batch}") and not fs.rename(
            spark, f"{gen_dir}/{batch}", f"{gen_dir}/_staging/{batch}/unfinished-{uuid.uuid4().hex}"):
        raise RuntimeError(f"could not move the unfinished {gen_dir}/{batch} aside")
    bronze_write(df, gen_dir, batch, max_rows)
    return True


def merged_ranges(spark: SparkSession, gen_dir: str, until: int | None = None) -> list[tuple[int, int, str]]:
    """First and last batch id and folder name of every complete merge that no wider one replaces.

    With ``until``, merges that reach beyond that batch don't count."""
    found = [(*map(int, d.split("-")[1:]), d) for d in fs.list_dirs(spark, gen_dir)
             if d.startswith("merged-") and fs.exists(spark, f"{gen_dir}/{d}/_SUCCESS")]
    found = [m for m in found if until is None or m[1] <= until]
    return [m for m in found if not any(o != m and o[0] <= m[0] and m[1] <= o[1] for o in found)]


def change_folders(spark: SparkSession, gen_dir: str, until: int | None = None) -> list[tuple[int, int, str]]:
    """Folders that together hold every landed change once, in order: merges, and batches outside them.

    With ``until``, the changes up to that batch; an error if they can't be told apart any more."""
    merged = merged_ranges(spark, gen_dir, until)
    single = [(int(d.split("-")[1]), d) for d in fs.list_dirs(spark, gen_dir) if d.startswith("batch-")]
    found = sorted(merged + [(i, i, d) for i, d in single if (until is None or i <= until)
                             and not any(a <= i <= b for a, b, _ in merged) and fs.exists(spark, f"{gen_dir}/{d}/_SUCCESS")])
    if until is not None and any(a <= until < b for a, b, _ in merged_ranges(spark, gen_dir)) and (not found or found[-1][1] < until):
        raise FileNotFoundError(f"batch {until} of {gen_dir} was merged with later ones and retired")
    return found


def bronze_compact(spark: SparkSession, gen_dir: str, max_bytes: int = MAX_FILE_BYTES) -> str | None:
    """Merge the small files of landed change batches into few; returns the new folder, or None.

    New batches are merged with each other and with earlier merges next to them that are still
    small. The merge appears by one move, and :func:`read_bronze` then takes it in place of the
    folders it covers, so a reader finds every change once at any moment, and a stop leaves at
    most an unused staging folder. Without new batches nothing is written. The covered folders
    stay until :func:`retire_merged`, for readers that started before.
    """
    folders = change_folders(spark, gen_dir)
    sizes = [[size for _, size in fs.file_sizes(spark, f"{gen_dir}/{d}")] for _, _, d in folders]
    start = len(folders)
    while start and (folders[start - 1][2].startswith("batch-") or sum(sizes[start - 1]) < max_bytes // 2):
        start -= 1
    chosen, chosen_sizes = folders[start:], sum(sizes[start:], [])
    if not any(d.startswith("batch-") for _, _, d in chosen) or len(chosen_sizes) < 2:
        return None
    files = -(-2 * sum(chosen_sizes) // max_bytes)
    rows = spark.read.parquet(*[f"{gen_dir}/{d}" for _, _, d in chosen])
    return bronze_write(rows.coalesce(files), gen_dir, f"merged-{chosen[0][0]:012d}-{chosen[-1][1]:012d}", None, max_bytes)


def retire_merged(spark: SparkSession, gen_dir: str) -> list[str]:
    """Move folders that a merge replaces out of the table, to ``_replaced``; returns their new paths.

    For when no reader from before the merge is left. The storage's own retention rule can
    empty ``_replaced``: nothing reads it.
    """
    used = {d for _, _, d in change_folders(spark, gen_dir)}
    merged = merged_ranges(spark, gen_dir)
    old = [d for d in fs.list_dirs(spark, gen_dir) if d.startswith(("batch-", "merged-")) and d not in used
           and any(a <= int(d.split("-")[1]) and int(d.split("-")[-1]) <= b for a, b, _ in merged)]
    for d in old:
        if not fs.rename(spark, f"{gen_dir}/{d}", f"{gen_dir}/_replaced/{d}"):
            raise RuntimeError(f"could not move {gen_dir}/{d}")
    return [f"{gen_dir}/_replaced/{d}" for d in old]


def checkpoint_for(gen_dir: str, stream_name: str) -> str:
    """Checkpoint folder of a downstream stream over one bronze generation."""
    return f"{gen_dir}/_checkpoints/{stream_name}"


def landing_checkpoint(gen_dir: str) -> str:
    """Checkpoint folder of the stream that lands changes, shared by all generations of a table.

    After a reload, landing so goes on with new changes; older ones are in the snapshot."""
    return f"{gen_dir.rsplit('/', 1)[0]}/_checkpoints/land"


def read_bronze(spark: SparkSession, bronze_root: str, table: str, schema: T.StructType | None = None,
                until: int | None = None) -> DataFrame:
    """All rows of a table's current generation: its snapshot and every landed batch, or those up to batch ``until``."""
    gen = current_generation(spark, f"{bronze_root}/{table}")
    if gen is None:
        raise FileNotFoundError(f"no complete bronze snapshot for {table} under {bronze_root}")
    reader = spark.read.option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{gen}/{SNAPSHOT_BATCH}", *[f"{gen}/{d}" for _, _, d in change_folders(spark, gen, until)])


def drift_scan(spark: SparkSession, paths, schema: T.StructType | None = None) -> DataFrame:
    """Read files written before and after a source schema change as one table.

    With an explicit (wider) schema the Parquet reader widens int to bigint and float to
    double and fills columns missing from older files with NULL. Without one, the files'
    schemas are merged, which covers added columns but refuses changed types.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("recursiveFileLookup", True)
    reader = reader.schema(schema) if schema is not None else reader.option("mergeSchema", True)
    return reader.parquet(*paths)
