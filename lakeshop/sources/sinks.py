"""Sinks: table replacement, serving publication, JSON-lines and CSV exports.

Plain Parquet folders have no transactions and Spark's overwrite removes the old files
before writing, so a table is first written in full to a staging folder next to its
target and only then moved into place. A failed computation therefore never leaves a
half-written table behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether any file lies in the folder or below it."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.listFiles(p, True).hasNext())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made earlier in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


# Tables that this process wrote, each with the folder of its state before, if that is its own too.
_written: dict[str, str | None] = {}


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", counted: bool = True,
                  **options: str) -> int | None:
    """Write ``df`` to ``path``, replacing (or appending to) it only once ``df`` has been
    fully computed; returns the rows loaded if ``counted``, from the written files.

    The rows are first written in full to a staging folder next to the target. To replace, the
    staging folder takes the place of the old one (metadata operations). The old one is kept as
    ``<path>.replaced-<id>``, for its owner to delete or restore; of those that this process wrote,
    only the last is kept. To append, the staged files are added to the target.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").format(fmt).options(**options).save(staging)
    if mode == "overwrite":
        fs, target = _fs_path(spark, path)
        _, source = _fs_path(spark, staging)
        replaced = f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex[:12]}"
        if fs.exists(target) and not fs.rename(target, _fs_path(spark, replaced)[1]):
            raise OSError(f"could not move {path} aside")
        parent = target.getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        if not fs.rename(source, target):
            raise OSError(f"could not move {staging} to {path}")
        if _written.get(path):
            remove_own_folder(spark, _written[path])
        _written[path] = replaced if path in _written else None
        return spark.read.format(fmt).schema(df.schema).load(path).count() if counted else None
    staged = spark.read.format(fmt).schema(df.schema).load(staging)
    rows = staged.count()
    staged.write.mode(mode).format(fmt).save(path)
    remove_own_folder(spark, staging)
    return rows


def write_table(df: DataFrame, path: str, key: str | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    With a ``key``, each file is sorted by it and has Bloom filters for it, so that a lookup reads
    the few row groups that can hold the key and skips all other files.
    """
    options = {}
    if key is not None:
        df = df.sortWithinPartitions(key)
        options = {f"parquet.bloom.filter.enabled#{key}": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
    replace_table(df, path, counted=False, **options)


def _nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN values become null (documents and serving tables hold no NaN)."""
    return df.select([
        F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ])


def _fingerprint(df: DataFrame) -> str:
    """The same text for the same rows in any order, and hardly ever for others."""
    parts = [F.sum(F.xxhash64(F.lit(seed), *df.columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return "-".join(str(v) for v in df.agg(F.count(F.lit(1)), *parts).first())


def publish_table(df: DataFrame, key: str, path: str, mode: str = "replace", fmt: str = "parquet") -> tuple[int, str | None]:
    """Publish one serving table after checking its key.

    A repeated or null key fails the table before anything is written, so the previous
    published copy stays in place; so does, when appending, a key that is published already.
    Only a load whose rows are all there, as they are, is no error: it adds nothing, so an append
    may be repeated after a failure. Returns ``(rows written, error or None)``.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    try:
        bad = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.count_if(F.col(key).isNull()).alias("null_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
        ).first()
        if bad["null_keys"] or bad["repeated_keys"]:
            return 0, f"key check failed on {key}: {bad['repeated_keys']} repeated, {bad['null_keys']} null"
        clean = _nan_to_null(df)
        if mode == "append" and path_exists(df.sparkSession, path):
            published = df.sparkSession.read.format(fmt).schema(df.schema).load(path).join(clean.select(key), key, "left_semi")
            n_published = published.count()
            if n_published and _fingerprint(published.select(*df.columns)) == _fingerprint(clean):
                return 0, None
            if n_published:
                return 0, f"key check failed on {key}: {n_published} published already"
        return replace_table(clean, path, fmt, "overwrite" if mode == "replace" else "append"), None
    except Exception as exc:
        return 0, f"{type(exc).__name__}: {exc}"


def export_json_documents(df: DataFrame, path: str) -> tuple[int, int]:
    """Write one JSON object per row, nulls and NaN written as explicit ``null``.

    Returns ``(documents, null fields)``, counted on ``df``, which should be a stored table.
    """
    clean = _nan_to_null(df)
    nulls = sum((F.col(c).isNull().cast("long") for c in clean.columns), F.lit(0).cast("long"))
    docs = clean.select(
        F.to_json(F.struct(*clean.columns), {"ignoreNullFields": "false"}).alias("value"),
        nulls.alias("_nulls"),
    )
    docs.select("value").write.mode("overwrite").text(path)
    got = docs.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("_nulls"), F.lit(0)).alias("nulls")).first()
    return int(got["docs"]), int(got["nulls"])


# Spark's CSV writer trims cell padding unless told not to; text is kept exactly.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> int:
    """Write UTF-8 CSV with a header, doubled quotes and empty cells for null."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema).count()


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a CSV export with its table's schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv(path)
