"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import iter_batch_slices
from shelfcast.session import ensure_checkpoint_dir, clone_session

# Bytes of text that a task processes at a time; a longer document gets a slice of its own size.
PORTION_BYTES = 3 << 20
# Number of salt buckets: the maximum number of tasks across which a hot key can be spread.
SALTS = 4096
ROW_KEY = "struct<id: long, hash: long>"
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def _resolve_hadoop_path(spark: SparkSession, folder: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified URI that Spark and Python resolve identically on any executor."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.makeQualified(path).toString()


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage so that it survives executor loss."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, name)}/rows"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def store_and_release(df: DataFrame, name: str) -> DataFrame:
    """Like ``store``, but clean up shuffle files immediately. Intended for shuffle-heavy steps.

    Shuffle cleanup is enabled in a cloned session to leave the caller's configuration unchanged.
    """
    spark = df.sparkSession
    view_name = f"{name}_{uuid4().hex}"
    path = f"{create_scratch_dir(spark, name)}/rows"
    session = clone_session(spark, _FREE_SHUFFLES)
    df.createGlobalTempView(view_name)
    try:
        global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
        session.table(f"{global_temp_db}.{view_name}").write.parquet(
            path, compression="zstd"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    return spark.read.schema(df.schema).parquet(path)


def _add_salt(df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
    return df.withColumn("_salt", pmod(F.hash(*salt_columns), lit(SALTS)))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with one row per key.

    ``df`` is salted by ``salt_columns``. Each lookup row is replicated only for the salts that
    actually occur with its key, so rare keys are not replicated.
    """
    salted_df = _add_salt(df, salt_columns)
    key_salts_df = salted_df.groupBy(*keys).agg(collect_set("_salt").alias("_salt"))
    salted_lookup_df = key_salts_df.join(lookup_df, list(keys)).withColumn(
        "_salt", explode("_salt")
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def filter_by_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    *aggregates: Column,
    having: Column | bool = True,
) -> DataFrame:
    """Keep rows whose group satisfies ``having``, and add the group's ``aggregates`` to each.

    Unlike a window, this aggregates before the shuffle and salts by ``salt_columns``, so no task
    receives all rows of a hot key. ``df`` is scanned twice.
    """
    salted_df = _add_salt(df, salt_columns)
    groups_df = salted_df.groupBy(*keys).agg(
        collect_set("_salt").alias("_salt"), lit(having).alias("_kept"), *aggregates
    )
    matching_groups_df = groups_df.filter("_kept").withColumn("_salt", explode("_salt"))
    return salted_df.join(matching_groups_df, [*keys, "_salt"]).drop("_salt", "_kept")


def filter_duplicate_keys(
    df: DataFrame, keys: Sequence[str], salt_columns: Sequence[str], also: str = "false"
) -> DataFrame:
    """Keep rows that have a duplicate key or match the predicate ``also``, scanning ``df`` once.

    Rows are salted by ``salt_columns``. Rows with the same key and salt are known duplicates, so
    only the first row per salt is counted across salts, and no task receives all rows of a hot key.
    """
    salt_window = Window.partitionBy(*keys, "_salt")
    is_repeat_in_salt = row_number().over(salt_window.orderBy(*salt_columns)) > 1
    return (
        _add_salt(df, salt_columns)
        .withColumn("_later", when(is_repeat_in_salt, col("_salt")))
        .withColumn("_in_salt", count("*").over(salt_window))
        .withColumn("_met", count("*").over(Window.partitionBy(*keys, "_later")))
        .filter(f"_in_salt > 1 OR _met > 1 OR ({also})")
        .drop("_salt", "_later", "_in_salt", "_met")
    )


def build_join_key(id_column: str, text_column: str) -> Column:
    """Build a document join key that also works with null or duplicate ids.

    The key is cast to the exact type it has when read back. Otherwise a join would add an implicit
    cast and could not reuse an existing partitioning on the key.
    """
    return struct(id_column, xxhash64(encode_utf8(text_column))).cast(ROW_KEY)


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("binary"), lit(b""))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = PORTION_BYTES
) -> Iterator[slice]:
    """Yield slices of non-null ``texts`` of about ``target_bytes`` each.

    Unused Arrow memory is released afterwards because the worker is reused for other tasks.
    """
    yield from iter_batch_slices(pc.binary_length(texts).to_numpy(), target_bytes)
    pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    target_bytes: int = PORTION_BYTES,
) -> Column:
    """Map each text to one value, using a mapper created once per task and called on each slice."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = None
        for texts in batches:
            mapper = mapper or mapper_factory()
            yield from (
                mapper(texts[text_slice])
                for text_slice in iter_text_slices(texts, target_bytes)
            )

    return arrow_udf(apply, result_type)(encode_utf8(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark reuses no subexpressions in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]
