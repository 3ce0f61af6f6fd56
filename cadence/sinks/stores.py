"""Keyed stores, the score report and per-account exports.

Plain Parquet has no ``MERGE``. A store is therefore split into buckets by a hash, and an
upsert writes only to the buckets that its rows fall into. A bucket in which no stored
record changes just gets the new ones as a further layer, so a store that grows day by
day is not written again each day::

    <root>/data/<commit>/_bucket=<b>/part-*.parquet     rows, never changed once written
    <root>/manifest/v=<n>.json                          which folders hold each bucket

The manifest comes last and gets its name only when it is complete. Until then readers
see the version before, so a run that breaks off loses nothing, and what it left behind
is never read. Replaced folders stay until their owner clears them.

The merge rule is "newest wins" on an ordering column (``fetched_at`` for downloads):
applying the same rows again, or in another order, gives the same store.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = re.compile(r"/v=(\d+)\.json$")
#: Buckets of a new store. Choose them so that a bucket is worth some hundred MB.
BUCKETS = 16
#: A bucket with so many layers is written anew by the next upsert that adds to it.
MAX_LAYERS = 32
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def upsert_by_key(existing: DataFrame | None, incoming: DataFrame, keys: list[str],
                  order_by: list[str], nullable: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order_by``; incoming rows win ties.

    A written record wholly replaces the stored one (NULL fields included).
    Rows with a NULL key are not stored, unless the key is ``nullable``. The pick is a ``max_by`` aggregation,
    which Spark pre-aggregates map-side. Rows tied on keys and ``order_by``
    are expected to be equal (exact copies), so which one is kept is moot.
    """
    inc = incoming.withColumn("_src", F.lit(1))
    both = inc if existing is None else existing.withColumn("_src", F.lit(0)).unionByName(inc, allowMissingColumns=True)
    cols = [c for c in both.columns if c != "_src"]
    not_null = F.lit(True)
    for k in set(keys) - set(nullable):
        not_null = not_null & F.col(k).isNotNull()
    values = [c for c in cols if c not in keys]
    rank = F.struct(*[F.col(c) for c in order_by], F.col("_src"))
    best = F.max_by(F.struct(*[F.col(c) for c in values]), rank).alias("_best")
    merged = both.filter(not_null).groupBy(*keys).agg(best)
    return merged.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values]).select(*cols)


@dataclass(frozen=True)
class Manifest:
    """One committed version of a store: the layers of every bucket that has rows, each a folder and its row count.

    No key is in two layers.
    """

    version: int
    buckets: int
    schema: T.StructType
    folders: dict[int, tuple[tuple[str, int], ...]] = field(default_factory=dict)

    @property
    def n_rows(self) -> int:
        return sum(n for layers in self.folders.values() for _, n in layers)


@dataclass(frozen=True)
class Upsert:
    """What an upsert did: the store's version, distinct keys written, those new to it, and all it holds."""

    version: int
    written: int
    added: int
    total: int


def _file(spark: SparkSession, path: str):
    """The Hadoop path and its file system, which may be any that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions of a store, oldest first (empty if the store does not exist)."""
    pattern, files = _file(spark, f"{root.rstrip('/')}/manifest/v=*.json")
    return sorted(int(VERSION.search(f.getPath().toString()).group(1)) for f in files.globStatus(pattern) or [])


def read_manifest(spark: SparkSession, root: str) -> Manifest | None:
    """The latest committed version, or None if there is none."""
    committed = versions(spark, root)
    if not committed:
        return None
    path, files = _file(spark, f"{root.rstrip('/')}/manifest/v={committed[-1]}.json")
    source = files.open(path)
    content = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
    source.close()
    # Stores written before there were layers name one folder and its row count.
    layers = {int(b): [f] if isinstance(f[0], str) else f for b, f in content["folders"].items()}
    return Manifest(committed[-1], content["buckets"], T.StructType.fromJson(content["schema"]),
                    {b: tuple((folder, n) for folder, n in own) for b, own in layers.items()})


def _commit(spark: SparkSession, root: str, manifest: Manifest) -> None:
    content = json.dumps({"buckets": manifest.buckets, "schema": manifest.schema.jsonValue(), "folders": manifest.folders})
    draft, files = _file(spark, f"{root.rstrip('/')}/manifest/draft-{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(bytearray(content.encode()))
    out.close()
    final, _ = _file(spark, f"{root.rstrip('/')}/manifest/v={manifest.version}.json")
    if files.exists(final) or not files.rename(draft, final):
        raise FileExistsError(f"another run has committed version {manifest.version} of {root} meanwhile: run again")


def _read_buckets(spark: SparkSession, root: str, manifest: Manifest, wanted: set[int] | None = None) -> DataFrame:
    paths = [f"{root.rstrip('/')}/{folder}/_bucket={b}" for b, layers in sorted(manifest.folders.items())
             if wanted is None or b in wanted for folder, _ in layers]
    return spark.read.schema(manifest.schema).parquet(*paths) if paths else spark.createDataFrame([], manifest.schema)


def read_store(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed version of a store, or None if it has none."""
    manifest = read_manifest(spark, root)
    return _read_buckets(spark, root, manifest) if manifest else None


def _write_version(spark: SparkSession, root: str, before: Manifest, rows: DataFrame, touched: set[int],
                   schema: T.StructType) -> Manifest:
    """Commit ``rows`` (with ``_bucket``) as the new content of the ``touched`` buckets, and as a further layer of others."""
    folder = f"data/{uuid.uuid4().hex}"
    path = f"{root.rstrip('/')}/{folder}"
    # Adaptive execution gives small buckets one file and spreads a very large one over several tasks.
    rows.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path)
    written = spark.read.schema("_bucket int").parquet(path).groupBy("_bucket").count().collect()
    folders = {b: layers for b, layers in before.folders.items() if b not in touched}
    folders |= {r["_bucket"]: (*folders.get(r["_bucket"], ()), (folder, r["count"])) for r in written}
    after = Manifest(before.version + 1, before.buckets, schema, folders)
    _commit(spark, root, after)
    return after


def remove_from_store(spark: SparkSession, root: str, marked: Callable[[DataFrame], DataFrame]) -> int:
    """Take rows out of a store for good and return how many went.

    ``marked`` adds to stored rows the boolean ``_gone``, true for those to remove. Only
    buckets that hold such rows are rewritten; without any, or without a store, nothing changes.
    """
    before = read_manifest(spark, root)
    if not before or not before.folders:
        return 0

    def rows(wanted: set[int] | None = None) -> DataFrame:
        bucket = F.regexp_extract("_metadata.file_path", r"/_bucket=(\d+)/", 1).cast("int")
        return marked(_read_buckets(spark, root, before, wanted).withColumn("_bucket", bucket))

    gone = {r["_bucket"]: r["count"] for r in rows().where("_gone").groupBy("_bucket").count().collect()}
    if gone:
        _write_version(spark, root, before, rows(set(gone)).where("not _gone").drop("_gone"), set(gone), before.schema)
    return sum(gone.values())


def _compared(stored: DataFrame, fresh: DataFrame, keys: list[str], order_by: list[str], group: list[str],
              nullable: tuple[str, ...]) -> DataFrame:
    """``fresh`` with ``_new``, true if the store lacks the key, and ``_same``, true if it holds an equal or newer record.

    Of the stored rows only keys, order and a digest of the rest are moved, and only those in the groups of ``fresh``.
    """
    columns = sorted((set(stored.columns) | set(fresh.columns)) - {"_bucket"})

    def digest(rows: DataFrame) -> Column:
        # Hashes skip NULL, so which columns are NULL is hashed too. A column that only one side has is NULL on the other.
        types = {f.name: f.dataType for f in rows.schema.fields}
        nested = (T.StructType, T.ArrayType, T.MapType)
        values = [F.to_json(c) if isinstance(types[c], nested) else F.col(c) for c in columns if c in types]
        values += [F.col(c).isNull() if c in types else F.lit(True) for c in columns]
        return F.struct(F.xxhash64(*values), F.hash(*values))

    def same(names: list[str]) -> Column:
        both = F.lit(True)
        for c in names:
            new, old = F.col(f"new.{c}"), F.col(f"old.{c}")
            # Plain equality lets Spark join rows where they are, as they have been grouped by the keys.
            both = both & (new.eqNullSafe(old) if c in nullable else new == old)
        return both

    ours = fresh.select(*group).distinct().alias("new")
    held = stored.select(*keys, *[c for c in order_by if c not in keys], digest(stored).alias("_digest")).alias("old").join(ours, same(group), "left_semi")
    order = [F.struct(*[F.col(f"{side}.{c}") for c in order_by]) for side in ("old", "new")]
    newer = order[0] > order[1] if order_by else F.lit(False)
    joined = fresh.withColumn("_digest", digest(fresh)).alias("new").join(held.alias("old"), same(keys), "left")
    return joined.select(*[F.col(f"new.{c}") for c in fresh.columns], F.col("old._digest").isNull().alias("_new"),
                         F.coalesce((F.col("old._digest") == F.col("new._digest")) | newer, F.lit(False)).alias("_same"))


def upsert_store(spark: SparkSession, root: str, incoming: DataFrame, keys: list[str], order_by: list[str],
                 spread_by: list[str] | None = None, replaces: Column | None = None, buckets: int = BUCKETS,
                 nullable: tuple[str, ...] = (), whole_groups: bool = False) -> Upsert:
    """Merge ``incoming`` into a store by ``keys`` and commit the result as its next version.

    Rows are spread over the buckets by ``spread_by`` (some of the keys; the first by
    default), so that records which come together share few buckets. Stored rows that
    fulfil ``replaces`` are dropped first, and with ``whole_groups`` all that equal an
    incoming row in the ``spread_by`` columns. A store keeps the number of buckets it began
    with. Without rows to write or drop it stays as it is.
    """
    before = read_manifest(spark, root)
    n_buckets = before.buckets if before else buckets
    # The type of a number changes its hash, so numbers are hashed as text.
    bucket = F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in spread_by or keys[:1]]), F.lit(n_buckets)).cast("int")
    fresh = upsert_by_key(None, incoming, keys, order_by, nullable).withColumn("_bucket", bucket)
    if before is None:
        # With nothing to compare them with, the rows go straight to their buckets.
        schema = fresh.drop("_bucket").schema
        n_rows = _write_version(spark, root, Manifest(0, n_buckets, schema), fresh, set(), schema).n_rows
        return Upsert(1, n_rows, n_rows, n_rows)
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["_bucket"]: r["count"] for r in fresh.groupBy("_bucket").count().collect()}
    touched = set(sizes)
    if replaces is not None:
        gone = _read_buckets(spark, root, before).filter(replaces).select(bucket.alias("_bucket")).distinct()
        touched |= {r["_bucket"] for r in gone.collect()}
    if not touched:
        fresh.unpersist()
        return Upsert(before.version, 0, 0, before.n_rows)
    merged, added = fresh, None
    common = touched & set(before.folders)
    if common and replaces is None and not whole_groups:
        differing = (_compared(_read_buckets(spark, root, before, common), fresh, keys, order_by, spread_by or keys[:1], nullable)
                     .where("not _same").drop("_same").persist(StorageLevel.MEMORY_AND_DISK))
        found = {(r["_bucket"], r["_new"]) for r in differing.select("_bucket", "_new").distinct().collect()}
        touched = {b for b, new in found if not new or len(before.folders.get(b, ())) >= MAX_LAYERS}
        added = differing.where("_new").drop("_new").where(~F.col("_bucket").isin(touched))
        merged = fresh.where(F.col("_bucket").isin(touched))
    if touched & set(before.folders):
        stored = _read_buckets(spark, root, before, touched)
        stored = stored.filter(~F.coalesce(replaces, F.lit(False))) if replaces is not None else stored
        if whole_groups:
            group = spread_by or keys[:1]
            stored = stored.join(fresh.select(*group).distinct(), group, "left_anti")
        merged = upsert_by_key(stored, merged.drop("_bucket"), keys, order_by, nullable).withColumn("_bucket", bucket)
    schema = merged.drop("_bucket").schema
    schema = T.StructType(schema.fields + [f for f in before.schema.fields if f.name not in schema.names])
    rows = merged if added is None else merged.unionByName(added, allowMissingColumns=True)
    after = _write_version(spark, root, before, rows, touched, schema)
    fresh.unpersist()
    if added is not None:
        differing.unpersist()
    return Upsert(after.version, sum(sizes.values()), after.n_rows - before.n_rows, after.n_rows)


# Destination of each kind of record, as the search index names it.
def collection_name(kind: str, account) -> F.Column:
    """Collection of a record: per account for timelines and favorites, shared for profiles."""
    if kind == "timeline":
        return F.format_string("%s-time-line/%s-time-line", account, account)
    if kind == "favorites":
        return F.format_string("%s-favorites/%s-favorites-type", account, account)
    if kind == "profile":
        return F.lit("users-extract/users-extract-type")
    raise ValueError(f"unknown record kind: {kind}")


def publish_score_report(rows: DataFrame, target: str, as_ofs: list[str]) -> None:
    """Upsert report rows on ``(account, run_date)`` and commit a new version of the report.

    ``as_ofs`` names the runs that ``rows`` hold in full (their column ``as_of``):
    whatever those runs wrote before is replaced, also if they now give no rows.
    Rows of other runs stay, even those of another time on the same date. A date
    lies in one bucket, so a run rewrites its own dates and few others.
    """
    upsert_store(rows.sparkSession, target, rows, ["account", "run_date"], [], ["run_date"], F.col("as_of").isin(as_ofs), buckets=64)


def read_score_report(spark: SparkSession, target: str) -> DataFrame:
    """The latest committed report; without one it is an error."""
    report = read_store(spark, target)
    if report is None:
        raise FileNotFoundError(f"no score report under {target}")
    return report


def write_account_dumps(df: DataFrame, root: str) -> None:
    """JSON Lines, one folder per account; re-export replaces only the accounts written.

    A ``rebalance`` on ``account`` lets adaptive execution pack small accounts
    into shared tasks and split a very large account over several, so each
    folder gets few files and no task writes a third of the data.
    """
    (df.hint("rebalance", "account").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("account").json(root))


def read_account_dumps(spark: SparkSession, root: str, schema) -> DataFrame:
    """Read an export back; ``schema`` must declare ``account`` a string so ``'007'`` stays text.

    Spark lists the folders in up to 10,000 tasks, one for each account. A few for each core
    do the same without the cost of starting so many.
    """
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(usual), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.schema(schema).json(root)
    finally:
        spark.conf.set(LISTING_TASKS, usual)
