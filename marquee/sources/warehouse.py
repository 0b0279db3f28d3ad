"""A parquet warehouse with insert-only dimensions and restartable loads.

Each table is a folder; a load writes its rows below ``<table>/run=<run_id>/``
and becomes visible only when its commit marker ``_runs/<run_id>`` exists.
Readers see committed runs only (partition pruning on ``run``).  A load
writes its dimensions, then its facts, validates the star it would publish,
and commits; a stop at any point followed by a restart with the same
``run_id`` rewrites the same partitions and gives the same tables as one
clean run.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.plans.schema import DIMENSION_TABLES, STAR_SCHEMAS, STAR_TABLES
from marquee.plans.star import Star, assert_load_valid, empty_star, load_summary, star_increment
from marquee.session import COMPRESSION, list_folders, make_marker, path_exists

_EMPTY_RUN = "empty"


def run_concurrently(fn, items) -> list:
    """Run independent Spark actions from several threads (jobs share the cluster)."""
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(8, len(items))) as pool:
        return list(pool.map(fn, items))


class Warehouse:
    """Tables under one root folder, written by committed runs."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas or STAR_SCHEMAS)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def create_tables(self, names=None) -> None:
        """Create each absent table as an empty run; existing data is kept."""
        absent = [n for n in (names or self.schemas) if not self.exists(n)]

        def create(name):
            empty = self.spark.createDataFrame([], self.schemas[name])
            empty.coalesce(1).write.mode("overwrite").parquet(f"{self.path(name)}/run={_EMPTY_RUN}")

        run_concurrently(create, absent)

    def _markers(self) -> list[tuple[int, str, tuple[str, ...]]]:
        """Committed runs in commit order: (sequence, run_id, tables it replaces)."""
        found = []
        for folder in list_folders(self.spark, f"{self.root}/_runs"):
            seq, run_id, replaces = folder.split("__", 2)
            found.append((int(seq), run_id, tuple(t for t in replaces.split("+") if t and t != "-")))
        return sorted(found)

    def committed_runs(self) -> list[str]:
        return [r for _, r, _ in self._markers()]

    def is_committed(self, run_id: str) -> bool:
        return run_id in self.committed_runs()

    def commit(self, run_id: str, replaces=()) -> None:
        """Make a run visible; with ``replaces`` its rows supersede all earlier
        rows of those tables (a new version of the table)."""
        self.commit_in_order([run_id], replaces)

    def commit_in_order(self, run_ids, replaces=()) -> None:
        """Commit several runs, in the given order (already committed ones are skipped)."""
        markers = self._markers()
        done = {r for _, r, _ in markers}
        seq = len(markers)
        tag = "+".join(replaces) or "-"
        for run_id in run_ids:
            if run_id in done:
                continue
            seq += 1
            make_marker(self.spark, f"{self.root}/_runs/{seq:08d}__{run_id}__{tag}")

    def visible_runs(self, name: str, exclude: Collection[str] = (), until: str | None = None) -> list[str]:
        """Runs whose rows make up the current version of a table, or what it would be without some runs.

        With ``until`` it is the version that this run committed.
        """
        runs = [_EMPTY_RUN]
        for _, run_id, replaces in self._markers():
            if run_id not in exclude:
                if name in replaces:
                    runs = []
                runs.append(run_id)
            if run_id == until:
                return runs
        if until is not None:
            raise ValueError(f"run {until!r} is not committed")
        return runs

    def _typed(self, df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schemas[name].fields])

    def read(self, name: str, exclude: Collection[str] = (), until: str | None = None) -> DataFrame:
        """The committed rows of a table, in its schema; with ``until`` as that run left them."""
        runs = self.visible_runs(name, exclude, until)
        df = self.spark.read.parquet(self.path(name)).where(F.col("run").isin(runs))
        return self._typed(df, name)

    def read_runs(self, name: str, runs) -> DataFrame:
        """The rows several runs wrote to a table, committed or not."""
        return self._typed(self.spark.read.parquet(self.path(name)).where(F.col("run").isin(list(runs))), name)

    def read_run(self, name: str, run_id: str) -> DataFrame:
        """The rows one run wrote to a table, committed or not."""
        return self._typed(self.spark.read.parquet(f"{self.path(name)}/run={run_id}"), name)

    def append(self, name: str, df: DataFrame, run_id: str) -> DataFrame:
        """Write one run's rows of a table (replacing that run's earlier attempt)."""
        self._typed(df, name).write.mode("overwrite").parquet(f"{self.path(name)}/run={run_id}", compression=COMPRESSION)
        return self.read_run(name, run_id)

    def append_runs(self, name: str, df: DataFrame, run_col: str) -> None:
        """Write rows of several runs at once, one partition per value of ``run_col``.

        Only the runs present in ``df`` are replaced, so a repeated write of
        the same runs is idempotent.
        """
        cols = self.schemas[name].fieldNames()
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schemas[name].fields],
                          F.col(run_col).alias("run"))
        (typed.select(*cols, "run").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(self.path(name), compression=COMPRESSION))

    def star(self, without_facts_of: Collection[str] = ()) -> Star:
        """The current star, or what it would be without the facts of some runs."""
        if not self.committed_runs():
            return empty_star(self.spark)
        return Star({**{t: self.read(t) for t in DIMENSION_TABLES},
                     "fact_movies": self.read("fact_movies", without_facts_of)})

    def star_at(self, run_id: str) -> Star:
        """The star as a committed run left it."""
        return Star({t: self.read(t, until=run_id) for t in STAR_TABLES})


@dataclass
class LoadResult:
    star: Star
    summary: DataFrame
    constraints: DataFrame | None


def load_star(warehouse: Warehouse, rows: DataFrame, run_id: str,
              order_col: str = "src_row") -> LoadResult:
    """Load ``rows`` into the star warehouse as run ``run_id``.

    Creates the tables if absent, writes the run's new dimension members,
    then its facts, validates the star it would publish (stopping on any
    violation, with nothing committed), and commits.  Re-running a
    committed run changes nothing; one that stopped or failed starts anew from
    the warehouse as it is then.
    """
    spark = warehouse.spark
    warehouse.create_tables(STAR_TABLES)
    constraints = None
    if not warehouse.is_committed(run_id):
        existing = warehouse.star()

        def write_dimensions(added):
            written = run_concurrently(lambda t: warehouse.append(t, added[t], run_id), DIMENSION_TABLES)
            return dict(zip(DIMENSION_TABLES, written))

        added = star_increment(rows, existing, order_col, write_dimensions=write_dimensions)
        warehouse.append("fact_movies", added["fact_movies"], run_id)
        staged = {t: warehouse.read_run(t, run_id) for t in STAR_TABLES}
        counts = dict(zip(STAR_TABLES, run_concurrently(lambda t: staged[t].count(), STAR_TABLES)))
        sizes = {t: existing.rows(t) + counts[t] for t in STAR_TABLES}
        dimensions = {t: existing[t].unionByName(staged[t]) for t in DIMENSION_TABLES}
        constraints = assert_load_valid(existing, dimensions, staged["fact_movies"])
        warehouse.commit(run_id)
        published = Star(warehouse.star().tables, sizes=sizes)
        inserted = counts["fact_movies"]
    else:
        published = warehouse.star()
        inserted = warehouse.read_run("fact_movies", run_id).count()
    summary = load_summary(rows.count(), published, inserted, spark)
    return LoadResult(published, summary, constraints)
