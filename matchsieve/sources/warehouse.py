"""A directory of Parquet tables used to pass results between jobs.

Every write goes to a new directory and commits by creating a new table metadata file, which lists
the directories that hold the current data. Readers use the latest metadata, so they never see an
in-progress or failed write, and any write can be retried after an interruption.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct, xxhash64
from pyspark.sql.types import StructType

from matchsieve.errors import MissingTableError
from matchsieve.operators.frames import with_exprs, materialize
from matchsieve.operators.joins import is_broadcastable, split_by_key_hashes
from matchsieve.session import get_shared_dir
from matchsieve.sources.files import FileSystemClient
from matchsieve.sources.layout import (
    SEASON_START_YEAR_EXPR,
    KEY_PARTITION_COLUMN,
    SEASON_PARTITION_COLUMN,
    first_year,
    key_partition_expr,
)

_METADATA_DIR = "_descriptions"
_WRITE_ID_COLUMN = "write_id"
_TARGET_COLUMN = "target_no"


def generate_sortable_id() -> str:
    """Return a unique ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class _TableMetadata:
    # Write directory of the last full overwrite.
    version: str
    schema: dict
    # Derived partition columns (not exposed to readers), mapped to their SQL expressions.
    layout: dict[str, str]
    # Maps each partition path to the write directory that holds its current data.
    folders: dict[str, str]

    @property
    def paths(self) -> set[str]:
        return {write_dir + partition for partition, write_dir in self.folders.items()}


class Warehouse:
    """Named Parquet tables under one root directory. Supports one writer per table at a time.

    An instance deletes only directories it wrote itself, once two later commits no longer
    reference them. Use `unused_folders` to list the remaining unreferenced directories.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at `root`, or create one in the session's shared directory."""
        self.spark = spark
        self.root = str(
            root or f"{get_shared_dir(spark)}/matchsieve-{generate_sortable_id()}"
        ).rstrip("/")
        self.files = FileSystemClient(spark)
        self._own_paths: dict[str, set[str]] = {}

    def path(self, name: str) -> str:
        """Return the full path of the table or directory `name`."""
        return f"{self.root}/{name}"

    def exists(self, table: str) -> bool:
        """Return whether `table` has a committed write."""
        return bool(self._description_files(table))

    def version(self, table: str) -> str | None:
        """Return the write directory of the last full overwrite, or None if `table` is missing."""
        return self._description(table).version if self.exists(table) else None

    def read(self, table: str, seasons: Sequence[str] | None = None) -> DataFrame:
        """Read `table`, optionally filtered to `seasons` with partition pruning."""
        df = self._scan(table, self._description(table))
        if seasons:
            df = df.filter(col("season").isin(*seasons))
            if SEASON_PARTITION_COLUMN in df.columns:
                df = df.filter(
                    col(SEASON_PARTITION_COLUMN).isin(*map(first_year, seasons))
                )
        return df.drop(SEASON_PARTITION_COLUMN, KEY_PARTITION_COLUMN)

    def read_near(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read the key partitions (months or buckets) of `table` that `keys_df` maps to."""
        metadata = self._description(table)
        partition_rows = (
            keys_df.selectExpr(metadata.layout[KEY_PARTITION_COLUMN])
            .distinct()
            .collect()
        )
        return self.read_parts(table, [partition for (partition,) in partition_rows])

    def read_parts(self, table: str, key_partitions: Sequence[int]) -> DataFrame:
        """Read the given months or buckets of an upserted `table` without listing the others."""
        return self._scan(table, self._description(table), key_partitions).drop(
            SEASON_PARTITION_COLUMN, KEY_PARTITION_COLUMN
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        by_season: bool = False,
        shuffled: bool = False,
        key: Sequence[str] = (),
        add_columns: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Overwrite `table` with `df` and return the stored table.

        Set `shuffled` if every task holds rows of every output partition; the data is then
        rebalanced by partition first. `key` is required if the table will be upserted later.
        `add_columns` runs after any rebalance, so the columns it adds are not shuffled.
        """
        partition_exprs = (
            {SEASON_PARTITION_COLUMN: SEASON_START_YEAR_EXPR} if by_season else {}
        )
        if key:
            partition_exprs[KEY_PARTITION_COLUMN] = key_partition_expr(self.spark, key)
        df = with_exprs(df, partition_exprs)
        output_df = (
            _rebalance_for_write(df, list(partition_exprs))
            if partition_exprs and (shuffled or key)
            else df
        )
        if add_columns:
            output_df = with_exprs(
                add_columns(output_df.drop(*partition_exprs)), partition_exprs
            )
        write_dir, partitions = self._write(table, output_df, list(partition_exprs))
        self._publish(
            table,
            _TableMetadata(
                write_dir, output_df.schema.jsonValue(), partition_exprs, partitions
            ),
        )
        return self.read(table)

    def replace_both(
        self,
        df: DataFrame,
        condition: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite the two tables in `columns_by_table` in a single pass over `df`.

        Rows that satisfy the SQL `condition` go to the first table, and all others to the second.
        """
        staging_dir = self.path(f"_staging/{generate_sortable_id()}")
        tagged_df = with_exprs(df, {_TARGET_COLUMN: f"if({condition}, 0, 1)"})
        tagged_df.write.parquet(staging_dir, partitionBy=_TARGET_COLUMN)
        for index, (table, columns) in enumerate(columns_by_table.items()):
            write_dir = f"{_WRITE_ID_COLUMN}={generate_sortable_id()}"
            staged_path = f"{staging_dir}/{_TARGET_COLUMN}={index}"
            partitions = {"": write_dir} if self.files.exists(staged_path) else {}
            if partitions:
                self.files.move_own_folder(
                    staged_path, self.path(f"{table}/{write_dir}")
                )
                self._own_paths.setdefault(table, set()).add(write_dir)
            schema = df.select(*columns).schema.jsonValue()
            self._publish(table, _TableMetadata(write_dir, schema, {}, partitions))
        self.files.remove_own_folder(staging_dir)

    def replace_parts(self, table: str, df: DataFrame, *partition_cols: str) -> None:
        """Write `df` to `table` by `partition_cols`, overwriting only the partitions in `df`."""
        write_dir, partitions = self._write(
            table, _rebalance_for_write(df, partition_cols), partition_cols
        )
        initial_metadata = _TableMetadata(write_dir, df.schema.jsonValue(), {}, {})
        metadata = self._description(table) if self.exists(table) else initial_metadata
        self._publish(table, replace(metadata, folders=metadata.folders | partitions))

    def upsert(self, table: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert `df`, replacing all existing rows with a matching `key` (null-safe equality).

        Reads only the months or buckets of the incoming keys, and rewrites only the partitions that
        gain or lose a row, once each. `df` is read twice, so it should be checkpointed.
        """
        if not self.exists(table):
            self.replace(table, df, by_season="season" in df.columns, key=key)
            return
        metadata = self._description(table)
        partition_cols = list(metadata.layout)
        df = with_exprs(df, metadata.layout)
        keys_df = materialize(
            df.select(struct(*key).alias("_key"), *partition_cols).distinct()
        )
        affected_partitions = set(keys_df.select(partition_cols).distinct().collect())
        if not affected_partitions:
            return

        existing_df = self._scan(
            table,
            metadata,
            [partition[KEY_PARTITION_COLUMN] for partition in affected_partitions],
        )
        keys_df = keys_df.select("_key")
        join_condition = struct(*key) == col("_key")
        if can_broadcast := is_broadcastable(keys_df):
            keys_df = broadcast(keys_df)
        if SEASON_PARTITION_COLUMN in partition_cols and "season" not in key:
            matched_df = existing_df.join(keys_df, join_condition, "left_semi")
            affected_partitions |= set(
                matched_df.select(partition_cols).distinct().collect()
            )
        affected_paths = {
            "".join(f"/{column}={partition[column]}" for column in partition_cols)
            for partition in affected_partitions
        }
        old_partitions = {
            path: write_dir
            for path, write_dir in metadata.folders.items()
            if path in affected_paths
        }

        retained_df = self._scan(
            table, replace(metadata, version="", folders=old_partitions)
        )
        if can_broadcast:
            retained_df = retained_df.join(keys_df, join_condition, "left_anti")
        else:
            # Prefilter by key hash so that only rows that might match are shuffled for the join.
            cast_key = col("_key").try_cast(retained_df.select(*key).schema)
            candidates_df, retained_df = split_by_key_hashes(
                retained_df, key, keys_df.select(xxhash64(cast_key).alias("hash"))
            )
            unmatched_df = candidates_df.join(keys_df, join_condition, "left_anti")
            df = unmatched_df.unionByName(df, allowMissingColumns=True)
        merged_df = retained_df.unionByName(
            _rebalance_for_write(df, partition_cols), allowMissingColumns=True
        )
        _, new_partitions = self._write(
            table, merged_df.select(existing_df.columns), partition_cols
        )
        unchanged_partitions = {
            path: write_dir
            for path, write_dir in metadata.folders.items()
            if path not in old_partitions
        }
        self._publish(
            table, replace(metadata, folders=unchanged_partitions | new_partitions)
        )

    def unused_folders(self, table: str) -> list[str]:
        """List the unreferenced directories of `table`, for a retention job to delete."""
        metadata, unused_paths = self._description(table), []
        depth = max((partition.count("/") for partition in metadata.folders), default=0)
        for write_dir in self._subfolders(self.path(table), 1):
            if write_dir[1:] in metadata.folders.values():
                partition_paths = (
                    write_dir + partition
                    for partition in self._subfolders(
                        self.path(table) + write_dir, depth
                    )
                )
                unused_paths += [
                    path for path in partition_paths if path[1:] not in metadata.paths
                ]
            else:
                unused_paths.append(write_dir)
        return [self.path(table) + path for path in unused_paths]

    def _write(
        self, table: str, df: DataFrame, partition_cols: Sequence[str]
    ) -> tuple[str, dict]:
        """Write `df` to a new, uncommitted directory and return its name and partition mapping."""
        write_dir = f"{_WRITE_ID_COLUMN}={generate_sortable_id()}"
        path = self.path(f"{table}/{write_dir}")
        df.write.option("partitionOverwriteMode", "static").parquet(
            path, partitionBy=[*partition_cols]
        )
        partitions = self._subfolders(path, len(partition_cols))
        self._own_paths.setdefault(table, set()).update(
            [write_dir], (write_dir + partition for partition in partitions)
        )
        return write_dir, dict.fromkeys(partitions, write_dir)

    def _publish(self, table: str, metadata: _TableMetadata) -> None:
        metadata_files = self._description_files(table)
        retained_snapshots = (
            [metadata, self._description(table)] if metadata_files else [metadata]
        )
        commit_number = (
            int(metadata_files[-1].removesuffix(".json")) + 1 if metadata_files else 0
        )
        metadata_path = self.path(f"{table}/{_METADATA_DIR}/{commit_number:012d}.json")
        self.files.create_text(metadata_path, json.dumps(asdict(metadata)))

        # Keep the previous snapshot: readers that started before this commit may still be using it.
        owned_paths = self._own_paths.setdefault(table, set())
        referenced_paths = {
            path
            for snapshot in retained_snapshots
            for path in (*snapshot.paths, *snapshot.folders.values())
        }
        for path in (
            owned_paths
            - referenced_paths
            - {f"{_METADATA_DIR}/{name}" for name in metadata_files[-1:]}
        ):
            self.files.remove_own_folder(self.path(f"{table}/{path}"))
            owned_paths.remove(path)
        owned_paths.add(metadata_path.removeprefix(self.path(f"{table}/")))

    def _scan(
        self,
        table: str,
        metadata: _TableMetadata,
        key_partitions: Sequence[int] | None = None,
    ) -> DataFrame:
        paths = metadata.paths
        if key_partitions is not None:
            suffixes = tuple(
                f"/{KEY_PARTITION_COLUMN}={partition}" for partition in key_partitions
            )
            paths = {path for path in paths if path.endswith(suffixes)}
        elif set(metadata.folders.values()) == {metadata.version}:
            paths = {metadata.version}
        schema = StructType.fromJson(metadata.schema).toNullable()
        reader = self.spark.read.schema(schema).option("basePath", self.path(table))
        full_paths = (self.path(f"{table}/{path}") for path in sorted(paths))
        return reader.parquet(*full_paths).drop(_WRITE_ID_COLUMN)

    def _subfolders(self, path: str, depth: int) -> list[str]:
        """List the partition directories `depth` levels below `path`, formatted as `/a=1/b=2`."""
        partitions = [""]
        for _ in range(depth):
            listings = (
                (parent, self.files.names(path + parent)) for parent in partitions
            )
            partitions = [
                f"{parent}/{name}"
                for parent, names in listings
                for name in names
                if "=" in name
            ]
        return partitions

    def _description_files(self, table: str) -> list[str]:
        names = self.files.names(self.path(f"{table}/{_METADATA_DIR}"))
        return [name for name in names if name.endswith(".json")]

    def _description(self, table: str) -> _TableMetadata:
        metadata_files = self._description_files(table)
        if not metadata_files:
            raise MissingTableError(
                f"Table {table} not found in the warehouse at {self.root}"
            )
        metadata_json = self.files.read_text(
            self.path(f"{table}/{_METADATA_DIR}/{metadata_files[-1]}")
        )
        return _TableMetadata(**json.loads(metadata_json))


def _rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance `df` by `partition_cols` so tasks don't write a small file to every partition.

    Adaptive query execution splits a large partition across as many tasks as needed.
    """
    return df.hint("rebalance", *partition_cols)
