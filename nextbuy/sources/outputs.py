"""Versioned outputs that are replaced atomically.

An output is a directory of numbered versions: ``v000001``, ``v000002`` and so on. A version is published once its
marker file exists, and readers use the latest published version. As a result, an interrupted job leaves the previous
version current, a job can read the table it is replacing, and nothing is ever deleted or overwritten.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nextbuy.scratch import new_scratch_dir
from nextbuy.settings import ALL_LANGUAGES
from nextbuy.sources.files import exists, list_dir, read_text, require_path, write_text

PUBLISHED_MARKER = "_PUBLISHED"

_SCHEMA_FILE = "_schema.json"
_BUILD_CONFIG_FILE = "_recipe.json"
_VERSION_PATTERN = re.compile(r"v[0-9]{6,}")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new output path in the shared scratch directory."""
    return str(out_dir) if out_dir else new_scratch_dir(spark, "outputs")


def get_language_dir(out_dir: str, lang: str) -> str:
    """Return the output directory for a language. ``lang`` is escaped to a unique, path-safe name."""
    escaped_lang = re.sub("[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", lang)
    return out_dir if lang == ALL_LANGUAGES else f"{out_dir}/lang-{escaped_lang}"


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return sorted(
        filter(_VERSION_PATTERN.fullmatch, list_dir(spark, path)),
        key=lambda name: int(name[1:]),
    )


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of an output's latest published version, or None if there is none."""
    version_dirs = (f"{path}/{name}" for name in reversed(_list_versions(spark, path)))
    return next(
        (
            version_dir
            for version_dir in version_dirs
            if exists(spark, f"{version_dir}/{PUBLISHED_MARKER}")
        ),
        None,
    )


def require_version(spark: SparkSession, path: str) -> str:
    """Like ``current_version``, but raise if there is no published version."""
    version_dir = current_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(
            f"Nothing complete is stored at {path}; run the step that builds it first."
        )
    return version_dir


def is_fresh(spark: SparkSession, path: str, recipe: str = "") -> bool:
    """Return whether an output is published and its build config matches ``recipe``, if one is given."""
    version_dir = current_version(spark, path)
    if version_dir is None or not recipe:
        return version_dir is not None
    return (
        exists(spark, f"{version_dir}/{_BUILD_CONFIG_FILE}")
        and read_text(spark, f"{version_dir}/{_BUILD_CONFIG_FILE}") == recipe
    )


@contextmanager
def new_version(spark: SparkSession, path: str, recipe: str = "") -> Iterator[str]:
    """Yield a new version directory to write to, and publish it if the context exits without an error.

    ``recipe`` is the build config: any string describing the version's inputs, which ``is_fresh`` compares later.
    """
    versions = _list_versions(spark, path)
    version_dir = f"{path}/v{int(versions[-1][1:]) + 1 if versions else 1:06d}"
    yield version_dir
    if recipe:
        write_text(spark, f"{version_dir}/{_BUILD_CONFIG_FILE}", recipe)
    write_text(spark, f"{version_dir}/{PUBLISHED_MARKER}", "")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet with a sidecar schema file, so that even an empty table can be read back.

    ``partition_by`` must name non-null string columns. The data isn't repartitioned by them, as they may be skewed.
    """
    df.write.partitionBy(*partition_by).parquet(path)
    metadata = {"schema": df.schema.jsonValue(), "partition_by": list(partition_by)}
    write_text(df.sparkSession, f"{path}/{_SCHEMA_FILE}", json.dumps(metadata))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_parquet``, preserving the original column order."""
    metadata = json.loads(read_text(spark, f"{path}/{_SCHEMA_FILE}"))
    schema = StructType.fromJson(metadata["schema"])
    df = spark.read.schema(schema).parquet(path)
    # Spark writes empty-string partition values to the null partition.
    return (
        df.fillna("", metadata["partition_by"]).select(*schema.names)
        if metadata["partition_by"]
        else df
    )


def store(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), recipe: str = ""
) -> DataFrame:
    """Publish ``df`` as a new version of the table at ``path`` and return it, read back from storage."""
    with new_version(df.sparkSession, path, recipe) as version_dir:
        write_parquet(df, version_dir, partition_by)
    return read_parquet(df.sparkSession, version_dir)


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a versioned table."""
    return read_parquet(spark, require_version(spark, path))


def read_table(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read a user-supplied table, either versioned or plain Parquet. ``description`` is used in the error message."""
    return (
        load(spark, path)
        if _list_versions(spark, require_path(spark, path, description))
        else spark.read.parquet(path)
    )


def materialize(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    path: str,
    force: bool = False,
    partition_by: Sequence[str] = (),
    recipe: str = "",
) -> DataFrame:
    """Load the table at ``path``, building it first if forced, missing, incomplete or built with another ``recipe``."""
    if not force and is_fresh(spark, path, recipe):
        return load(spark, path)
    return store(build(), path, partition_by, recipe)


@dataclass(frozen=True)
class Workspace:
    """A directory holding the outputs of a job's named steps. Completed steps are skipped unless ``force`` is set."""

    spark: SparkSession
    folder: str
    force: bool = False

    def path(self, name: str) -> str:
        """Return a step's output path."""
        return f"{self.folder}/{name}"

    def load(self, name: str) -> DataFrame:
        """Load a step's output table. Raise if the step hasn't completed."""
        return load(self.spark, self.path(name))

    def _recipe(self, after: Sequence[str], options: Mapping[str, object]) -> str:
        upstream_versions = {
            name: require_version(self.spark, self.path(name)).rpartition("/")[2]
            for name in after
        }
        return (
            json.dumps({"after": upstream_versions, "options": options}, sort_keys=True)
            if after or options
            else ""
        )

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        after: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        **options,
    ) -> DataFrame:
        """Materialize a step, rebuilding it if an upstream step in ``after`` was rebuilt or its ``options`` changed."""
        return materialize(
            self.spark,
            build,
            self.path(name),
            self.force,
            partition_by,
            self._recipe(after, options),
        )

    def publish(
        self,
        name: str,
        write: Callable[[str, str], object],
        after: Sequence[str] = (),
        **options,
    ) -> None:
        """Like ``table``, but for a step that publishes a custom format via ``write(path, recipe)``."""
        recipe = self._recipe(after, options)
        if self.force or not is_fresh(self.spark, self.path(name), recipe):
            write(self.path(name), recipe)
