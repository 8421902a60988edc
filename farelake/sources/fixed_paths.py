"""Publish exports for external tools at paths that stay the same across refreshes.

A refresh stages all exports under `_drafts` first, so a failed write leaves the previous exports
intact. Each export is then swapped in with two renames, between which its path briefly does not
exist. The previous version is archived under `_replaced` for a retention job to expire.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrameWriter, SparkSession

from farelake.session import map_concurrently
from farelake.sources.lease import only_active_run
from farelake.sources.store import Store


def publish_at_fixed_paths(
    spark: SparkSession, folder: str, writers: Mapping[str, DataFrameWriter]
) -> dict[str, str]:
    """Replace `<folder>/<name>` with each writer's output and return the paths by name.

    Raises `AlreadyRunning` if another refresh holds the lease. An interrupted run is safe to retry.
    """
    store = Store(spark, folder)
    fs = store.files
    paths = {name: f"{store.root}/{name}" for name in writers}
    with only_active_run(store):
        staging_dir = fs.new_folder(f"{store.root}/_drafts", "refresh")
        archive_dir = fs.new_folder(f"{store.root}/_replaced", "refresh")
        try:
            map_concurrently(
                spark, lambda name: writers[name].save(f"{staging_dir}/{name}"), writers
            )
            for name, path in paths.items():
                if fs.exists(path):
                    fs.make_folder(archive_dir)
                    fs.move(path, f"{archive_dir}/{name}")
                fs.move(f"{staging_dir}/{name}", path)
        finally:
            fs.remove_own([staging_dir])
    return paths
