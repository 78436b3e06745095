"""Validate input paths before processing starts."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from cellfolio.storage.files import Location

Paths = str | Sequence[str]


class InputError(ValueError):
    """An input is missing, lacks a required column, or is incompatible with an earlier run."""


def as_list(paths: Paths) -> list[str]:
    """Convert a single path or a sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def resolve_input_paths(
    spark: SparkSession, paths: Paths, source_name: str
) -> list[str]:
    """Return the given files, directories or globs as a list; fail if any has no matches."""
    paths = as_list(paths)
    if not paths:
        raise InputError(f"{source_name}: no input location was given")
    for path in paths:
        if not Location(spark, path).matches_anything():
            raise InputError(f"{source_name}: nothing found at {path}")
    return paths
