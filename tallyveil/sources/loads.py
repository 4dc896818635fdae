"""Split a source into batches by load time."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, unix_millis

from tallyveil.functions.dates import timestamp_ntz_literal
from tallyveil.functions.text import literal
from tallyveil.operators.frames import union_all
from tallyveil.sources.tables import LOADED_AT, Sources

LOAD_DATE = "load_date"


class SourceFile(NamedTuple):
    """A source data file. Its ``stamp`` (size and modification time) changes on overwrite."""

    source: str
    path: str
    stamp: str


def source_files(sources: Sources, names: Collection[str]) -> set[SourceFile]:
    """List the data files of the named sources without reading their contents."""
    stamp = concat_ws(":", "length", unix_millis("modificationTime"))
    listing_dfs = []
    for name in names:
        uris = sources.scan(name).inputFiles()
        if escaped_paths := [
            re.sub(r"([\\*?{}\[\]])", r"\\\1", unquote(uri)) for uri in uris
        ]:
            files_df = sources.spark.read.format("binaryFile").load(escaped_paths)
            columns = lit(name), "_metadata.file_path", stamp
            listing_dfs.append(files_df.select(*columns).toDF(*SourceFile._fields))
    return (
        {SourceFile(*row) for row in union_all(listing_dfs).collect()}
        if listing_dfs
        else set()
    )


def filter_by_load_time(
    df: DataFrame, since: str | None, until: str | None
) -> DataFrame:
    """Return rows loaded at or after ``since`` and before ``until``; ``None`` means unbounded."""
    if since is not None:
        df = df.filter(col(LOADED_AT) >= timestamp_ntz_literal(since))
    if until is not None:
        df = df.filter(col(LOADED_AT) < timestamp_ntz_literal(until))
    return df


def read_loads(
    sources: Sources,
    name: str,
    since: str | None,
    until: str | None,
    paths: Collection[str] | None = None,
) -> DataFrame:
    """Read a source filtered by load time, optionally restricted to the files in ``paths``.

    Partitions are pruned if the source is partitioned by ``load_date``. Large sources should be
    partitioned this way, since Spark cannot skip Parquet row groups on a ``timestamp_ntz`` filter.
    """
    has_load_date = LOAD_DATE in sources.scan(name).columns
    df = sources.read(name, LOAD_DATE) if has_load_date else sources.read(name)
    if paths is not None:
        df = df.filter(f"_metadata.file_path IN ({', '.join(map(literal, paths))})")
    if has_load_date:
        date_bounds = (
            timestamp_ntz_literal(bound).cast("date") if bound else col(LOAD_DATE)
            for bound in (since, until)
        )
        df = df.filter(col(LOAD_DATE).between(*date_bounds)).drop(LOAD_DATE)
    return filter_by_load_time(df, since, until)


def split_into_load_batches(df: DataFrame, cutoffs: Sequence[str]) -> list[DataFrame]:
    """Split rows into disjoint batches at the cutoffs. The first and last are open-ended."""
    bounds = [None, *sorted(cutoffs), None]
    return [filter_by_load_time(df, since, until) for since, until in pairwise(bounds)]
