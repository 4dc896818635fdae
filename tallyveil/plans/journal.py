"""Persistent journal of started builds, used to resume an interrupted build."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from tallyveil.storage.files import RecordLog
from tallyveil.storage.target import Target


@dataclass(frozen=True)
class BuildEntry:
    """The selected models and inputs of a build. Completed tables record its ``build_id``.

    ``materializations`` lists every model in the target with a non-default materialization.
    ``tags`` holds the declared (name, value) of each tagged column, keyed by model.
    """

    build_id: str
    selected: Sequence[str]
    fingerprints: Mapping[str, str] = field(default_factory=dict)
    location: str = ""
    materializations: Mapping[str, str] = field(default_factory=dict)
    tags: Mapping[str, Mapping[str, Sequence[str]]] = field(default_factory=dict)


def record_build(target: Target, entry: BuildEntry) -> None:
    _journal_folder(target).append(json.dumps(asdict(entry), indent=1))


def read_last_build(target: Target) -> BuildEntry | None:
    entry_json = _journal_folder(target).newest()
    return BuildEntry(**json.loads(entry_json)) if entry_json else None


def _journal_folder(target: Target) -> RecordLog:
    return RecordLog(target.files, f"{target.folder}/_builds")
