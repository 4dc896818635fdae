"""Build the project's views and tables in a target."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame

from tallyveil.errors import MissingRelationError, SourceError, UnknownModelError
from tallyveil.masking.declared import declared_tags
from tallyveil.models.project import (
    EPHEMERAL,
    MATERIALIZATIONS,
    MODELS,
    TABLE,
    VIEW,
    Model,
    StoredModels,
)
from tallyveil.plans.journal import BuildEntry, read_last_build, record_build
from tallyveil.session import map_concurrently
from tallyveil.sources.tables import Sources
from tallyveil.storage.annotations import Tag
from tallyveil.storage.target import Target


@dataclass(frozen=True)
class BuildResult:
    """Names of the tables that a build wrote and those it reused from an interrupted run."""

    written: Sequence[str]
    reused: Sequence[str]


def build(
    sources: Sources,
    target: Target,
    select: Collection[str] | None = None,
    models: Sequence[Model] = MODELS,
    *,
    materializations: Mapping[str, str] | None = None,
    declarations: DataFrame | None = None,
    computed: Mapping[str, DataFrame] | None = None,
) -> BuildResult:
    """Build the selected models (all by default) in dependency order.

    Unselected inputs are read as currently stored; only selected models are modified. Unknown
    names and missing inputs are rejected before anything is written.

    ``materializations`` overrides a model's default materialization with view, table or ephemeral.
    If ``declarations`` is given, with the schema of ``model_columns``, each model gets exactly the
    tags declared for it there. ``computed`` holds ephemeral models precomputed by the caller.
    """
    model_names = [model.name for model in models]
    selected = model_names if select is None else list(select)
    overrides = dict(materializations or {})
    if unknown := sorted({*selected, *overrides} - set(model_names)):
        raise UnknownModelError(
            f"unknown models {unknown}; the project has {model_names}"
        )
    if unknown := sorted(set(overrides.values()) - set(MATERIALIZATIONS)):
        raise UnknownModelError(
            f"unknown materializations {unknown}; there are {MATERIALIZATIONS}"
        )

    prev_overrides = (
        last_build.materializations if (last_build := read_last_build(target)) else {}
    )
    entry = BuildEntry(
        uuid4().hex,
        selected,
        location=sources.location,
        materializations={
            name: prev_overrides[name] for name in prev_overrides.keys() - set(selected)
        }
        | overrides,
        tags={} if declarations is None else declared_tags(declarations, selected),
    )
    entry = replace(
        entry, fingerprints=_compute_input_fingerprints(sources, target, entry, models)
    )
    record_build(target, entry)
    return _run_build(sources, target, entry, models, computed or {})


def resume(
    sources: Sources, target: Target, models: Sequence[Model] = MODELS
) -> BuildResult:
    """Resume the target's last build, reusing the tables it already completed.

    If a source or stored input has changed since, those tables are stale and the build restarts.
    """
    entry = read_last_build(target)
    if entry is None:
        raise MissingRelationError(f"target {target.name} has no build to resume")
    fingerprints = _compute_input_fingerprints(sources, target, entry, models)
    if fingerprints != entry.fingerprints:
        entry = replace(
            entry,
            build_id=uuid4().hex,
            location=sources.location,
            fingerprints=fingerprints,
        )
        record_build(target, entry)
    return _run_build(sources, target, entry, models, {})


def get_built_models(target: Target) -> StoredModels:
    """Return the target's models with the materializations recorded by its last build."""
    entry = read_last_build(target)
    if entry is None or not entry.materializations:
        return StoredModels(target)
    return StoredModels(
        target, _configure_models(MODELS, entry), Sources(target.spark, entry.location)
    )


def _configure_models(models: Sequence[Model], entry: BuildEntry) -> list[Model]:
    def configure(model: Model) -> Model:
        if model.name in entry.tags:
            tags = {column: Tag(*tag) for column, tag in entry.tags[model.name].items()}
            model = replace(
                model, annotations=replace(model.annotations, tags=tags, all_tags=True)
            )
        materialization = entry.materializations.get(model.name, model.materialization)
        return replace(model, materialization=materialization)

    return [configure(model) for model in models]


def _run_build(
    sources: Sources,
    target: Target,
    entry: BuildEntry,
    models: Sequence[Model],
    computed: Mapping[str, DataFrame],
) -> BuildResult:
    stored_models = StoredModels(target, _configure_models(models, entry), sources)
    stored_models.update(computed)
    selected = [
        model for model in stored_models.models.values() if model.name in entry.selected
    ]
    tables = [model.relation for model in selected if model.materialization == TABLE]
    reused = [
        name
        for name in tables
        if target.properties(name).get("build_id") == entry.build_id
    ]

    def build_model(model: Model) -> None:
        if model.materialization == VIEW:
            target.publish_view(
                model.relation, stored_models.query(model), model.annotations
            )
        elif model.materialization == TABLE and model.relation not in reused:
            model.write(target, stored_models, build_id=entry.build_id)

    staging_models = [
        model for model in selected if set(model.inputs) <= set(sources.tables)
    ]
    downstream_models = [model for model in selected if model not in staging_models]
    if any(model.materialization == VIEW for model in downstream_models):
        target.attach()
    map_concurrently(target.spark, build_model, staging_models)
    for model in downstream_models:
        build_model(model)
    for model in reversed(selected):
        if model.materialization == EPHEMERAL and target.has(model.relation):
            _drop_if_unreferenced(target, model.relation)
    return BuildResult([name for name in tables if name not in reused], reused)


def _drop_if_unreferenced(target: Target, relation: str) -> None:
    queries = (target.version(name).query for name in target.relations())
    if not any(relation in target.named_in(query) for query in queries):
        target.withdraw(relation)


def _compute_input_fingerprints(
    sources: Sources, target: Target, entry: BuildEntry, models: Sequence[Model]
) -> dict[str, str]:
    """Fingerprint each source and stored relation the build reads, directly or through views."""
    models_by_name = {model.name: model for model in _configure_models(models, entry)}
    required = set(entry.selected)
    for model in reversed(models_by_name.values()):
        if (
            model.name in entry.selected
            or model.name in required
            and model.materialization != TABLE
        ):
            required.update(model.inputs)
    source_names = sorted(required & set(sources.tables))
    upstream = [
        models_by_name[name]
        for name in required - set(entry.selected)
        if name in models_by_name
    ]
    stored_relations = [
        *(model.relation for model in upstream if model.materialization != EPHEMERAL),
        *(required - set(models_by_name) - set(source_names)),
    ]
    if missing := sorted(name for name in stored_relations if not target.has(name)):
        raise MissingRelationError(f"build {missing} in target {target.name} first")

    sources.require(*source_names)
    queries = {name: target.version(name).query for name in stored_relations}
    for model in upstream:
        for name in set(model.inputs) & set(source_names):
            if (query := queries.get(model.relation)) and sources.query(
                name
            ) not in query:
                raise SourceError(
                    f"{model.name} does not read {sources.path(name)}; select it too"
                )
    input_relations = {
        *stored_relations,
        *(name for query in queries.values() for name in target.named_in(query)),
    }
    return {sources.path(name): sources.fingerprint(name) for name in source_names} | {
        target.qualified(name): str(target.version(name).number)
        for name in input_relations
    }
