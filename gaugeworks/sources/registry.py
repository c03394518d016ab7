"""Schema registry that tracks the published schema versions of each topic."""

from __future__ import annotations

import json
from collections.abc import Mapping

from gaugeworks.functions.avro_schema import SchemaError, can_read
from gaugeworks.sources.inputs import literal_table, read_table
from gaugeworks.sources.schemas import SCHEMA_REGISTRY
from gaugeworks.sources.workspace import Workspace


def register_schemas(
    workspace: Workspace, topic: str, schemas_by_id: Mapping[int, str]
) -> None:
    """Register schema versions in the workspace's ``schema_registry`` table for consumers.

    Each must be backward and forward compatible with the topic's previous version, so that
    producers and consumers can be upgraded in any order. Already registered versions are skipped.
    """
    table = workspace.files("schema_registry")
    subject = f"{topic}-value"
    versions, registered_by_id = [], {}
    if table.exists():
        registry_df = read_table(
            workspace.spark, workspace.folder.path, "schema_registry"
        )
        predicate = (registry_df.subject == subject) | registry_df.schema_id.isin(
            list(schemas_by_id)
        )
        for row in registry_df.filter(predicate).orderBy("schema_version").collect():
            registered_by_id[row.schema_id] = row.schema_text
            if row.subject == subject:
                versions.append(row.schema_text)

    new_rows = []
    for schema_id, schema_text in schemas_by_id.items():
        if schema_id in registered_by_id:
            if json.loads(registered_by_id[schema_id]) != json.loads(schema_text):
                raise SchemaError(f"schema id {schema_id} already names another schema")
            continue
        schema_pairs = (
            [(schema_text, versions[-1]), (versions[-1], schema_text)]
            if versions
            else []
        )
        if not all(
            can_read(workspace.spark, reader, writer) for reader, writer in schema_pairs
        ):
            raise SchemaError(
                f"schema {schema_id} is not compatible both ways with {subject}"
            )
        versions.append(schema_text)
        new_rows.append((schema_id, subject, len(versions), schema_text))
    if new_rows:
        table.write(literal_table(workspace.spark, new_rows, SCHEMA_REGISTRY))
