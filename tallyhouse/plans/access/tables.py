"""Schema of the log of role and privilege statements."""

from __future__ import annotations

from pyspark.sql.types import ArrayType

from tallyhouse.schema import BIGINT, BOOLEAN, TEXT, TIMESTAMP, Field, Table

# `seq` orders the statements, and rows with the same `seq` are duplicates. The actions are:
#   create_role, alter_role       set `is_superuser` for `role_name`; null leaves it unchanged
#   grant_role, revoke_role       add `role_name` to `granted_role` or remove it
#   create_object, alter_owner    make `role_name` the owner of the object
#   grant, revoke                 add or remove `privileges` for `role_name` on the object; `*` means the whole schema
ACCESS_LOG = Table(
    "access_log",
    [
        Field("seq", BIGINT, required=True),
        Field("logged_at", TIMESTAMP, required=True),
        Field("action", TEXT, required=True),
        Field("role_name", TEXT, required=True),
        Field("granted_role", TEXT),
        Field("schema_name", TEXT),
        Field("object_name", TEXT),
        Field("privileges", ArrayType(TEXT)),
        Field("is_superuser", BOOLEAN),
    ],
)

# The privileges that `ALL` expands to on a table or view.
PRIVILEGES = (
    "SELECT",
    "INSERT",
    "UPDATE",
    "DELETE",
    "TRUNCATE",
    "REFERENCES",
    "TRIGGER",
)
