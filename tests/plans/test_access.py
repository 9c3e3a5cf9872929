import pytest

from tallyhouse.plans.access.privileges import effective_privileges, grants_current
from tallyhouse.plans.access.retirement import role_retirement
from tallyhouse.plans.access.tables import ACCESS_LOG, PRIVILEGES
from tests.support import collect_multiset, collect_dict, collect_tuples


def on(action, role, object_name, *privileges):
    return {
        "action": action,
        "role_name": role,
        "schema_name": "s",
        "object_name": object_name,
        "privileges": privileges,
    }


def member(action, role, granted_role):
    return {"action": action, "role_name": role, "granted_role": granted_role}


@pytest.fixture
def log(inputs):
    def write_statements(*statements):
        log_rows = [
            statement | {"seq": seq} for seq, statement in enumerate(statements)
        ]
        inputs.add(ACCESS_LOG, log_rows[::-1] + log_rows[:3])
        return inputs.path

    return write_statements


def test_statements_apply_only_to_previously_created_objects(spark, log):
    input_dir = log(
        on("grant", "early", "old", "SELECT"),
        on("create_object", "dba", "old"),
        on("grant", "reader", "*", "select", "Insert", "SELEKT", None),
        on("create_object", "dba", "new"),
        on("revoke", "reader", "old", "INSERT"),
        on("grant", "writer", "new", "all"),
        on("revoke", "writer", "*", "DELETE", "UPDATE"),
        on("grant", "writer", "new", "UPDATE"),
        on("revoke", "writer", None, "ALL"),
        on("create_object", "dba", "old"),
    )
    unrevoked_grants = [
        ("writer", "new", privilege, 5)
        for privilege in PRIVILEGES
        if privilege not in ("DELETE", "UPDATE")
    ]
    assert collect_multiset(
        grants_current(spark, input_dir).drop("schema_name")
    ) == collect_multiset(
        [
            ("reader", "old", "SELECT", 2),
            ("writer", "new", "UPDATE", 7),
            *unrevoked_grants,
        ]
    )


def test_ownership_is_inherited_but_superuser_status_is_not(spark, log, output):
    input_dir = log(
        {"action": "create_role", "role_name": "root", "is_superuser": True},
        {"action": "alter_role", "role_name": "root"},
        on("create_object", "founder", "t"),
        on("alter_owner", "team", "t"),
        on("alter_owner", "founder", "never_created"),
        on("revoke", "team", "t", "ALL"),
        on("grant", "ana", "t", "SELECT"),
        member("grant_role", "ana", "middle"),
        member("grant_role", "middle", "team"),
        member("grant_role", "team", "ana"),
        member("grant_role", "bo", "root"),
        member("grant_role", "bo", "team"),
        member("revoke_role", "bo", "team"),
    )
    source_by_role = {
        "root": "superuser",
        "team": "owner",
        "middle": "inherited",
        "ana": "inherited",
    }
    expected = {
        (role, privilege): source
        for role, source in source_by_role.items()
        for privilege in PRIVILEGES
    }
    expected["ana", "SELECT"] = "direct"
    effective_privileges(spark, input_dir, output.path)
    privileges_df = output.read("effective_privileges")
    assert collect_multiset(
        privileges_df, "role_name", "privilege", "source"
    ) == collect_multiset((*key, source) for key, source in expected.items())


def test_role_retirement_does_not_cascade_and_removes_all_references(
    spark, inputs, output
):
    memberships = [(name, "team") for name in ("gone", "root", "postgres", "stays")] + [
        ("intern", "gone"),
        ("gone", "gone"),
    ]
    statements = [("grant_role", *pair) for pair in memberships] + [
        ("revoke_role", *pair) for pair in memberships[:3]
    ]
    inputs.add_values(
        ACCESS_LOG,
        "seq action role_name granted_role",
        *((seq, *row) for seq, row in enumerate(statements))
    )
    inputs.add_values(
        ACCESS_LOG,
        "seq action role_name is_superuser",
        (20, "alter_role", "root", True),
    )
    inputs.add_values(
        ACCESS_LOG,
        "seq action role_name schema_name object_name privileges",
        (21, "create_object", "gone", "s", "t", None),
        (22, "grant", "gone", "s", "*", ["SELECT", "insert"]),
        (23, "grant", "stays", "s", "t", ["SELECT"]),
    )
    assert collect_tuples(role_retirement(spark, inputs.path, output.path)) == [
        ("gone", 1, 2, 1)
    ]
    assert collect_tuples(output.read("objects")) == [("s", "t", "postgres")]
    assert collect_tuples(output.read("grants")) == [("stays", "s", "t", "SELECT", 23)]
    assert collect_tuples(output.read("memberships")) == [("stays", "team")]
    superuser_flags = collect_dict(output.read("roles"), "role_name", "is_superuser")
    assert superuser_flags == {
        "root": True,
        **dict.fromkeys(["postgres", "stays", "intern", "team"], False),
    }
