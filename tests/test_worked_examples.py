"""Test reports against hand-computed results on small catalogs, with one case per rule."""

from datetime import timedelta

import pytest

from snapdiff.queries import discover_queries
from snapdiff.settings import Settings
from tests.support import JUNE, bag, foreign_key_rows, table_row, write_metastore

COMPARISON_KWARGS = {"settings": Settings(source="old", replica="new")}
NAN = float("nan")


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, options, **relations):
        return discover_queries()[query_name](
            spark, write_metastore(tmp_path, **relations), **options
        )

    return run_query


def test_read_access_requires_select_and_use_schema_granted_at_any_level(answer):
    def grant_rows(catalog, *grant_specs):
        names_by_level = {
            "CATALOG": (None, None),
            "SCHEMA": ("s", None),
            "TABLE": ("s", "t"),
        }
        return [
            (catalog, *names_by_level[level], level, grantee, privilege, None, "NONE")
            for grantee, privilege, level in map(str.split, grant_specs)
        ]

    privileges = [
        *grant_rows("old", "all ALL_PRIVILEGES CATALOG", "all ALL_PRIVILEGES CATALOG"),
        *grant_rows("old", "moved SELECT SCHEMA", "moved USE_SCHEMA SCHEMA"),
        *grant_rows("new", "moved SELECT CATALOG", "moved USE_SCHEMA CATALOG"),
        *grant_rows("old", "narrowed ALL_PRIVILEGES SCHEMA"),
        *grant_rows("new", "narrowed SELECT TABLE", "narrowed USE_SCHEMA SCHEMA"),
        *grant_rows(
            "old", "outside ALL_PRIVILEGES TABLE", "outside USE_CATALOG CATALOG"
        ),
        *grant_rows("old", "case SELECT TABLE", "case USE_SCHEMA CATALOG"),
        *grant_rows("new", "Case SELECT TABLE", "Case USE_SCHEMA CATALOG"),
        ("new", "s", None, "SCHEMA", "heir", "ALL_PRIVILEGES", None, "CATALOG"),
    ]
    common_tables = [
        f"{catalog}.{name}"
        for catalog in ("old", "new")
        for name in ("s.t", "s.u", "information_schema.t")
    ]
    tables = [table_row(name) for name in [*common_tables, "old.s.unrestored"]]
    assert bag(
        answer(
            "read_access_drift",
            COMPARISON_KWARGS,
            meta_tables=tables,
            meta_privileges=privileges,
        )
    ) == bag(
        [
            ("s", "t", "all", "LOST"),
            ("s", "u", "all", "LOST"),
            ("s", "u", "narrowed", "LOST"),
            ("s", "t", "case", "LOST"),
            ("s", "t", "Case", "GAINED"),
        ]
    )


def test_column_changes_match_by_exact_name_and_rank_among_common_columns(answer):
    def column_rows(table, **overrides):
        defaults = {"full_data_type": "int", "is_nullable": "YES"}
        return [
            table_row(
                table, column_name=c, ordinal_position=n, **defaults | overrides[c]
            )
            for n, c in enumerate(overrides)
        ]

    changed_attrs = {
        "full_data_type": "bigint",
        "is_nullable": "NO",
        "column_default": "None",
        "partition_index": 0,
    }
    rows = [
        *column_rows("old.s.t", gone={}, still={}, id={}, a={}, b={}, many={}),
        *column_rows("new.s.t", still={}, ID={}, b={}, a={}, many=changed_attrs),
        *column_rows("old.s.one_sided", a={}),
    ]
    assert bag(
        answer("column_changes", COMPARISON_KWARGS, meta_columns=rows).drop(
            "table_schema", "table_name"
        )
    ) == bag(
        [
            ("gone", "DROPPED", "int", None),
            ("id", "DROPPED", "int", None),
            ("ID", "ADDED", None, "int"),
            ("a", "POSITION", "1", "2"),
            ("b", "POSITION", "2", "1"),
            ("many", "TYPE", "int", "bigint"),
            ("many", "NULLABILITY", "YES", "NO"),
            ("many", "DEFAULT", None, "None"),
            ("many", "PARTITION", None, "0"),
        ]
    )


def test_view_drift_reports_first_matching_status(answer):
    definitions = {
        "old.s.missing": "x",
        "new.s.unexpected": "FROM\t`OLD`.s.t",
        "old.s.unknown": "x",
        "new.s.unknown": None,
        "old.s.identical": "FROM old.s.t",
        "new.s.identical": "FROM old.s.t",
        "old.s.cosmetic": "SELECT a FROM old.s.t",
        "new.s.cosmetic": " select  `a`\r\nfrom new.s.t ",
        "old.s.changed": "SELECT Ä FROM my_old.s.t",
        "new.s.changed": "SELECT ä FROM my_old.s.t",
        "old.information_schema.own": "x",
    }
    views = [
        table_row(name, view_definition=definition)
        for name, definition in definitions.items()
    ]
    reads_source = {
        "missing": None,
        "unexpected": True,
        "unknown": None,
        "identical": True,
    }
    reads_source |= {"cosmetic": False, "changed": False}
    assert bag(answer("drift_views", COMPARISON_KWARGS, meta_views=views)) == bag(
        ("s", name, name.upper(), expected) for name, expected in reads_source.items()
    )


def test_table_details_use_first_matching_line_after_header(answer):
    def describe_rows(table, *entries):
        return [
            table_row(table, line_no=n, col_name=label, data_type=value)
            for n, (label, value) in enumerate(entries, 1)
        ]

    header = ("# Detailed Table Information", "")
    full_output = describe_rows(
        "c.s.full",
        *[
            ("Location", "string"),
            ("Owner", "int"),
            ("# Partition Information", ""),
            ("Owner", "int"),
            ("", ""),
        ],
        *[
            header,
            ("Type", "EXTERNAL"),
            ("location", "no"),
            ("Location", "s3://b/t/"),
            ("Location", "later"),
        ],
    )
    rows = [
        *full_output,
        *full_output,
        *describe_rows("c.s.cut", ("Type", "int"), ("a", "int")),
    ]
    rows += describe_rows("c.s.bare", header, ("Owner", "bo"))
    assert bag(answer("table_details", {}, describe_rows=rows[::-1])) == bag(
        [
            ("c", "s", "full", "EXTERNAL", "s3://b/t/", None, None, 2),
            ("c", "s", "cut", None, None, None, None, 2),
            ("c", "s", "bare", None, None, None, "bo", 0),
        ]
    )


def test_orphan_metadata_counts_each_problem_type(answer):
    grant = {
        "catalog_name": "c",
        "schema_name": "s",
        "table_name": "gone",
        "object_type": "TABLE",
    }
    orphans_df = answer(
        "orphan_metadata",
        {},
        meta_schemata=[{"catalog_name": "c", "schema_name": "s"}],
        meta_tables=[
            table_row("c.s.sound", table_type="MANAGED"),
            table_row("c.S.v", table_type="VIEW"),
        ],
        meta_columns=[
            table_row("c.s.sound"),
            table_row("c.s.gone"),
            table_row("c.s.gone"),
        ],
        meta_views=[table_row("c.s.gone")],
        meta_privileges=[
            grant,
            *[grant | {"table_name": None}] * 2,
            grant | {"object_type": "SCHEMA"},
        ],
        meta_constraints=foreign_key_rows(("c.s.gone", "c.s.sound")),
    )
    assert bag(orphans_df.drop("table_catalog")) == bag(
        [
            ("ORPHAN_COLUMNS", "s", "gone", 2),
            ("ORPHAN_VIEW", "s", "gone", 1),
            ("ORPHAN_GRANTS", "s", "gone", 1),
            ("ORPHAN_GRANTS", "s", None, 2),
            ("ORPHAN_CONSTRAINTS", "s", "gone", 1),
            *(
                (problem, "S", "v", 1)
                for problem in ("NO_COLUMNS", "NO_SCHEMA", "NO_VIEW_ROW")
            ),
        ]
    )


def test_locations_overlap_only_at_directory_boundaries(answer):
    locations = {
        "top": "s3://a/b",
        "twin": "s3://a/b//",
        "deep": "s3://a/b/c/d",
        "sibling": "s3://a/b_v2",
    }
    locations |= {
        "capital": "s3://a/B/c",
        "bare": "a/b",
        "bare_too": "a/b",
        "managed": "s3://a/b",
    }
    tables = [
        table_row(
            f"old.s.{name}", table_type="MANAGED" if name == "managed" else "EXTERNAL"
        )
        for name in locations
    ]
    describe_rows = [
        table_row(f"old.s.{name}", line_no=n, col_name="Location", data_type=value)
        for name, location in locations.items()
        for n, value in enumerate(["s3://a", location])
    ]
    assert bag(
        answer(
            "overlapping_locations",
            COMPARISON_KWARGS,
            meta_tables=tables,
            describe_rows=describe_rows,
        )
    ) == bag(
        [
            ("s", "top", "s3://a/b", 1, 0, 1),
            ("s", "twin", "s3://a/b", 1, 0, 1),
            ("s", "deep", "s3://a/b/c/d", 0, 2, 0),
        ]
    )


def test_records_are_compared_as_sets_of_rows_per_id(answer):
    old_rows = [
        {"id": None},
        {"id": 1},
        {"id": 3, "score": NAN},
        {"id": 3, "score": NAN},
        {"id": 4, "score": -0.0},
    ]
    new_rows = [{"id": 2}, {"id": 3, "score": NAN}, {"id": 4, "score": 0.0}]
    old_rows += [
        {"id": 5, "tags": ["a", "b"]},
        {"id": 6, "age": 1},
        {"id": 6, "age": 2},
    ]
    new_rows += [{"id": 5, "tags": ["b", "a"], "name": "None"}, {"id": 6, "age": 1}]
    rows = [
        table_row(f"{catalog}.s.t", **row)
        for catalog, catalog_rows in (("old", old_rows), ("new", new_rows))
        for row in catalog_rows
    ]
    assert bag(
        answer("keyed_row_changes", COMPARISON_KWARGS, table_rows=rows).drop(
            "table_schema", "table_name"
        )
    ) == bag(
        [
            (1, "DELETED", None),
            (2, "INSERTED", None),
            (5, "UPDATED", "name,tags"),
            (6, "AMBIGUOUS", None),
        ]
    )


def test_column_profile_counts_empty_as_non_null_and_normalizes_nan_and_signed_zero(
    answer,
):
    values = zip(
        [None, "", "None", "none"],
        [NAN, NAN, 0.0, -0.0],
        [[], [None], [None], None],
        strict=True,
    )
    rows = [
        table_row("c.s.t", name=name, score=score, tags=tags)
        for name, score, tags in values
    ]
    profile_df = answer("column_profile", {}, table_rows=rows).filter(
        "column_name IN ('id', 'name', 'score', 'tags')"
    )
    assert bag(
        profile_df.select(
            "column_name", "ordinal_position", "n_rows", "n_filled", "n_distinct"
        )
    ) == bag(
        [
            ("id", 0, 4, 0, 0),
            ("name", 1, 4, 3, 3),
            ("score", 5, 4, 4, 2),
            ("tags", 6, 4, 3, 2),
        ]
    )


def test_restore_failures_are_traced_to_nearest_unblocked_table(answer):
    outcomes = [
        ("root", "denied"),
        ("child", "e"),
        ("grandchild", "e"),
        ("healed", "e"),
        ("healed", None),
    ]
    outcomes += [("orphan", "e"), ("ping", "e"), ("pong", "e")]
    log_rows = [
        table_row(
            f"new.s.{table}",
            statement_id=n,
            started_at=JUNE,
            statement_type="CREATE_TABLE",
            error=error,
        )
        for n, (table, error) in enumerate(outcomes)
    ]
    edges = [
        "root healed",
        "child root",
        "grandchild child",
        "orphan untried",
        "ping pong",
        "pong ping",
    ]
    foreign_keys = foreign_key_rows(
        *(tuple(f"old.s.{table}" for table in edge.split()) for edge in edges)
    )
    root_causes_df = answer(
        "restore_root_causes",
        COMPARISON_KWARGS,
        statement_log=log_rows,
        meta_constraints=foreign_keys,
    )
    assert bag(
        root_causes_df.select("table_name", "cause_table", "distance", "cause_error")
    ) == bag(
        [
            ("root", "root", 0, "denied"),
            ("child", "root", 1, "denied"),
            ("grandchild", "root", 2, "denied"),
            ("orphan", "untried", 1, None),
            ("ping", None, None, None),
            ("pong", None, None, None),
        ]
    )


def test_definition_line_changes_ignore_reordered_lines_and_failed_captures(answer):
    ddls = ["a\nb", None, "a\nb", "b\r\na", "b\nc\nc"]
    captures = [
        table_row("c.s.t", capture_id=n, captured_at=JUNE + timedelta(n), ddl=ddl)
        for n, ddl in enumerate(ddls)
    ]
    changes_df = answer("definition_line_changes", {}, ddl_captures=captures).select(
        "version", "line", "change", "n"
    )
    assert bag(changes_df) == bag([(3, "a", "REMOVED", 1), (3, "c", "ADDED", 2)])
