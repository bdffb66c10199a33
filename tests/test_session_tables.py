"""Test jobs on Spark session catalog tables: replication, migration, diffing and comparison with live views."""

import pytest

from snapdiff.backup.catalog import backup_catalog
from snapdiff.cli import main
from snapdiff.data.compare import diff_tables
from snapdiff.data.migration import recreate_database, save_definitions
from snapdiff.data.replication import replicate_database
from snapdiff.drift.catalog import compare_live
from snapdiff.operators.sides import SchemaMismatchError
from snapdiff.sources.schemas import METADATA_RELATIONS
from tests.support import bag, data_files, metastore, table_row, read_raw_parquet


@pytest.fixture
def database(spark, tmp_path):
    """Return a helper that creates a database if needed and runs SQL statements, replacing `{}` with its name."""

    def set_up_database(name, *statements):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{tmp_path}/{name}.db'"
        )
        for statement in statements:
            spark.sql(statement.replace("{}", name))

    return set_up_database


def test_tables_with_different_layouts_are_replicated_resynced_and_diffed(
    spark, tmp_path, database
):
    database(
        "shop",
        "CREATE TABLE {}.sales USING parquet PARTITIONED BY (day, till) AS FROM VALUES "
        "(1.5, DATE'2025-01-01', '007'), (2.5, DATE'2025-01-02', 'a/b'), (9.0, NULL, 'x') t(sum, day, till)",
        "CREATE TABLE {}.staff USING parquet AS SELECT map('k', array(1)) AS skills",
        "CREATE TABLE {}.unused (id INT) USING parquet",
        "CREATE VIEW {}.no_table AS SELECT 1",
    )
    location = f"{tmp_path}/replica"
    assert [
        row.action for row in replicate_database(spark, "shop", location).collect()
    ] == ["ADDED"] * 4
    unchanged_files = data_files(f"{location}/sales/day=2025-01-01") | data_files(
        f"{location}/staff"
    )

    database(
        "shop",
        "ALTER TABLE {}.sales DROP PARTITION (day = '2025-01-02', till = 'a/b')",
        "INSERT INTO {}.sales VALUES (9.0, NULL, 'x')",
    )
    diff_args = f"diff --table shop.sales --with-table {location}/sales --output {tmp_path}/diff".split()
    assert main(diff_args) == 1
    assert read_raw_parquet(spark, tmp_path / "diff/unexpected", "till") == bag(
        [("a/b",)]
    )
    assert bag(replicate_database(spark, "shop", location)) == bag(
        [
            ("sales", ["2025-01-01", "007"], "KEPT", 1, 1),
            ("sales", ["2025-01-02", "a/b"], "REMOVED", 1, 0),
            ("sales", [None, "x"], "REPLACED", 1, 2),
            ("staff", [], "KEPT", 1, 1),
        ]
    )
    assert unchanged_files.items() <= data_files(location).items()
    assert read_raw_parquet(spark, f"{location}/sales") == bag(
        spark.table("shop.sales")
    )
    assert main(diff_args) == 0 and not read_raw_parquet(
        spark, tmp_path / "diff/unexpected"
    )

    database("shop", "ALTER TABLE {}.staff ADD COLUMN age INT")
    assert (
        main(
            f"replicate --database shop --location {location} --output {tmp_path}/report".split()
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{location}/staff").dtypes
        == spark.table("shop.staff").dtypes
    )
    sync_command = f"sync-table --table shop.sales --partition-by till --location {tmp_path}/by_till --output {tmp_path}/report"
    assert main(sync_command.split()) == 0 and (tmp_path / "by_till/till=007").exists()


def test_diff_preserves_original_columns_and_types(spark, tmp_path):
    query_template = "FROM VALUES {} t(side, n, row)"
    backup_df = spark.sql(
        query_template.format(
            "('a', 0D, map(1, 1, 2, 2)), ('b', 1D, map(3, 3)), ('b', 1D, map(3, 3))"
        )
    )
    current_df = spark.sql(
        query_template.format("('a', -0D, map(2, 2, 1, 1)), (NULL, NULL, NULL)")
    ).select("row", "n", "side")
    diff_df = diff_tables(backup_df, current_df, str(tmp_path))
    assert bag(diff_df.select("side", "n")) == bag([("missing", 2), ("unexpected", 1)])
    assert (
        spark.read.parquet(f"{tmp_path}/missing").collect() == [("b", 1.0, {3: 3})] * 2
    )
    with pytest.raises(SchemaMismatchError):
        diff_tables(
            backup_df,
            current_df.selectExpr("side", "float(n) AS n", "row"),
            str(tmp_path),
        )


def test_recreate_database_reuses_data_files_and_continues_on_error(
    spark, tmp_path, database
):
    database(
        "firm",
        "CREATE TABLE {}.t (id INT COMMENT 'see firm.t', `Location` STRING) USING parquet PARTITIONED BY (`Location`) "
        f"LOCATION '{tmp_path}/firm.files' COMMENT \"it's ours\"",
        "INSERT INTO {}.t VALUES (1, 'x'), (2, NULL)",
        "CREATE TABLE {}.managed (id INT) USING parquet",
        "CREATE VIEW {}.z_low AS SELECT id FROM spark_catalog.{}.t",
        "CREATE VIEW {}.a_high AS SELECT id + 1 AS next FROM `{}`.z_low",
        "CREATE VIEW {}.lost AS SELECT id FROM {}.managed",
    )
    database("moved")
    original_files = data_files(tmp_path / "firm.files")
    save_definitions(spark, "firm", f"{tmp_path}/backup")
    spark.sql("DROP DATABASE firm CASCADE")
    for _ in range(2):
        recreated_df = recreate_database(
            spark, f"{tmp_path}/backup", "moved", str(tmp_path)
        )
    assert bag(recreated_df.select("table_name", "comment")) == bag(
        [("t", "it's ours"), ("z_low", None), ("a_high", None)]
    )
    assert bag(spark.table("moved.a_high")) == bag([(2,), (3,)])
    assert spark.table("moved.t").schema["id"].metadata["comment"] == "see firm.t"
    assert read_raw_parquet(spark, tmp_path / "errors", "table_name") == bag(
        [("lost",)]
    )
    assert read_raw_parquet(
        spark, tmp_path / "differences", "side", "table_name"
    ) == bag([("missing", "lost")])

    database("moved_again")
    assert (
        main(
            f"migrate --database moved --new-name moved_again --location {tmp_path}/again".split()
        )
        == 0
    )
    assert data_files(tmp_path / "firm.files") == original_files


def test_compares_backup_with_session_views_without_export(spark, tmp_path, database):
    tables = [table_row("c.s.t", table_type="MANAGED", table_owner="ann")]
    store = metastore(spark, tmp_path / "in", meta_tables=tables)
    backup_catalog(store.catalog("c"), f"{tmp_path}/backup")
    metastore(
        spark,
        tmp_path / "live",
        meta_tables=[tables[0] | {"table_owner": "bo"}, table_row("other.s.t")],
    )
    view_template = "CREATE VIEW {{}}.{} AS FROM parquet.`{}/live/{}.parquet`"
    database(
        "self_image",
        *(
            view_template.format(name[5:], tmp_path, name)
            for name in METADATA_RELATIONS
        ),
    )

    def find_mismatches():
        report_df = compare_live(
            spark, "self_image", f"{tmp_path}/backup", f"{tmp_path}/out"
        )
        return bag(
            report_df.filter("status = 'ERROR' OR side <> 'both'").select(
                "relation", "side", "missing", "status"
            )
        )

    assert find_mismatches() == bag([("meta_tables", "both", 1, "ERROR")])
    differences = read_raw_parquet(
        spark, tmp_path / "out/differences/meta_tables", "side", "table_owner"
    )
    assert differences == bag([("missing", "ann"), ("unexpected", "bo")])

    database("self_image", "ALTER VIEW {}.schemata AS SELECT 'c' AS catalog_name")
    compare_command = f"compare-live --information-schema self_image --backup {tmp_path}/backup --output {tmp_path}/out"
    assert (
        main(compare_command.split()) == 1
        and not (tmp_path / "out/differences/meta_schemata").exists()
    )

    database("self_image", "ALTER VIEW {}.tables RENAME TO {}.volumes")
    unmatched_relations = [("meta_tables", "backup"), ("meta_volumes", "catalog")]
    assert find_mismatches() == bag(
        (*relation, None, "NAMES_DIFFER") for relation in unmatched_relations
    )
    assert read_raw_parquet(spark, tmp_path / "out/differing_names") == bag(
        unmatched_relations
    )
