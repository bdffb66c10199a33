"""Tests for full restore (including managed tables, foreign keys and views) and replica repair."""

import re

import pytest
from pyspark.sql.functions import col

from snapdiff.backup.catalog import backup_catalog
from snapdiff.functions.definitions import foreign_key_clauses, without_foreign_keys
from snapdiff.plans import queries
from snapdiff.plans.repairs import build_table_repairs
from snapdiff.sources.stored import load
from tests.support import JUNE, bag, frame, metastore, table_row


def test_foreign_key_extraction_ignores_literals_and_quoted_identifiers(spark):
    fk_clauses = [
        "CONSTRAINT `f)k` FOREIGN KEY (`a,)`, b) REFERENCES `c`.s.`x-y` (`id`, größe) NOT ENFORCED",
        "foreign key(b)\r\n  references c.s.u",
    ]
    fake_clause = ", FOREIGN KEY (a) REFERENCES z"
    prefix = (
        f"CREATE TABLE c.s.t (`{fake_clause}` INT COMMENT 'it\\'s{fake_clause}', b INT"
    )
    text = f"{prefix},\n  {fk_clauses[0]}, PRIMARY KEY (b),{fk_clauses[1]}) USING csv"
    ddl = col("ddl")
    df = frame(spark, "ddl string", [(text,), ("",), (None,)])
    assert bag(df.select(without_foreign_keys(ddl), foreign_key_clauses(ddl))) == bag(
        [(f"{prefix}, PRIMARY KEY (b)) USING csv", fk_clauses), ("", []), (None, None)]
    )


def test_property_repair_skips_tables_with_incomplete_or_stale_metadata(
    spark, tmp_path
):
    header, replica_row = ("# Detailed Table Information", ""), (
        "Table Properties",
        "[k=1]",
    )
    # Table name -> (source DDL, last row of the source's DESCRIBE output). The replica always has k=1.
    cases = {
        "cut_short": ("", ("Provider", "delta")),
        "has_none": ("", ("Owner", "ann")),
        "not_captured": (None, ("Owner", "ann")),
        "stale_capture": ("TBLPROPERTIES ('k' = '2')", ("Table Properties", "[k=3]")),
        "with_commas": (
            "TBLPROPERTIES ('k' = 'a,b=c')",
            ("Table Properties", "[k=a,b=c]"),
        ),
    }
    store = metastore(
        spark,
        tmp_path,
        meta_tables=[
            table_row(f"{catalog}.s.{name}", table_type="MANAGED")
            for catalog in "cr"
            for name in cases
        ],
        ddl_captures=[
            table_row(f"c.s.{name}", capture_id=1, captured_at=JUNE, ddl=cases[name][0])
            for name in cases
        ],
        describe_rows=[
            table_row(f"{catalog}.s.{name}", line_no=n, col_name=label, data_type=value)
            for name, (_, last_row) in cases.items()
            for catalog in "cr"
            for n, (label, value) in enumerate(
                [
                    ("Owner", "string"),
                    header,
                    last_row if catalog == "c" else replica_row,
                ]
            )
        ],
    )
    assert {
        row.statement
        for row in build_table_repairs(store.catalog("c"), store.catalog("r")).collect()
    } == {
        "ALTER TABLE r.s.has_none UNSET TBLPROPERTIES IF EXISTS ('k')",
        "ALTER TABLE r.s.with_commas SET TBLPROPERTIES ('k' = 'a,b=c')",
    }
