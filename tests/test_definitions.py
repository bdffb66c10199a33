"""Tests for text rewrites, using character-level reference implementations and hand-written cases."""

import random
import string
import time

import pytest
from pyspark.sql.functions import array, col, struct

from snapdiff.functions import definitions
from snapdiff.functions.locations import (
    enclosing_folders,
    storage_root,
    without_trailing_slashes,
)
from snapdiff.functions.messages import message_pattern
from snapdiff.functions.statements import identifier, string_literal
from tests.awkward import SEPARATORS, DDL_PIECES
from tests.support import frame

WORD_CHARS = string.ascii_letters + string.digits + "_"


def apply(spark, transform, texts):
    df = frame(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in df.select(transform(col("text"))).collect()]


def random_sql_texts(extra=()):
    """Jumbles of SQL fragments, made up for the test."""
    rng = random.Random(7)
    fragments = [*DDL_PIECES, *SEPARATORS, "depot.", "`", "\\", ".", "`depot", *extra]
    return ["".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(1500)]


def reference_retarget(text):
    result, count, pos, in_quotes = [], 0, 0, False
    while pos < len(text):
        token = text[pos : pos + 2] if in_quotes and text[pos] == "\\" else text[pos]
        replacement = token
        if token == "'":
            in_quotes = not in_quotes
        elif not in_quotes and (pos == 0 or text[pos - 1] not in WORD_CHARS + "./"):
            for prefix in ("depot.", "`depot`."):
                if text[pos : pos + len(prefix)].lower() == prefix:
                    token = prefix
                    replacement = prefix.replace("depot", "depot_new")
                    count = count + 1
        result.append(replacement)
        pos += len(token)
    return "".join(result), count


def test_retarget_outside_quotes_matches_reference_and_is_idempotent(spark):
    def rewrite(text):
        ddl = definitions.retarget_outside_quotes(text, "depot", "depot_new")
        return struct(
            ddl,
            definitions.count_catalog_references(text, "depot"),
            definitions.count_catalog_references(ddl, "depot"),
        )

    texts = random_sql_texts()
    assert apply(spark, rewrite, texts) == [
        (*reference_retarget(text), 0) for text in texts
    ]


def test_location_line_removal_handles_all_unicode_line_breaks(spark):
    texts = random_sql_texts(extra=["\x0b", "\x0c", "\x1e", "\x1f", "\u2029"])
    expected = [
        "\n".join(filter(lambda line: "LOCATION '" not in line, text.splitlines()))
        for text in texts
    ]
    assert apply(spark, definitions.without_location_lines, texts) == expected


def test_very_long_ddl_is_fully_rewritten(spark):
    columns = "c INT COMMENT 'it\\'s depot.x', " * 60_000
    text = f"CREATE TABLE t ({columns}) REFERENCES depot.a.b TBLPROPERTIES ('a' = 'b')"
    [result] = apply(
        spark, lambda ddl: definitions.rewrite_table_safely(ddl, "depot", "new"), [text]
    )
    assert (
        result.endswith(") REFERENCES new.a.b ") and result.count("depot.x") == 60_000
    )


@pytest.mark.parametrize("opening", [" TBLPROPERTIES (", ", FOREIGN KEY (a"])
def test_unterminated_clauses_do_not_take_quadratic_time(spark, opening):
    def rewrite(ddl):
        return definitions.without_foreign_keys(
            definitions.rewrite_table_safely(ddl, "depot", "new")
        )

    # Synthetic malformed DDL: scanning to the end from every unterminated clause would take minutes.
    text, start = opening * 30_000, time.monotonic()
    assert apply(spark, rewrite, [text]) == [text]
    assert time.monotonic() - start < 30


def test_literal_rewrite_also_matches_inside_comments_paths_and_identifiers(spark):
    text = "CREATE TABLE IF NOT EXISTS old_depot.a.t LOCATION 's3://depot.x' COMMENT 'see TBLPROPERTIES' TBLPROPERTIES ()"
    assert apply(
        spark,
        lambda ddl: definitions.rewrite_table_literally(ddl, "depot", "new"),
        [text, None],
    ) == [
        "CREATE TABLE IF NOT EXISTS IF NOT EXISTS old_new.a.t LOCATION 's3://new.x' COMMENT 'see ",
        None,
    ]


def test_safe_rewrite_ignores_keywords_in_literals_and_identifiers(spark):
    body = "(`TBLPROPERTIES (x)` INT COMMENT 'LOCATION \\'x\\' of depot.a', location STRING) COMMENT 'CREATE TABLE'\n"
    text = f"CREATE TABLE `depot`.a.t {body}TBLPROPERTIES (\n 'a' = ')')\nLOCATION 's3://depot.x'\n"

    def build_rewrites(ddl):
        first_pass = definitions.rewrite_table_safely(ddl, "depot", "new")
        second_pass = definitions.rewrite_table_safely(first_pass, "depot", "new")
        return array(
            first_pass, definitions.without_location_clause(first_pass), second_pass
        )

    expected_prefix = f"CREATE TABLE IF NOT EXISTS `new`.a.t {body}"
    expected = f"{expected_prefix}LOCATION 's3://depot.x'\n"
    assert apply(spark, build_rewrites, [text]) == [
        [expected, expected_prefix, expected]
    ]


def test_catalog_names_are_not_interpreted_as_regex(spark):
    assert apply(
        spark, lambda ddl: definitions.retarget(ddl, "a+b", "$1\\"), ["`a+b`.x aab.x"]
    ) == ["`$1\\`.x aab.x"]


def test_add_catalog_level_qualifies_legacy_names_and_is_idempotent(spark):
    def qualify_twice(ddl):
        qualified = definitions.add_catalog_level(ddl, "c")
        return array(qualified, definitions.add_catalog_level(qualified, "c"))

    text = "CREATE view `d`.`v` AS SELECT valid_from d.x FROM\r\n\td.t JOIN k.d.t join t Join d.join d.u"
    expected = "CREATE view c.`d`.`v` AS SELECT valid_from d.x FROM\r\n\tc.d.t JOIN k.d.t join t Join c.d.join c.d.u"
    assert apply(spark, qualify_twice, [text]) == [[expected, expected]]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            definitions.names_read,
            {"from `A`.b.c JOIN\na.b.C, x.y.z join a.b valid_from q.r.s": ["a.b.c"]},
        ),
        (definitions.names_read, {"": [], None: None}),
        (definitions.plain_form, {" SELECT\t`É`\r\n X ": "select É x"}),
        (
            message_pattern,
            {"`a'1` 22 'b`' it's 3\nmore": "? # ? it's #", "": "", "\rx": ""},
        ),
        (
            storage_root,
            {
                "s3://b/x://y": "s3://b",
                "s3://b": "s3://b",
                "file:///x": "file://",
                "/x": None,
                None: None,
            },
        ),
        (
            without_trailing_slashes,
            {"s3://b/x//": "s3://b/x", "s3://b/x/\n": "s3://b/x/\n"},
        ),
        (
            enclosing_folders,
            {"s3://b/x//y": ["s3://b", "s3://b/x", "s3://b/x/"], "s3://b": []},
        ),
        (
            identifier,
            {
                "a_1": "a_1",
                "a-b": "`a-b`",
                "a`b": "`a``b`",
                "1": "`1`",
                "a\n": "`a\n`",
                "": "``",
            },
        ),
        (string_literal, {"it's \\": "'it\\'s \\\\'", "": "''", None: None}),
    ],
)
def test_string_helpers(spark, function, cases):
    assert apply(spark, function, cases) == list(cases.values())
