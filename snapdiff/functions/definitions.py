"""Rewrite and inspect the DDL text of CREATE statements.

The patterns use possessive quantifiers, so they scan input of any length in one pass without recursion.
In Java regular expressions, `\\w` and case-insensitive matching cover ASCII only.
"""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    trim,
)

from snapdiff.functions.values import labels_where

# A single-quoted string literal with backslash escapes; an unterminated literal runs to the end of the input.
_STRING_LITERAL = r"'(?:[^'\\]++|\\.?)*+'?"
_QUOTED_IDENTIFIER = r"`[^`]*+`"
_NAME = rf"(?:{_QUOTED_IDENTIFIER}|[^\s`'(),])++"
_NAME_LIST = rf"\((?:{_QUOTED_IDENTIFIER}|[^`()])*+\)"
# A foreign key constraint in a table's column list, including trailing options such as NOT ENFORCED.
_FOREIGN_KEY = (
    rf"(?:CONSTRAINT\s++{_NAME}\s++)?FOREIGN\s++KEY\s*+{_NAME_LIST}"
    rf"\s*+REFERENCES\s++{_NAME}(?:\s*+{_NAME_LIST})?(?:\s++[A-Z]++)*+"
)
_PROPERTIES = rf"TBLPROPERTIES\s*+\((?:{_STRING_LITERAL}|[^()])*+\)"
_NAME_PART = rf"(?:(?:{_QUOTED_IDENTIFIER})++|[\p{{L}}\p{{N}}_]++)"
# Any Unicode line terminator.
_LINE_END = r"(?:\r\n|[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}])"


def _escape_replacement(text: str) -> str:
    return re.sub(r"[\\$]", r"\\\g<0>", text)


def _catalog_reference_pattern(catalog: str) -> str:
    """Build a regex matching a catalog name at the start of a qualified name, with or without backticks."""
    escaped_name = re.escape(catalog)
    return (
        rf"(?:(?<![\w./]){escaped_name}(?=\.)|(?<=`)(?<![\w./]`){escaped_name}(?=`\.))"
    )


def _next_unquoted_reference_pattern(catalog: str) -> str:
    """Build a regex for the next catalog reference outside string literals, capturing preceding text as `before`."""
    reference = _catalog_reference_pattern(catalog)
    skippable_chars = f"[^'{re.escape(catalog[0])}]++"
    return rf"(?is)\G(?<before>(?:{skippable_chars}|{_STRING_LITERAL}|(?!{reference}).)*+){reference}"


def retarget(ddl: Column, source: str, target: str) -> Column:
    """Rename a catalog in qualified names, leaving longer identifiers and paths unchanged."""
    return regexp_replace(
        ddl, f"(?i){_catalog_reference_pattern(source)}", _escape_replacement(target)
    )


def retarget_outside_quotes(ddl: Column, source: str, target: str) -> Column:
    """Rename a catalog like `retarget`, but also preserve string literals such as comments and locations."""
    return regexp_replace(
        ddl,
        _next_unquoted_reference_pattern(source),
        "${before}" + _escape_replacement(target),
    )


def count_catalog_references(ddl: Column, catalog: str) -> Column:
    """Count the catalog references that `retarget_outside_quotes` would replace."""
    return regexp_count(ddl, lit(_next_unquoted_reference_pattern(catalog)))


def add_if_not_exists(ddl: Column, object_type: str) -> Column:
    """Make a statement starting with `CREATE <object_type> ` idempotent by adding IF NOT EXISTS if it is missing."""
    return regexp_replace(
        ddl,
        rf"\ACREATE {object_type} (?!IF NOT EXISTS )",
        f"CREATE {object_type} IF NOT EXISTS ",
    )


def rewrite_table_literally(ddl: Column, source: str, target: str) -> Column:
    """Retarget table DDL, add IF NOT EXISTS and truncate at TBLPROPERTIES, using plain string operations.

    The edits also affect comments, paths and longer identifiers; `detect_rewrite_hazards` reports these cases.
    """
    retargeted_ddl = replace(ddl, lit(f"{source}."), lit(f"{target}."))
    idempotent_ddl = replace(
        retargeted_ddl, lit("CREATE TABLE"), lit("CREATE TABLE IF NOT EXISTS")
    )
    return substring_index(idempotent_ddl, "TBLPROPERTIES", 1)


def split_lines(text: Column) -> Column:
    """Split text into lines. A trailing line terminator does not produce an extra empty line."""
    return split(regexp_replace(text, rf"{_LINE_END}\z", ""), _LINE_END)


def without_location_lines(ddl: Column) -> Column:
    """Remove every line containing `LOCATION '` and join the remaining lines with line feeds."""
    return array_join(
        F.filter(split_lines(ddl), lambda line: ~line.contains("LOCATION '")), "\n"
    )


def _unquoted_clause_pattern(clause: str) -> str:
    """Build a regex matching the clause only outside quotes, consuming literals and quoted identifiers as group 1."""
    return rf"(?is)({_STRING_LITERAL}|{_QUOTED_IDENTIFIER})|{clause}"


def _without_clause(ddl: Column, clause: str) -> Column:
    return regexp_replace(
        ddl, _unquoted_clause_pattern(rf"(?<![\w.]){clause}\s*+"), "$1"
    )


def rewrite_table_safely(
    ddl: Column, source: str, target: str, keep_properties: bool = False
) -> Column:
    """Apply the edits of `rewrite_table_literally`, ignoring matches inside string literals or other identifiers."""
    idempotent_ddl = add_if_not_exists(
        retarget_outside_quotes(ddl, source, target), "TABLE"
    )
    return (
        idempotent_ddl
        if keep_properties
        else _without_clause(idempotent_ddl, _PROPERTIES)
    )


def table_properties(ddl: Column) -> Column:
    """Parse the `'key' = 'value'` entries of a TBLPROPERTIES clause into structs of `key` and `value`."""
    clause = array_join(
        regexp_extract_all(
            ddl, lit(_unquoted_clause_pattern(rf"(?<![\w.])({_PROPERTIES})")), 2
        ),
        "",
    )
    entry_pattern = rf"(?s)({_STRING_LITERAL})\s*+=\s*+({_STRING_LITERAL})"

    def parse_literal(text: Column, group: int) -> Column:
        return regexp_replace(
            regexp_extract(text, entry_pattern, group), r"(?s)\\(.)|'", "$1"
        )

    return transform(
        regexp_extract_all(clause, lit(entry_pattern), 0),
        lambda text: struct(
            parse_literal(text, 1).alias("key"), parse_literal(text, 2).alias("value")
        ),
    )


def without_location_clause(ddl: Column) -> Column:
    """Remove only the LOCATION clause, regardless of its position in the line."""
    return _without_clause(ddl, rf"LOCATION\s*+{_STRING_LITERAL}")


def foreign_key_clauses(ddl: Column) -> Column:
    """Extract the `CONSTRAINT ... FOREIGN KEY ... REFERENCES ...` clauses from table DDL verbatim."""
    return array_remove(
        regexp_extract_all(
            ddl, lit(_unquoted_clause_pattern(rf",\s*+({_FOREIGN_KEY})")), 2
        ),
        "",
    )


def without_foreign_keys(ddl: Column) -> Column:
    """Remove foreign key clauses so the table can be created before the tables it references."""
    return regexp_replace(ddl, _unquoted_clause_pattern(rf",\s*+{_FOREIGN_KEY}"), "$1")


def detect_rewrite_hazards(ddl: Column, source: str) -> Column:
    """Return labels for the ways a plain string rewrite would corrupt the DDL or fail to retarget it."""
    escaped_name = re.escape(source)
    before_properties = substring_index(ddl, "TBLPROPERTIES", 1)
    return labels_where(
        {
            "LONGER_NAME": ddl.rlike(rf"\w{escaped_name}\."),
            "IN_PATH": ddl.contains(f"/{source}."),
            "QUOTED_NAME": ddl.contains(f"`{source}`."),
            "DOUBLED_CLAUSE": ddl.contains("CREATE TABLE IF NOT EXISTS"),
            "EARLY_CUT": ddl.contains("TBLPROPERTIES")
            & ~before_properties.endswith("\n"),
            "LOST_LINE": ddl.rlike(r"(?<!\n)LOCATION '"),
        }
    )


def add_catalog_level(ddl: Column, catalog: str) -> Column:
    """Prepend a catalog to each `database.table` name that follows VIEW, FROM or JOIN."""
    prefix_pattern = (
        r"(?i)(?<before>(?<!\w)(?:view|from|join)[ \t\r\n]++)(?=[\w`]*+\.[\w`]*+(?!\.))"
    )
    return regexp_replace(
        ddl, prefix_pattern, "${before}" + _escape_replacement(f"{catalog}.")
    )


def names_read(query: Column) -> Column:
    """Extract the distinct `catalog.schema.table` names that follow FROM or JOIN in a query, lowercased."""
    pattern = r"(?i)(?<!\w)(?:from|join)\s++(?=(\w++\.\w++\.\w++))"
    names = regexp_extract_all(replace(query, lit("`")), lit(pattern), 1)
    return array_distinct(transform(names, ascii_lower))


def extract_referenced_names(statement: Column) -> Column:
    """Extract the three-part names a statement reads or references outside quoted text, unquoted and lowercased."""
    pattern = _unquoted_clause_pattern(
        rf"(?<![\w.])(?:from|join|references)\s++({_NAME_PART}\.{_NAME_PART}\.{_NAME_PART})"
    )
    names = array_remove(regexp_extract_all(statement, lit(pattern), 2), "")
    return array_distinct(
        transform(names, lambda name: lower(regexp_replace(name, "`(`?)", "$1")))
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def plain_form(query: Column) -> Column:
    """Normalize a query by removing backticks, lowercasing ASCII letters and collapsing whitespace."""
    return trim(
        regexp_replace(ascii_lower(replace(query, lit("`"))), r"[ \t\r\n]+", " ")
    )
