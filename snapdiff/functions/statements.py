"""Build SQL statements from columns. A null in any part makes the whole statement null."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_replace, replace, when

StatementPart = Column | str


def text(*parts: StatementPart) -> Column:
    """Concatenate literal strings and columns."""
    return concat(*(lit(part) for part in parts))


def join_name_parts(*parts: StatementPart) -> Column:
    """Join the parts of a qualified name with dots, without quoting them."""
    return text(*[token for part in parts for token in (".", part)][1:])


def backtick_quote(name: StatementPart) -> Column:
    """Quote a name with backticks, escaping embedded backticks by doubling them."""
    return text("`", replace(lit(name), lit("`"), lit("``")), "`")


def identifier(name: StatementPart) -> Column:
    """Format a name for SQL, adding backticks unless it is a valid unquoted identifier."""
    name = lit(name)
    return when(name.rlike(r"\A[A-Za-z_]\w*+\z"), name).otherwise(backtick_quote(name))


def string_literal(value: StatementPart) -> Column:
    """Build a single-quoted SQL string literal, backslash-escaping backslashes and single quotes."""
    return text("'", regexp_replace(lit(value), r"[\\']", r"\\$0"), "'")


def optional_clause(*parts: StatementPart) -> Column:
    """Build a clause that is empty if any part is null, so the null does not propagate to the statement."""
    return coalesce(text(*parts), lit(""))


def grant(
    privilege: StatementPart,
    object_type: StatementPart,
    name: StatementPart,
    grantee: StatementPart,
) -> Column:
    """Build a GRANT statement."""
    return text(
        "GRANT ",
        privilege,
        " ON ",
        object_type,
        " ",
        name,
        " TO ",
        backtick_quote(grantee),
    )


def revoke(
    privilege: StatementPart,
    object_type: StatementPart,
    name: StatementPart,
    grantee: StatementPart,
) -> Column:
    """Build a REVOKE statement."""
    return text(
        "REVOKE ",
        privilege,
        " ON ",
        object_type,
        " ",
        name,
        " FROM ",
        backtick_quote(grantee),
    )


def set_owner(
    object_type: StatementPart, name: StatementPart, owner: StatementPart
) -> Column:
    """Build an ALTER statement that sets an object's owner."""
    return text(
        "ALTER ", object_type, " ", name, " SET OWNER to ", backtick_quote(owner)
    )
