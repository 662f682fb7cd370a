"""Rules over archive entry names and payload bytes, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestline.functions.paths import base_name

# Extensions (compared lower-case) of the archive entries that are landed.
DATA_EXTENSIONS = ("csv", "txt")


def is_data_member(member: Column) -> Column:
    """Extension rule: the lower-cased text after the last '.' of the whole path is csv or txt.

    A name without a dot is its own last piece, so 'csv' is kept and 'd/csv' is not.
    """
    return F.lower(F.substring_index(member, ".", -1)).isin(*DATA_EXTENSIONS)


def is_data_member_contains(member: Column) -> Column:
    """Older rule: the path contains '.csv', case-sensitively."""
    return member.contains(".csv")


def is_folder(member: Column) -> Column:
    """A folder entry: the name ends with '/'."""
    return member.endswith("/")


def extension(member: Column) -> Column:
    """Lower-cased text after the last '.' of the basename, '' when it has no dot."""
    name = base_name(member)
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def unsafe_reason(member: Column) -> Column:
    """Why an entry name must never be used as a path, or NULL when it is safe.

    First match wins: 'traversal' (a '..' piece), 'absolute' (leading '/' or
    backslash, or a drive letter), 'bad_name' (last piece '', '.' or '..'),
    'resource_fork' (a '__MACOSX' piece or a last piece starting with '._').
    """
    pieces = F.split(member, "/", -1)
    last = F.element_at(pieces, -1)
    return (
        F.when(F.array_contains(pieces, ".."), F.lit("traversal"))
        .when(
            member.startswith("/") | member.startswith("\\") | member.rlike("^[A-Za-z]:"),
            F.lit("absolute"),
        )
        .when(last.isin("", ".", ".."), F.lit("bad_name"))
        .when(F.array_contains(pieces, "__MACOSX") | last.startswith("._"), F.lit("resource_fork"))
    )


def body_kind(body: Column) -> Column:
    """'zip' for a local-file or end-of-directory ZIP signature, 'html' for an HTML page, else 'other'."""
    head4 = F.hex(F.substring(body, 1, 4))
    # Leading ASCII white space (tab, LF, VT, FF, CR, space) is skipped before the HTML test.
    text_head = F.lower(F.substring(F.ltrim(body.cast("string"), F.lit("\t\n\x0b\f\r ")), 1, 14))
    return (
        F.when(head4.isin("504B0304", "504B0506"), F.lit("zip"))
        .when(text_head.startswith("<!doctype html") | text_head.startswith("<html"), F.lit("html"))
        .otherwise(F.lit("other"))
    )


def zip_signature_ok(body: Column) -> Column:
    """The body starts with a ZIP local-file or end-of-directory signature."""
    return F.hex(F.substring(body, 1, 4)).isin("504B0304", "504B0506")
