"""Text expressions with the white-space and line rules of Markdown notes.

Java regular expressions differ from the notes' conventions in two ways that
matter here: ``\\s`` must cover Unicode white space plus U+001C..U+001F, and
only LF may end a line.  ``(?U)`` and ``(?d)`` plus the explicit class below
make the JVM engine agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One white-space character: Unicode White_Space plus the four separators U+001C..U+001F.
WS = r"[\s\x1c-\x1f]"
#: One character that is not white space.
NON_WS = r"[^\s\x1c-\x1f]"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(col_(c), rf"(?U)^{WS}+|{WS}+\z", "")


def normalize_newlines(c) -> Column:
    """CRLF and lone CR become LF."""
    return F.regexp_replace(col_(c), r"\r\n?", "\n")


def word_count(c) -> Column:
    """Maximal runs of non-white-space characters; null or empty gives 0."""
    return F.coalesce(F.regexp_count(col_(c), F.lit(rf"(?U){NON_WS}+")), F.lit(0)).cast("int")


def char_count(c) -> Column:
    """Unicode code points; null gives 0."""
    return F.coalesce(F.length(col_(c)), F.lit(0)).cast("int")


def file_name(path) -> Column:
    """The last '/'-separated part of a path."""
    return F.substring_index(col_(path), "/", -1)


def file_stem(path) -> Column:
    """File name without its final '.md' (a name that is only '.md' is kept)."""
    name = file_name(path)
    return F.when(name == F.lit(".md"), name).otherwise(F.regexp_replace(name, r"\.md$", ""))


def folder_of(path) -> Column:
    """The part of a path before its last '/', '' at the root."""
    p = col_(path)
    return F.when(F.instr(p, "/") > 0, F.regexp_extract(p, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def uuid_from(*cols) -> Column:
    """A UUID-formatted string from the md5 of the given values.

    Stable across task retries (unlike a random UUID), unique per distinct
    input; the version nibble is set to 4 and the variant to RFC 4122.
    """
    h = F.md5(F.concat_ws("\u001f", *[col_(c).cast("string") for c in cols]))
    variant = F.substring(h, 17, 1)
    variant = F.lower(F.conv(((F.conv(variant, 16, 10).cast("int").bitwiseAND(3)) + 8).cast("string"), 10, 16))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
