"""Markdown structure as JVM-side column expressions.

Titles, frontmatter blocks, headings and wiki links are found with the
engine's regular expressions, inside the row, so note bodies never leave the
scan stage.  Offsets are 0-based code points.  No built-in returns the
offsets of every match, so they come from the lengths of the text between
matches (``split``) and of the matches (``regexp_extract_all``), summed by a
blocked prefix sum that stays linear for notes with tens of thousands of
links.  Arrays that lambdas read are first computed once per row by
``with_once``; otherwise the optimizer may inline an array expression into a
lambda body and re-evaluate it for every element.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdlake.functions.text import WS, col_, file_stem, strip_ws

#: First level-one heading: '#', white space (may cross lines), rest of the line.
TITLE_PATTERN = rf"(?m)(?d)(?U)^#{WS}+(.+)$"
#: Frontmatter: the first block between two '---' lines, anywhere in the text.
FRONTMATTER_PATTERN = rf"(?s)(?m)(?d)(?U)^---{WS}*\n(.*?)\n---{WS}*\n?"
#: A heading line: 1 to 6 '#', optional white space (may cross lines), text.
HEADING_PATTERN = rf"(?m)(?d)(?U)^(#{{1,6}}){WS}*(.+)$"
#: A wiki link or embed: '[[', anything but ']', ']]'.
LINK_PATTERN = r"\[\[([^\]]+)\]\]"

NO_SECTION = "No Section"
CONTEXT_CHARS = 50



def title_of(content, file_path) -> Column:
    """First level-one heading, stripped; else the file name without '.md'."""
    c = col_(content)
    matched = F.regexp_extract(c, TITLE_PATTERN, 0) != F.lit("")
    heading = strip_ws(F.regexp_extract(c, TITLE_PATTERN, 1))
    return F.when(c.isNotNull() & matched, heading).otherwise(file_stem(file_path))


def frontmatter_block(content) -> Column:
    """The YAML text of the first frontmatter block, or null when there is none."""
    c = col_(content)
    matched = F.regexp_extract(c, FRONTMATTER_PATTERN, 0) != F.lit("")
    return F.when(matched, F.regexp_extract(c, FRONTMATTER_PATTERN, 1))


def path_metadata(file_path) -> Column:
    """Directories, file stem, depth and a level_i map ({level_1: null} at the root)."""
    parts = F.split(col_(file_path), "/", -1)
    dirs = F.slice(parts, 1, F.size(parts) - 1)
    levels = F.when(
        F.size(dirs) == 0, F.create_map(F.lit("level_1"), F.lit(None).cast("string"))
    ).otherwise(
        F.map_from_entries(
            F.transform(dirs, lambda d, i: F.struct(F.concat(F.lit("level_"), (i + 1).cast("string")), d))
        )
    )
    return F.struct(
        dirs.alias("directories"),
        file_stem(file_path).alias("filename"),
        F.size(dirs).cast("int").alias("depth"),
        levels.alias("directory_levels"),
    )


_BLOCK = 64


def with_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    A one-element ``inline`` generator sits between the computation and its
    readers, so later lambdas read the stored value instead of a copy of the
    expression.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(k) for k, c in cols.items()]))))


def with_prefix_sums(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: per element of the long array ``src``, the sum of all earlier elements.

    Block totals, then running block starts, then a bounded within-block sum:
    O(n * block) per row instead of O(n^2).
    """
    b = _BLOCK
    arr = F.col(src)
    n = F.size(arr)
    nblocks = F.floor((n + b - 1) / b).cast("int")
    empty = F.array().cast("array<bigint>")
    tmp_sums, tmp_starts = f"_{out}_block_sums", f"_{out}_block_starts"
    df = with_once(df, **{tmp_sums: F.when(n > 0, F.transform(
        F.sequence(F.lit(0), nblocks - 1),
        lambda k: F.aggregate(F.slice(arr, k * b + 1, b), F.lit(0).cast("bigint"), lambda a, x: a + x),
    )).otherwise(empty)})
    zero = F.struct(F.lit(0).cast("bigint").alias("s"), empty.alias("out"))
    df = with_once(df, **{tmp_starts: F.aggregate(
        F.col(tmp_sums), zero,
        lambda acc, x: F.struct((acc["s"] + x).alias("s"), F.array_append(acc["out"], acc["s"]).alias("out")),
        lambda acc: acc["out"],
    )})
    starts = F.col(tmp_starts)
    df = with_once(df, **{out: F.transform(
        arr,
        lambda x, i: F.element_at(starts, F.floor(i / b).cast("int") + 1)
        + F.aggregate(F.slice(arr, F.floor(i / b).cast("int") * b + 1, i % b), F.lit(0).cast("bigint"), lambda a, y: a + y),
    )})
    return df.drop(tmp_sums, tmp_starts)


def with_headings(df: DataFrame, content: str = "content") -> DataFrame:
    """Add ``headings``, an array<struct<start:int, text:string>> of the Markdown in ``content``; texts are stripped."""
    c = F.col(content)
    df = with_once(df, _hp=F.split(c, HEADING_PATTERN, -1), _hm=F.regexp_extract_all(c, F.lit(HEADING_PATTERN), 0),
                   _ht=F.regexp_extract_all(c, F.lit(HEADING_PATTERN), 2))
    df = with_once(df, _hstep=F.zip_with(F.slice("_hp", 1, F.size("_hm")), F.col("_hm"), _step))
    df = with_prefix_sums(df, "_hstep", "_hbefore")
    df = with_once(df, headings=F.transform("_hbefore", lambda x, i: F.struct(
        (x + F.length(F.element_at("_hp", i + 1))).cast("int").alias("start"), strip_ws(F.element_at("_ht", i + 1)).alias("text"))))
    return df.drop("_hp", "_hm", "_ht", "_hstep", "_hbefore")


def _step(piece: Column, match: Column) -> Column:
    return (F.length(piece) + F.length(match)).cast("bigint")


#: What can be told about a link, in the order of its struct.
LINK_FIELDS = ("start", "end", "raw", "target", "section", "context")


def with_links(df: DataFrame, content: str = "content", fields: Collection[str] = LINK_FIELDS) -> DataFrame:
    """Add ``links``, an array with a struct of ``fields`` (and the target) for each wiki link with a non-empty target, in text order.

    ``start`` and ``end`` are 0-based code points. ``section`` reads the column ``headings``. Only what the fields need is worked out.
    """
    c = F.col(content)
    offsets = bool({"start", "end", "section"} & set(fields))
    df = with_once(df, _lm=F.regexp_extract_all(c, F.lit(LINK_PATTERN), 0))
    if offsets or "context" in fields:
        df = with_once(df, _lp=F.split(c, LINK_PATTERN, -1))
    if offsets:
        df = with_once(df, _lstep=F.zip_with(F.slice("_lp", 1, F.size("_lm")), F.col("_lm"), _step))
        df = with_prefix_sums(df, "_lstep", "_lbefore")
        df = with_once(df, _lstart=F.transform("_lbefore", lambda x, i: (x + F.length(F.element_at("_lp", i + 1))).cast("int")))
    if "context" in fields:
        # Pieces and matches interleaved: p0, m0, p1, m1, ..., pn.
        df = with_once(df, _seq=F.slice(F.flatten(F.zip_with("_lp", "_lm", lambda p, m: F.array(p, m))), 1, 2 * F.size("_lm") + 1))
    if "section" in fields:
        df = _with_heading_counts(df)

    def link(m, i):
        start = F.element_at("_lstart", i + 1)
        raw = F.substring(m, F.lit(3), F.length(m) - 4)
        found = {"target": link_target(raw)}
        if "start" in fields:
            found["start"] = start
        if "end" in fields:
            found["end"] = (start + F.length(m)).cast("int")
        if "raw" in fields:
            found["raw"] = raw
        if "section" in fields:
            nh = F.element_at("_link_heads", i + 1)
            found["section"] = F.when(nh > 0, F.element_at("headings", F.greatest(nh, F.lit(1)))["text"]).otherwise(F.lit(NO_SECTION))
        if "context" in fields:
            k = 2 * i + 2  # 1-based position of this match in _seq
            left = F.array_join(F.slice("_seq", F.greatest(k - _CONTEXT_ELEMS, F.lit(1)), F.least(F.lit(_CONTEXT_ELEMS), k - 1)), "")
            right = F.array_join(F.slice("_seq", k + 1, _CONTEXT_ELEMS), "")
            snippet = F.concat(_last_chars(left, CONTEXT_CHARS), m, F.substring(right, 1, CONTEXT_CHARS))
            found["context"] = strip_ws(F.replace(snippet, F.lit("\n"), F.lit(" ")))
        return F.struct(*[found[name].alias(name) for name in LINK_FIELDS if name in found])

    df = with_once(df, links=F.filter(F.transform("_lm", link), lambda l: l["target"] != F.lit("")))
    return df.drop("_lp", "_lm", "_lstep", "_lbefore", "_lstart", "_seq", "_link_heads")


def _with_heading_counts(df: DataFrame) -> DataFrame:
    """Add ``_link_heads``, the number of headings before each link: a prefix sum over the merged offsets of both."""
    df = with_once(df, _events=F.array_sort(F.concat(
        F.transform("headings", lambda h: F.struct(h["start"].alias("pos"), F.lit(0).alias("kind"))),
        F.transform("_lstart", lambda s: F.struct(s.alias("pos"), F.lit(1).alias("kind"))),
    )))
    df = with_once(df, _is_head=F.transform("_events", lambda e: F.when(e["kind"] == 0, 1).otherwise(0).cast("bigint")))
    df = with_prefix_sums(df, "_is_head", "_heads_before")
    df = with_once(df, _link_heads=F.transform(
        F.filter(F.zip_with("_events", "_heads_before", lambda e, h: F.struct(e["kind"].alias("kind"), h.alias("n"))), lambda z: z["kind"] == 1),
        lambda z: z["n"].cast("int"),
    ))
    return df.drop("_events", "_is_head", "_heads_before")


def with_structure(df: DataFrame, content: str = "content") -> DataFrame:
    """Add ``headings`` and ``links`` with all their fields."""
    return with_links(with_headings(df, content), content)


#: Pieces and matches on each side of a link that surely hold 50 code points:
#: every match is at least five ('[[x]]'), so ten matches plus the pieces between.
_CONTEXT_ELEMS = 21


def link_target(raw) -> Column:
    """Link text before the first '|', then before the first '#', stripped."""
    return strip_ws(F.substring_index(F.substring_index(col_(raw), "|", 1), "#", 1))


def _last_chars(c: Column, n: int) -> Column:
    """The last ``n`` code points of a string (all of it when shorter)."""
    return F.substring(c, F.greatest(F.length(c) - n + 1, F.lit(1)), n)
