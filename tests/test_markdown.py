"""Titles, frontmatter, headings and wiki links on hand-made notes, including odd ones."""

import json

from pyspark.sql import functions as F

from mdlake.functions import markdown as md

LINK_NOTE = "[[A]] x\n## S [[B|b]]\n#tag\n![[c.png]] [[A#h]] [[#h]]"


def test_titles(spark):
    rows = [
        ("a.b.md", "# Hello \nbody", "Hello"),
        ("a.b.md", "## Sub\n#tag", "a.b"),
        ("a.b.md", "#\n\nfoo", "foo"),
        ("a.b.md", "#  ", ""),
        ("a.b.md", "﻿# T", "a.b"),
        ("a.b.md", "---\n# comment\nk: v\n---\n# Real", "comment"),
        ("x/y z/n.md", None, "n"),
        ("x/.md", "", ".md"),
        ("a.md", "# Nbsp title ", "Nbsp title"),
    ]
    df = spark.createDataFrame(rows, "p string, c string, want string")
    got = df.select("want", md.title_of("c", "p").alias("t")).collect()
    assert [(r.want, r.t) for r in got] == [(r.want, r.want) for r in got]


def test_path_metadata(spark):
    df = spark.createDataFrame([("a.md",), ("x/y z/a.b.md",)], "p string")
    got = {r.p: r.m for r in df.select("p", md.path_metadata("p").alias("m")).collect()}
    assert got["a.md"].directories == [] and got["a.md"].depth == 0
    assert got["a.md"].directory_levels == {"level_1": None}
    assert got["x/y z/a.b.md"].filename == "a.b"
    assert got["x/y z/a.b.md"].directory_levels == {"level_1": "x", "level_2": "y z"}


def test_links_offsets_sections_context(spark):
    df = spark.createDataFrame([("n1", LINK_NOTE), ("n2", "\U0001F600" + LINK_NOTE)], "id string, content string")
    out = {r.id: r.links for r in md.with_structure(df, "content").collect()}
    assert [(l.start, l.target, l.section) for l in out["n1"]] == [
        (0, "A", "No Section"), (13, "B", "S [[B|b]]"), (27, "c.png", "tag"), (37, "A", "tag")]
    assert [l.start for l in out["n2"]] == [1, 14, 28, 38]
    assert out["n1"][1].raw == "B|b"
    assert out["n1"][0].context == LINK_NOTE[:55].replace("\n", " ").strip()


def test_context_matches_slicing_on_long_notes(spark):
    words = " ".join(f"w{i}" for i in range(40))
    content = f"{words}\n[[Alpha]] {words}\n# Head\n[[Beta|b]]{words}[[Gamma]]"
    df = spark.createDataFrame([("n", content)], "id string, content string")
    links = md.with_structure(df, "content").collect()[0].links
    for l in links:
        want = content[max(0, l.start - 50):l.end + 50].replace("\n", " ").strip()
        assert l.context == want
        assert content[l.start:l.end].startswith("[[")


def test_many_links_stay_linear(spark):
    # An index note with thousands of links and headings must not blow up.
    content = "\n".join(f"## H{i}\n" + " ".join(f"[[L{i}-{j}]]" for j in range(10)) for i in range(500))
    df = spark.createDataFrame([("big", content)], "id string, content string")
    r = md.with_structure(df, "content").select(F.size("links").alias("n"), F.col("links")[4999].alias("last")).collect()[0]
    assert r.n == 5000
    assert r.last.section == "H499" and r.last.target == "L499-9"


def test_frontmatter_block(spark):
    rows = [("---\nk: v\n---\n",), ("text\n---\nk: v\n---\n",), ("no block",)]
    got = [r.b for r in spark.createDataFrame(rows, "c string").select(md.frontmatter_block("c").alias("b")).collect()]
    assert got == ["k: v", "k: v", None]
