"""Credentials in documents, told apart by how many owners share them.

Patterns find candidates in every text. Each candidate value is hashed and counted by distinct repositories and owners
over the whole corpus. A value that several owners hold is a copied example, such as one from a manual; a value that
only one or two hold looks live, unless it is an ordinary word: after a key such as "secret" only letters and digits together count. Everything runs as DataFrame expressions.

A source is taken for an owner, and its documents of one language for a repository.

Defined cases: a null or empty text has no candidates; a null owner or repository counts as one of its own; repeated rows each get their result;
columns named ``row`` or ``spans`` are replaced, other columns are kept; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdlake.sources.staging import staged

#: kind: (pattern, group that holds the secret value, its least length); where two start together the earlier kind comes first
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "pem": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+", 0, 64),
}
BASE = ("assign", "access", "hex")
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def candidates(text: Column) -> Column:
    """All candidate spans of a text by start, in code points with the end exclusive."""
    return F.array_sort(F.concat(*[_of_kind(text, kind, rank) for rank, kind in enumerate(KINDS)]))


def _of_kind(text: Column, kind: str, rank: int) -> Column:
    pattern, group, least = KINDS[kind]
    every, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    before = F.slice(F.split(text, pattern, -1), 1, F.size(every))
    steps = F.zip_with(F.zip_with(every, value, lambda m, v: F.struct(F.length(m).alias("size"), v.alias("value"))), before,
                       lambda m, b: F.struct(F.length(b).alias("gap"), m["size"].alias("size"), m["value"].alias("value")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + step["size"]).alias("end"), F.lit(kind).alias("kind"), step["value"].alias("value"))
        return F.struct((start + step["size"]).alias("at"), F.concat(done["spans"], F.array(span)).cast(_SPANS).alias("spans"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), F.filter(found, lambda s: F.length(s["value"]) >= least)).otherwise(none)


def looks_random(span: Column) -> Column:
    """Whether a span's value can be a credential rather than a word of the text."""
    return (span["kind"] != "assign") | (span["value"].rlike("[0-9]") & span["value"].rlike("[A-Za-z]"))


def scan_secrets(docs: DataFrame, keep: tuple[str, ...] | None = None, owners: int = 3) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``spans``, each with start, end, kind, value, n_owners, n_repositories and live.

    owners: a value held by at least so many owners is an example.
    """
    keep = [c for c in keep or docs.columns if c not in ("row", "spans")]
    found = staged(docs.select(
        *keep, F.monotonically_increasing_id().alias("row"), candidates(F.coalesce("text", F.lit(""))).alias("spans"),
        F.struct(F.col("source").alias("owner"), F.col("lang").alias("repository")).alias("_held")), "secret-spans")
    some = found.filter(F.size("spans") > 0)
    each = some.select("row", "_held", F.explode("spans").alias("span")).withColumn("hash", F.sha2("span.value", 256))
    held = each.groupBy("hash", "_held").agg(F.count(F.lit(1)).alias("n")).groupBy("hash", "_held.owner").agg(F.count(F.lit(1)).alias("n"))
    shared = held.groupBy("hash").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("n").alias("n_repositories"))
    judged = each.join(shared, "hash").groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "span.start", "span.rank", "span.end", "span.kind", "span.value", "n_owners", "n_repositories", ((F.col("n_owners") < owners) & looks_random(F.col("span"))).alias("live")))).alias("spans"))
    none = found.filter(F.size("spans") == 0).withColumn("spans", F.array().cast(judged.schema["spans"].dataType))
    return some.drop("spans").join(judged, "row").select(*keep, "spans").unionByName(none.select(*keep, "spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each value that looks live replaced by a mark of its kind, at its own place only."""
    live = F.array_sort(F.transform(F.filter(spans, lambda s: s["live"]), lambda s: F.struct(
        F.when(s["kind"] == "assign", s["end"] - F.length(s["value"])).otherwise(s["start"]).alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(done: Column, span: Column) -> Column:
        before = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        mark = F.concat(F.lit("["), span["kind"], F.lit(" removed]"))
        inside = span["start"] < done["at"]  # two kinds can find the same value
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(inside, done["out"]).otherwise(F.concat(done["out"], before, mark)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(live) > 0, F.aggregate(live, start, cut, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1, F.length(text))))).otherwise(text)
