"""Quality rules for documents: counts of words, symbols and repeats, and perplexity bands by language.

A document's perplexity comes from its language's character n-gram model (``language_model``), trained on all
different texts given. Each language has its own band: the median of its texts' mean log loss, with margins of several
times the spread between its quartiles. Texts below it repeat themselves, texts above it are not prose in that language.
Copies of a text count once in the model and in the band, so a text that fills most rows of a language moves neither.

Defined cases: a null or empty text has no words and fails the base rules; a null language is a language of its own; a
text too short for an n-gram has a null perplexity and no verdict from it; repeated rows are judged alike; a column named
``quality`` is replaced, other columns are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdlake.config import ensure_importable
from mdlake.llm.language_model import grams_by_language, log_odds, train_models
from mdlake.llm.words import mix, range_hashes, runs, shingle_hashes, sum_ranges, text_slices, words
from mdlake.sources.staging import staged

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def text_counts(texts: pa.Array) -> np.ndarray:
    """The COUNTS of each text, one column each.

    Words are runs of other characters than ASCII white space; word_chars are their code points; n_dup_lines are lines
    with a word that equal an earlier line; n_repeat_words are words in three-word windows that occur more than once.
    """
    found = [np.zeros((0, len(COUNTS)), np.int64)]
    for _, data, offsets in text_slices(texts):
        docs = len(offsets) - 1
        starts, ends, doc = words(data, offsets)
        in_words = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        chars = np.bincount(doc, in_words[ends] - in_words[starts], docs)
        line_starts, line_ends = runs(data != 10, offsets)
        with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[with_word], line_ends[with_word]
        line_doc = np.searchsorted(offsets, line_starts, "right") - 1
        line = mix(range_hashes(data, line_starts, line_ends) + line_doc.astype(np.uint64))
        _, first = np.unique(line, return_index=True)
        windows, at = shingle_hashes(range_hashes(data, starts, ends), doc, 3)
        _, same, times = np.unique(mix(windows + doc[at].astype(np.uint64)), return_inverse=True, return_counts=True)
        at = at[times[same] > 1]
        repeated = np.zeros(len(starts), bool)
        for k in range(3):
            repeated[at + k] = True
        found.append(np.column_stack([
            np.bincount(doc, minlength=docs), chars, sum_ranges(_IS_SYMBOL[data], offsets),
            np.bincount(line_doc, minlength=docs) - np.bincount(line_doc[first], minlength=docs), np.bincount(doc, repeated, docs),
        ]).astype(np.int64))
    return np.concatenate(found)


def quality_scores(docs: DataFrame, margin: float = 4.0, keep: tuple[str, ...] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with the struct ``quality``: COUNTS, log_loss, its band low and high, base_failed, kept.

    margin: width of the band on each side of the median, in quartile distances of the language.
    """
    ensure_importable(docs.sparkSession)
    different = docs.select("text", "lang").distinct()
    models = docs.sparkSession.sparkContext.broadcast(train_models(different))  # at most 64**4 keys a language
    keep = [c for c in keep or docs.columns if c != "quality"]
    fields = pa.struct([(c, pa.int64()) for c in COUNTS] + [("log_loss", pa.float64())])

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS) + ", log_loss double")
    def score(text: pa.Array, lang: pa.Array) -> pa.Array:
        counts, loss = text_counts(text), np.full(len(text), np.nan)
        for first, name, rows, grams, row in grams_by_language(text, lang):
            if len(grams):
                distinct, at = np.unique(grams, return_inverse=True)
                odds = log_odds(models.value[name], distinct)[at]
                n = np.bincount(row, minlength=len(rows))
                loss[first + rows[n > 0]] = -(np.bincount(row, odds, len(rows))[n > 0] / n[n > 0])
        return pa.StructArray.from_arrays([*map(pa.array, counts.T), pa.array(loss, mask=np.isnan(loss))], fields=list(fields))

    scores = score("text", "lang")  # the other columns stay in the JVM
    scored = docs.select(*keep, scores.alias("_scores"), F.struct("lang", F.xxhash64("text").alias("text_hash")).alias("_text"))
    quality = F.struct(*[F.col(f"_scores.{c}").alias(c) for c in (*COUNTS, "log_loss")], "_text.lang", "_text.text_hash")
    scored = staged(scored.select(*keep, quality.alias("quality")), "quality")
    lang = F.coalesce("quality.lang", F.lit("")).alias("_lang")
    failed = (F.col("quality.n_words") < 50) | (F.col("quality.n_repeat_words") * 100 > F.col("quality.n_words") * 50)
    texts = scored.filter(~failed).groupBy(lang, "quality.text_hash").agg(F.min("quality.log_loss").alias("_loss"))
    bands = texts.groupBy("_lang").agg(F.percentile_approx("_loss", [0.25, 0.5, 0.75], 10000).alias("_at"))
    width = (F.element_at("_at", 3) - F.element_at("_at", 1)) * margin
    bands = bands.select("_lang", (F.element_at("_at", 2) - width).alias("_low"), (F.element_at("_at", 2) + width).alias("_high"))
    joined = scored.withColumn("_lang", lang).join(bands, "_lang", "left")
    inside = F.coalesce(F.col("quality.log_loss").between(F.col("_low"), F.col("_high")), F.lit(True))
    return joined.withColumn("quality", F.struct(
        *[F.col(f"quality.{c}") for c in (*COUNTS, "log_loss")], F.col("_low").alias("low"), F.col("_high").alias("high"),
        failed.alias("base_failed"), (~failed & inside).alias("kept"))).drop("_lang", "_low", "_high")
