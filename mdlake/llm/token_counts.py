"""Token counts of whole texts without making token ids.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then each of them into pieces. The number of pieces is
found once per distinct pre-token of the corpus, joined to each document's pre-token frequencies, and summed.

Defined cases: a null text counts as empty and has no tokens; strings of special tokens count as the library counts them; repeated
rows and null ids each keep a row; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdlake.config import ensure_importable
from mdlake.llm.vocabularies import coded_texts, load_tokenizer, per_chunk, unpack, word_splitter, word_values


def token_counts(docs: DataFrame, definition: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for each row of ``docs``.

    definition: the text of a tokenizer's .json file.
    """
    ensure_importable(docs.sparkSession)

    def count():
        tokenizer = load_tokenizer(definition)
        return lambda words: pa.array([len(e) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], pa.int32())

    def total(chunk: pd.Series, pieces: np.ndarray) -> pd.DataFrame:
        codes, times = unpack(chunk)
        ends = np.cumsum(chunk["lengths"])
        sums = np.concatenate([[0], np.cumsum(pieces[codes] * times)])
        return pd.DataFrame({"doc_id": pd.array(chunk["ids"], "Int64"), "n_bytes": chunk["n_bytes"], "n_tokens": sums[ends] - sums[ends - chunk["lengths"]]})

    coded = coded_texts(docs, lambda: word_splitter(definition), counted=True)
    found = per_chunk(coded, word_values(coded, count, "int"), total, "doc_id long, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
