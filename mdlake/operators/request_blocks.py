"""Search requests and section vectors brought together in blocks, inside tasks.

An exact search compares every request with every section, and neither side need fit into one place. Both are cut into blocks of
bounded size, and each task gets one block of either. A section's vector moves once for each block of requests, a
request's once for each block of sections; nothing goes through the driver but their number. A task holds its sections
and reads its requests batch by batch, so its memory doesn't depend on the number of requests.

The notes' paths travel as rows of their own and find their section inside the task, so that a note which holds a large
share of all sections makes no partition larger.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdlake.config import ensure_importable
from mdlake.functions import vectors as V

#: Most bytes of vectors in one block of sections and, as doubles, of requests.
SECTION_BYTES, REQUEST_BYTES = 128 << 20, 512 << 20
#: Blocks are made smaller, down to these bytes of sections and this number of requests, until each core has TASKS_PER_CORE pairs of blocks.
LEAST_SECTION_BYTES, LEAST_REQUESTS, TASKS_PER_CORE = 4 << 20, 512, 3

REQUEST_COLUMNS = ["query_id", "folder_path", "match_threshold", "match_count"]


@dataclass
class Sections:
    """The sections of one block whose vectors have one width, by id; ``paths`` are their notes' (None without any), ``squares`` the squared norms."""

    ids: np.ndarray
    paths: np.ndarray | None
    vectors: np.ndarray
    squares: np.ndarray


def vector_bytes(sections: DataFrame, width: int) -> int:
    """Size of all vectors in memory. They are counted, as files in which vectors repeat are many times smaller."""
    return sections.count() * width * 4


def _block_counts(size: int, tasks: int, n_requests: int, width: int) -> tuple[int, int]:
    """Numbers of section blocks and request blocks: enough for all cores, with few copies of either side."""
    even = math.ceil(math.sqrt(tasks * size / max(1, n_requests * width * 4)))
    section_blocks = min(1 << 20, max(1, -(-size // SECTION_BYTES), min(even, tasks, size // LEAST_SECTION_BYTES)))
    return section_blocks, max(1, -(-n_requests * width * 8 // REQUEST_BYTES), min(tasks // section_blocks, n_requests // LEAST_REQUESTS))


def meet(requests: DataFrame, sections: DataFrame, visit: Callable[[pa.RecordBatch, dict[int, Sections]], Iterator[pa.RecordBatch]], schema,
         paths: DataFrame | None = None, n_requests: int = 1, width: int = 1, given: tuple[str, ...] = (),
         size: int | None = None) -> DataFrame:
    """Call ``visit`` with each batch of requests and each block of sections, these by the width of their vectors.

    requests: REQUEST_COLUMNS and ``query_embedding``. sections: section_id and embedding. paths: section_id and note_path; with it, only the
    sections that it names take part. n_requests, width: how many requests there are, and their vectors' length.
    given: further columns of the requests for ``visit``. size: ``vector_bytes`` of the sections, if known.
    """
    ensure_importable(requests.sparkSession)
    tasks = TASKS_PER_CORE * sections.sparkSession.sparkContext.defaultParallelism
    section_blocks, request_blocks = _block_counts(vector_bytes(sections, width) if size is None else size, tasks, n_requests, width)

    def spread(key: str, own: int, other: int, factor: int, other_factor: int):
        mine = F.pmod(F.xxhash64(key), F.lit(own)) * factor
        return F.explode(F.transform(F.sequence(F.lit(0), F.lit(other - 1)), lambda block: (mine + block * other_factor).cast("int"))).alias("block")

    asked = requests.select(F.lit(None).cast("string").alias("section_id"), F.lit(False).alias("stored"), *REQUEST_COLUMNS, *given,
                            F.col("query_embedding").alias("vector"), spread("query_id", request_blocks, section_blocks, 1, request_blocks))
    of_section = spread("section_id", section_blocks, request_blocks, request_blocks, 1)
    rows = asked.unionByName(sections.filter("section_id IS NOT NULL").select(
        "section_id", F.lit(True).alias("stored"), F.col("embedding").alias("vector"), of_section), allowMissingColumns=True)
    if paths is not None:
        rows = rows.unionByName(paths.select("section_id", F.lit(False).alias("stored"), F.col("note_path").alias("folder_path"), of_section),
                                allowMissingColumns=True)
    with_paths = paths is not None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []

        def of_sections() -> Iterator[pa.RecordBatch]:
            for batch in batches:  # rows without a section id come last
                n = batch.num_rows - batch["section_id"].null_count
                if n:
                    yield batch.slice(0, n)
                if n < batch.num_rows:
                    asked.append(batch.slice(n))
                    return

        held = _by_width(_stored(of_sections(), with_paths))
        if held:
            for batch in itertools.chain(asked, batches):
                yield from visit(batch, held)

    placed = rows.repartitionById(section_blocks * request_blocks, F.col("block")).sortWithinPartitions(F.asc_nulls_last("section_id"), "stored")
    return placed.drop("block").mapInArrow(run, schema)


def _by_width(stored: Iterator[tuple[np.ndarray, np.ndarray | None, pa.ListArray]]) -> dict[int, Sections]:
    parts, matrices = defaultdict(list), {}
    for ids, paths, vectors in stored:
        for width in vectors.value_lengths().unique().drop_null().to_pylist():
            rows, part = V.list_matrix(vectors, width, stored_type=True)
            parts[width].append((ids[rows], None if paths is None else paths[rows], np.einsum("ij,ij->i", part, part, dtype=np.float64)))
            matrix = matrices.setdefault(width, np.empty((0, width), part.dtype))
            matrix.resize((len(matrix) + len(part), width), refcheck=False)  # grows in place, so the vectors are never held twice
            matrix[-len(part) :] = part
    held = {}
    for width, matrix in matrices.items():
        ids, paths, squares = zip(*parts.pop(width))
        held[width] = Sections(np.concatenate(ids), None if paths[0] is None else np.concatenate(paths), matrix, np.concatenate(squares))
    return held


def _stored(batches: Iterator[pa.RecordBatch], with_paths: bool) -> Iterator[tuple[np.ndarray, np.ndarray | None, pa.ListArray]]:
    """Ids, paths and vectors of the sections of sorted rows; each one's path, if there is one, stands in the row before it."""
    last_id, last_path = None, None
    for batch in batches:
        ids = batch["section_id"].to_numpy(zero_copy_only=False)
        stored = batch["stored"].to_numpy(zero_copy_only=False)
        rows, paths = np.flatnonzero(stored), None
        if with_paths:
            given = np.concatenate([[last_path], batch["folder_path"].to_numpy(zero_copy_only=False)])
            named = np.concatenate([[last_id], ids])
            at = np.maximum.accumulate(np.where(np.concatenate([[True], ~stored]), np.arange(len(named)), 0))
            rows = rows[named[at[rows + 1]] == ids[rows]]
            paths = given[at[rows + 1]]
            last_id, last_path = named[at[-1]], given[at[-1]]
        if len(rows):
            yield ids[rows], paths, batch["vector"].take(pa.array(rows))
