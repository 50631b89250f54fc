"""Rearranging texts so that a model learns to fill in their middle.

A text is cut into units (white space with the word after it), and two drawn cuts
make a prefix, a middle and a suffix, which markers put into another order. The
units of a whole block of texts are handled as one Arrow column: split into lists,
flattened with the index of their text, kept by role and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.llm.blocks import byte_view, row_blocks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: White space with the word after it, or white space at the end.
UNIT = rb"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)"
#: A byte that no UTF-8 text holds.
CUT = b"\xff"
FORMS = ["plain", "psm", "spm"]
BLOCK_BYTES = 4 << 20


def _rearranged(texts: pa.Array, draws: list[np.ndarray], rate: int, suffix_first: int) -> list[pa.Array]:
    """(number of units, form, code points of prefix and middle, output) of binary texts."""
    units = pc.split_pattern(pc.replace_substring_regex(texts, UNIT, rb"\1" + CUT), CUT)  # ends in an empty unit
    n = pc.list_value_length(units).to_numpy() - 1
    low, high = (f(draws[0] % (n + 1), draws[1] % (n + 1)) for f in (np.minimum, np.maximum))
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
    begins = np.cumsum(n + 1) - (n + 1)
    ordinal = np.arange(len(flat)) - begins[parent]

    def part(first: np.ndarray, last: np.ndarray) -> pa.Array:
        own = flat.filter(pa.array((ordinal >= first[parent]) & (ordinal < last[parent])))
        offsets = pa.array(np.concatenate([[0], np.cumsum(last - first)]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, own), b"")

    prefix, middle, suffix = part(np.zeros_like(low), low), part(low, high), part(high, n)
    marked = pc.match_substring_regex(texts, b"<[PSM]>").to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (draws[2] % 100 >= rate)
    form = pa.array(np.where(plain, 0, np.where(draws[3] % 100 < suffix_first, 2, 1)), pa.int32())
    output = pc.choose(form, texts, pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, b""),
                       pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, b""))
    chars = [pc.if_else(pa.array(plain), None, pc.utf8_length(x.cast(pa.string())).cast(pa.int64())) for x in (prefix, middle)]
    return [pa.array(n, pa.int64()), pa.array(FORMS).take(form), *chars, output.cast(pa.string())]


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text in the form it is trained in.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of those
    as suffix, prefix, middle (``spm``), the others as prefix, suffix, middle
    (``psm``). A text's form and cuts follow from ``seed`` and its id alone, so
    equal ids get equal draws; a null id draws like an empty one. A null text is
    empty. Empty texts and texts that hold a marker stay ``plain``. Returns
    ``doc_id, n`` (units), ``form, prefix_chars, middle_chars`` (null if plain)
    and ``output``; :func:`restored` gives the text back. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_blocks(byte_view(batch.column(1))[1], BLOCK_BYTES):
                ids, texts, *draws = (c.slice(first, last - first) for c in batch.columns)
                rows = _rearranged(pc.fill_null(texts.cast(pa.binary()), b""), [d.to_numpy() for d in draws], rate, suffix_first)
                yield pa.RecordBatch.from_arrays([ids, *rows], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"), *drawn).mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of an output of :func:`fill_in_middle`."""
    parts = F.split(F.col(output), "<[PSM]>")
    ordered = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    whole = {name: F.concat(*[F.get(parts, F.lit(i)) for i in order]) for name, order in ordered.items()}
    return F.when(F.col(form) == "psm", whole["psm"]).when(F.col(form) == "spm", whole["spm"]).otherwise(F.col(output))
