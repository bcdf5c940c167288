"""Fill-in-the-middle examples: a text is cut in three and its middle put last.

The cuts lie between units (a word with the white space before it).  Every batch
goes through Arrow compute kernels only: split into lists of units, flatten them
beside their row numbers, filter the units of each part, rebuild lists and join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from textmill.llm.arrow_text import in_blocks

UNIT = rb"([ \t-\r]*[^ \t-\r]+|[ \t-\r]+)"
#: A byte that no UTF-8 text holds.
UNIT_END = b"\xff"
MARKERS = ("<P>", "<S>", "<M>")
EXAMPLE = "n long, form string, prefix_chars long, middle_chars long, output string"


def _rest(number: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(number, pc.multiply(pc.divide(number, divisor), divisor))


def cut_and_arrange(texts: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Cut every text at two places drawn from ``first`` and ``second`` and arrange the parts by ``form``."""
    marked = pc.replace_substring_regex(texts.cast(pa.binary()), pattern=UNIT, replacement=rb"\1" + UNIT_END)
    units = pc.split_pattern(marked, pattern=UNIT_END)
    n = pc.subtract(pc.list_value_length(units).cast(pa.int64()), 1)
    flat, row = pc.list_flatten(units), pc.list_parent_indices(units)
    starts = pa.array(units.offsets.to_numpy()[:-1] - units.offsets[0].as_py(), pa.int64())
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), pc.take(starts, row))

    places = pc.add(n, 1)
    one, two = _rest(first, places), _rest(second, places)
    none = pc.multiply(n, 0)
    ends = [none, pc.min_element_wise(one, two), pc.max_element_wise(one, two), n]
    parts = []
    for begin, end in zip(ends, ends[1:]):
        inside = pc.and_(pc.greater_equal(ordinal, pc.take(begin, row)), pc.less(ordinal, pc.take(end, row)))
        offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(pc.subtract(end, begin))])
        lists = pa.ListArray.from_arrays(offsets.cast(pa.int32()), pc.filter(flat, inside))
        parts.append(pc.binary_join(lists, b"").cast(pa.string()))
    prefix, middle, suffix = parts

    plain = pc.equal(form, "plain")
    join = lambda *pieces: pc.binary_join_element_wise(*pieces, "")
    output = pc.case_when(pc.make_struct(plain, pc.equal(form, "psm")), texts,
                          join("<P>", prefix, "<S>", suffix, "<M>", middle),
                          join("<S>", suffix, "<P>", prefix, "<M>", middle))
    chars = lambda part: pc.if_else(plain, None, pc.utf8_length(part).cast(pa.int64()))
    return pa.StructArray.from_arrays([n, form, chars(prefix), chars(middle), output],
                                      names=["n", "form", "prefix_chars", "middle_chars", "output"])


def infilling_example(doc_id: str | Column, text: str | Column, seed: int = 42, percent: int = 50,
                      spm_percent: int = 80) -> Column:
    """Each text as a training example, with the number of units ``n`` (a struct, see ``EXAMPLE``).

    ``percent`` of the texts are rearranged: of these, ``spm_percent`` as
    ``<S>suffix<P>prefix<M>middle`` (form ``spm``), the rest as
    ``<P>prefix<S>suffix<M>middle`` (``psm``).  The others stay ``plain``, as do
    empty and null texts, texts that hold a marker, and those without an id.
    Draws depend on ``seed`` and ``doc_id`` only, so a rerun, or a row that
    repeats, gives the same example.
    """
    doc_id, text = (F.col(c) if isinstance(c, str) else c for c in (doc_id, text))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    draw = lambda i: F.coalesce(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long"), F.lit(0))
    held = F.lit(False)
    for marker in MARKERS:
        held = held | text.contains(marker)
    plain = text.isNull() | (text == "") | held | doc_id.isNull() | (draw(2) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < spm_percent, "spm").otherwise("psm")

    @F.arrow_udf(EXAMPLE)
    def arrange(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for block in in_blocks(batches):
            yield cut_and_arrange(*block)

    return arrange(text, form, draw(0), draw(1))


def original_text(form: str | Column, output: str | Column) -> Column:
    """The text that an example was made from, rebuilt from its form and output."""
    form, output = (F.col(c) if isinstance(c, str) else c for c in (form, output))
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
