"""Fill-in-the-middle examples: a text is cut in three, and its middle moved to the end.

A model trained on such texts learns to write what stands between a beginning and an end. Cuts fall
between words. Where the k-th word of a document ends is looked up in a learned rank index over all word
boundaries (:mod:`shiftlake.llm.rank_index`).

Which documents are rearranged, how, and where they are cut depends only on their id and the seed, so a
corpus can be prepared again, or by other tools, with the same result.

Rules for odd rows: a null text is an empty one; an empty text, and one that contains a marker itself,
stays plain; a row without an id is cut as if its id were empty; repeated rows give the same output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.rank_index import RankIndex
from shiftlake.llm.words import NON_SPACE, Texts, Words, map_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred documents, how many are rearranged, and of a hundred such, how many start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
SEED = 42

_RESULT = "n bigint, prefix_chars bigint, middle_chars bigint, output string"


def boundaries(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all units and, for each row, the number of units before it.

    A unit is a word with the white space before it; white space at the end of a text is one more.
    """
    words = Words.of(texts, NON_SPACE)
    last = np.where(words.counts > 0, np.append(words.end, 0)[words.first[1:] - 1], texts.bounds[:-1])
    trailing = last < texts.bounds[1:]
    ends = np.sort(np.append(words.end, texts.bounds[1:][trailing]))
    return ends, np.append(0, np.cumsum(words.counts + trailing))


def _rearrange(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = Texts.of(batch.column("text"))
    ends, first = boundaries(texts)
    n = np.diff(first)
    index = RankIndex.fit(np.append(0, ends))
    drawn = [batch.column(c).to_numpy() % (n + 1) for c in ("cut_a", "cut_b")]
    # The boundary after k units of a row is the k-th after those of the rows before it.
    cuts = [np.where(k > 0, index.values(first[:-1] + k), texts.bounds[:-1]) for k in (np.minimum(*drawn), np.maximum(*drawn))]
    chars = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
    moved = ~pa.compute.equal(batch.column("form"), "plain").to_numpy(zero_copy_only=False)
    held, form = texts.data.tobytes(), batch.column("form").to_pylist()
    output = [
        arrange(held[a:b], held[b:c], held[c:d], f)
        for a, b, c, d, f in zip(texts.bounds[:-1].tolist(), cuts[0].tolist(), cuts[1].tolist(), texts.bounds[1:].tolist(), form)
    ]
    lengths = [pa.array(chars[b] - chars[a], mask=~moved) for a, b in ((texts.bounds[:-1], cuts[0]), (cuts[0], cuts[1]))]
    kept = [batch.column(c) for c in ("doc_id", "form")]
    columns = [*kept, pa.array(n), *lengths, pa.array(output, pa.binary()).cast(pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "form", "n", "prefix_chars", "middle_chars", "output"])


def arrange(prefix: bytes, middle: bytes, suffix: bytes, form: str) -> bytes:
    """The parts in the order of ``form``: prefix first (psm), suffix first (spm) or untouched (plain)."""
    if form == "plain":
        return prefix + middle + suffix
    head, tail = PREFIX.encode() + prefix, SUFFIX.encode() + suffix
    return (head + tail if form == "psm" else tail + head) + MIDDLE.encode() + middle


def fill_in_middle(docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """(doc_id, form, n, prefix_chars, middle_chars, output) for each row of ``docs`` (doc_id, text).

    ``n`` counts the units of the text, the other two the characters before the middle and in it (NULL where
    ``form`` is plain). ``rearranged`` and ``suffix_first`` are percentages.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(number: int) -> Column:
        return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("bigint")

    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (draw(2) % 100 >= rearranged)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select("doc_id", text.alias("text"), form.alias("form"), draw(0).alias("cut_a"), draw(1).alias("cut_b"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, "text", _rearrange, f"doc_id {id_type}, form string, {_RESULT}")


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given, from its output and form."""
    parts = F.split(output, "<[PSM]>")
    swapped = F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "plain", output).when(form == "spm", swapped).otherwise(F.concat(parts[1], parts[3], parts[2]))
