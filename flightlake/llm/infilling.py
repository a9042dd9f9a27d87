"""Fill-in-the-middle training texts: a part of a text moves to its end.

A text is cut into prefix, middle and suffix. A model that has read prefix and
suffix first learns to write what stands between them. Markers tell it which
part it reads.

All texts of a batch lie in one buffer. Each part moves by a distance of its
own, so the distances of a batch are steps at the cuts: written as differences,
their running sum gives the new place of every byte, and one scatter writes all
outputs. The way back gathers the bytes from the same kind of steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.words import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKER = len(PREFIX)
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
ORDER = {"psm": (0, 2, 1), "spm": (2, 0, 1)}     # prefix, middle, suffix as 0, 1, 2
RUN_BYTES = 1 << 15    # places worked out at once; they stay in the processor's cache
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


def token_ends(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where each token of texts that end at ``ends`` ends: white space with the word after it, or what space is left."""
    space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    last = np.append(~space[:-1] & space[1:], True)[:len(data)]
    last[ends[ends > 0] - 1] = True
    return np.flatnonzero(last) + 1


def displaced(data: np.ndarray, start: np.ndarray, shift: np.ndarray, out: np.ndarray, gather: bool = False) -> None:
    """Move the bytes of ``data`` to ``out``: from each ``start`` on, they stand ``shift`` further there.

    To gather, the places counted are those of ``out`` instead, and ``shift``
    leads from there to ``data``.
    """
    steps = np.diff(shift, prepend=0)
    size = len(out if gather else data)
    place = -1
    for first in range(0, size, RUN_BYTES):
        last = min(size, first + RUN_BYTES)
        a, b = np.searchsorted(start, (first, last))
        places = np.ones(last - first, np.int64)
        places[0] += place
        places[start[a:b] - first] += steps[a:b]
        np.cumsum(places, out=places)
        place = places[-1]
        if gather:
            out[first:last] = data[places]
        else:
            out[places] = data[first:last]


def characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def infilled(texts: list[bytes], cuts: list[tuple[int, int]], forms: list[str]) -> tuple[list[tuple], list[bytes]]:
    """Per text: tokens, form, characters of prefix and middle; and the outputs.

    ``cuts`` are large numbers that pick the two cuts among all token ends.
    A text that is empty or contains a marker stays plain.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    found, begins, shifts, ends, markers = [], [], [], [], []
    text_ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    tokens = token_ends(data, text_ends)
    token = at = to = 0
    for text, cut, form, after in zip(texts, cuts, forms, np.searchsorted(tokens, text_ends, "right").tolist(), strict=True):
        n = after - token
        if not text or form != "plain" and any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
            form = "plain"
        if form == "plain":
            parts, order = [(at, at + len(text))], [0]
            found.append((n, form, None, None))
        else:
            places = sorted(c % (n + 1) for c in cut)
            edges = [at, *(int(tokens[token + c - 1]) if c else at for c in places), at + len(text)]
            parts, order = list(zip(edges, edges[1:], strict=False)), ORDER[form]
            found.append((n, form, *(characters(data[a:b]) for a, b in parts[:2])))
        moved = {}
        for marker, part in zip(FORMS.get(form, [b""]), order, strict=True):
            if marker:
                markers.append((to, marker))
            to += len(marker)
            moved[part] = to - parts[part][0]
            to += parts[part][1] - parts[part][0]
        for part, (a, b) in enumerate(parts):
            if b > a:
                begins.append(a)
                shifts.append(moved[part])
        at += len(text)
        token = after
        ends.append(to)
    out = np.zeros(to, np.uint8)
    displaced(data, np.array(begins, np.int64), np.array(shifts, np.int64), out)
    for place, marker in markers:
        out[place:place + MARKER] = list(marker)
    return found, [out[a:b].tobytes() for a, b in zip([0, *ends], ends, strict=False)]


def rebuilt(outputs: list[bytes], forms: list[str]) -> list[bytes]:
    """The texts as they were, from the outputs and their forms alone."""
    data = np.frombuffer(b"".join(outputs), np.uint8)
    begins, shifts, ends = [], [], []
    at = to = 0
    for output, form in zip(outputs, forms, strict=True):
        if form == "plain":
            parts = {0: (0, len(output))}
        else:
            places = [output.index(marker) for marker in FORMS[form]]
            parts = {part: (a + MARKER, b) for part, a, b in
                     zip(ORDER[form], places, [*places[1:], len(output)], strict=True)}
        for part in sorted(parts):
            a, b = parts[part]
            if b > a:
                begins.append(to)
                shifts.append(at + a - to)
            to += b - a
        at += len(output)
        ends.append(to)
    out = np.zeros(to, np.uint8)
    displaced(data, np.array(begins, np.int64), np.array(shifts, np.int64), out, gather=True)
    return [out[a:b].tobytes() for a, b in zip([0, *ends], ends, strict=False)]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, number of tokens ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``percent`` of the texts are cut at two places between tokens, ``suffix_first``
    percent of those come out as suffix, prefix, middle (``spm``), the rest as
    prefix, suffix, middle (``psm``). All choices follow from the seed and the id, so
    rows with equal ids are cut alike, and a null id counts as an empty one. A null
    text is an empty one. Texts that are empty or hold a marker stay plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    form = (F.when(draws[2] % 100 >= percent, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm"))

    @F.arrow_udf(f"struct<{RESULT.replace(' ', ':').replace(',:', ',')}>")
    def fill(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, one, other, forms in batches:
            cuts = list(zip(one.to_pylist(), other.to_pylist(), strict=True))
            forms = forms.to_pylist()
            for at, part in slices(texts):     # each goes back at once, so that few texts are in memory
                rows, outputs = infilled(part, cuts[at.start:at.stop], forms[at.start:at.stop])
                columns = [pa.array([row[i] for row in rows], kind)
                           for i, kind in enumerate((pa.int64(), pa.string(), pa.int64(), pa.int64()))]
                yield pa.StructArray.from_arrays([*columns, pa.array(outputs, pa.binary()).cast(pa.string())],
                                                 ["n", "form", "prefix_chars", "middle_chars", "output"])

    return (docs.select(F.col(id_col), fill(F.col(text_col), draws[0], draws[1], form).alias("filled"))
            .select(id_col, "filled.*"))


def original_text(output: str = "output", form: str = "form"):
    """Column with the text that ``fill_in_middle`` was given, rebuilt from its output."""
    @F.arrow_udf("string")
    def rebuild(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            forms = forms.to_pylist()
            for at, part in slices(outputs):
                yield pa.array(rebuilt(part, forms[at.start:at.stop]), pa.binary()).cast(pa.string())

    return rebuild(F.col(output), F.col(form))
