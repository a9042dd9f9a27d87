"""Token counts of whole texts, without keeping the tokens.

Texts reach the tokenizer in Arrow batches. A long text is first cut at spaces
where no token can span the cut, and the pieces are encoded in groups of about
equal size in bytes, so neither one huge text nor a batch of many long ones
needs much memory. Only the counts leave the Python worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 16_384     # a text is cut at the first safe place after so many
GROUP_BYTES = 1 << 20    # encoded in one call
SAFE_CUT = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


def _piece_counter(model: bytes) -> tuple[Callable[[list[str]], list[int]], int | None]:
    """Counter for a sentencepiece model, and how many characters to skip at a cut."""
    import sentencepiece

    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = map(tokenizer.id_to_piece, range(tokenizer.vocab_size()))
    # A cut is safe if no token has a space inside and each text starts as if after one.
    cut = (not any("▁" in piece.lstrip("▁") for piece in pieces)
           and tokenizer.encode("a b") == tokenizer.encode("a") + tokenizer.encode("b"))
    return lambda texts: list(map(len, tokenizer.encode(texts, num_threads=1))), 1 if cut else None


def _bpe_counter(model: bytes) -> tuple[Callable[[list[str]], list[int]], int | None]:
    """The same for a tokenizer in JSON, which splits words before it merges."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cut = (tokenizer.encode("a b", add_special_tokens=False).ids
           == [i for part in ("a", " b") for i in tokenizer.encode(part, add_special_tokens=False).ids])
    return (lambda texts: [len(x.ids) for x in tokenizer.encode_batch(texts, add_special_tokens=False)],
            0 if cut else None)


def cut_text(text: str, skip: int | None, size: int = PIECE_CHARS) -> list[str]:
    """``text`` in pieces of about ``size`` characters, cut only at safe places."""
    pieces, at = [], 0
    while skip is not None and len(text) - at > size and (cut := SAFE_CUT.search(text, at + size)):
        pieces.append(text[at:cut.start()])
        at = cut.start() + skip
    return [*pieces, text[at:]]


def count_batches(model: bytes, kind: str, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    count, skip = (_piece_counter if kind == ".model" else _bpe_counter)(model)
    for batch in batches:
        totals = np.zeros(len(batch), np.int64)
        rows: list[int] = []
        pieces: list[str] = []
        held = 0
        for row, value in enumerate(batch):
            for piece in cut_text(value.as_py() or "", skip):
                rows.append(row)
                pieces.append(piece)
                held += len(piece)
                if held >= GROUP_BYTES:
                    np.add.at(totals, rows, count(pieces))
                    rows, pieces, held = [], [], 0
        if pieces:
            np.add.at(totals, rows, count(pieces))
        yield pa.array(totals)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, n_bytes, n_tokens and whether that is over ``limit``.

    ``tokenizer`` is a sentencepiece ``.model`` or a tokenizers ``.json`` file
    that this process can read; its content goes along with the job. No begin,
    end or other special token is added. A null text counts as empty and has no
    tokens. Rows with equal ids stay separate rows.
    """
    with open(tokenizer, "rb") as file:
        model = file.read()
    kind = os.path.splitext(tokenizer)[1]

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return count_batches(model, kind, batches)

    return docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        tokens(F.col(text_col)).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
