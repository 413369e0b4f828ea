"""Count the tokens of texts of any length with a sentencepiece model.

A long text is encoded in chunks that overlap. Two neighbouring encodings are spliced at a
boundary inside the overlap that both have and that the vocabulary proves stable: a space
after another character. No piece of the vocabulary holds a space after another character, so
no merge ever crosses such a place, and the tokens on either side don't depend on each other.
Where the overlap has no such boundary, it is widened, up to the whole text if need be.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from demand_mart.llm.common import map_rows, table

CHUNK = 16_384
OVERLAP = 256
SPACE = "▁"  # how the vocabulary writes a space


class ChunkedCounter:
    """Counts the tokens of one text after the other."""

    def __init__(self, model_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.chunk, self.overlap = chunk, overlap
        crossing = re.compile(f"[^{SPACE}]{SPACE}")
        self.stable = not any(crossing.search(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size()))

    def _starts(self, data: bytes, start: int, end: int) -> list[int]:
        """Where the tokens of data[start:end] start, as offsets in `data`."""
        pieces = self.model.encode(data[start:end].decode(), return_type="proto").pieces
        return [start + p.begin for p in pieces]

    def count(self, text: str) -> int:
        data = text.encode()
        if len(data) <= self.chunk or not self.stable:
            return len(self.model.encode(text))
        total, spliced = 0, 0  # the tokens before `spliced` are counted
        end = character_start(data, self.chunk)
        tokens = self._starts(data, 0, end)
        while end < len(data):
            next_end, overlap = character_start(data, end + self.chunk), self.overlap
            # The model puts a space before every chunk, which stands for the one at `spliced`.
            first = spliced + 1 if spliced else 0
            while True:
                start = character_start(data, max(end - overlap, first))
                following = self._starts(data, start, next_end)
                at = self._common_boundary(data, start, end, tokens, following)
                if at is not None:
                    total += bisect_left(tokens, at) - bisect_left(tokens, spliced)
                    spliced = at
                if at is not None or start == first:  # or both chunks are encoded as one
                    break
                overlap *= 4
            tokens, end = following, next_end
        return total + len(tokens) - bisect_left(tokens, spliced)

    @staticmethod
    def _common_boundary(data: bytes, start: int, end: int, left: list[int], right: list[int]) -> int | None:
        """The first stable place of the overlap where tokens of both encodings start."""
        ours = set(left[bisect_left(left, start + 1) :])
        for at in right[: bisect_left(right, end)]:
            if at > start and at in ours and data[at] == 0x20 and data[at - 1] != 0x20:
                if not data.endswith(SPACE.encode(), start, at):
                    return at
        return None


def character_start(data: bytes, at: int) -> int:
    """The start of the UTF-8 character that covers `at`, or the end of `data`."""
    if at >= len(data):
        return len(data)
    while data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per row of `docs`: doc_id, bytes, tokens, and whether the tokens exceed `limit`.

    A null text counts as empty. Rows are independent: repeated rows and ids, also null
    ones, each give a row. Other columns aren't read.
    """

    def rows(texts: Iterator[dict]) -> Iterator[tuple]:
        counter = ChunkedCounter(model_file)
        for row in texts:
            text = row["text"] or ""
            n = counter.count(text)
            yield row["doc_id"], len(text.encode()), n, n > limit

    return map_rows(
        docs.select("doc_id", "text"),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean",
        rows,
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents under the 32,000-piece vocabulary of TOKENIZER_DIR."""
    return count_tokens(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
