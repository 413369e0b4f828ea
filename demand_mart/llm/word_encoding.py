"""Encode texts with a word-based BPE vocabulary, and decode them again.

White space separates the words of such a vocabulary, so each word has the same tokens
wherever it stands. The frequent words of the collection are compiled into a transducer with
their ids. Every task maps the same file into memory. Words outside it go through the
tokenizer's merges, and a task keeps its latest results.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import re
import shutil
import struct
import tempfile
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_mart.llm.common import map_rows, table
from demand_mart.llm.lexicon import Lexicon, compile_lexicon

#: Words with at least this share of all words are frequent; there can't be more than its inverse.
SHARE = 2e-5
#: Words that a task remembers, and texts that it encodes together.
REMEMBERED, TOGETHER = 400_000, 256

#: Python also splits at these control characters; to the tokenizer they are no space.
CONTROLS = re.compile(r"[\x1c-\x1f]")
SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Texts that these rules take apart; words with other characters are left to the tokenizer.
PLAIN = re.compile(r"[\t-\r -~\xa1\xbf\xc0-\xd6\xd8-\xf6\xf8-\xff]*")
PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-z\xdf-\xf6\xf8-\xff]+|[0-9]|[^\sa-z\xdf-\xf6\xf8-\xff0-9]+")


def is_plain(text: str) -> bool:
    return "<|" not in text and PLAIN.fullmatch(text) is not None


def words_of(text: str) -> list[str]:
    """The pieces of `text` that are merged each on its own: letters, digits and signs, in lower case."""
    if is_plain(text):
        return PARTS.findall(text.lower())
    out = []
    for word in SPACES.split(text) if CONTROLS.search(text) else text.split():
        if is_plain(word):
            out += PARTS.findall(word.lower())
        elif word:
            out.append(word)
    return out


def frequent_words(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """(word, n) of the words with at least `share` of all words, counted over all of `docs`.

    A word with that share overall has it in at least one partition, so each partition only
    sends the words that are frequent in itself. `n` is the sum of what was sent.
    """

    def rows(texts: Iterator[dict]) -> Iterator[tuple]:
        counts: Counter = Counter()
        total = dropped = 0
        for row in texts:
            words = words_of(row["text"] or "")
            total += len(words)
            counts.update(words)
            if len(counts) > 20 / share:  # lossy counting: what goes here has had less than half the share
                floor = max(1, int(total * share / 2) - dropped)
                dropped += floor
                counts = Counter({w: n - floor for w, n in counts.items() if n > floor})
        yield from ((w, n) for w, n in counts.items() if n + dropped >= total * share and len(w) <= 64)

    return map_rows(docs.select("text"), "word string, n long", rows).groupBy("word").agg(F.sum("n").alias("n"))


def open_tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def share_lexicon(spark: SparkSession, words: list[str], tokenizer_file: str) -> str:
    """Compile `words` with their ids and hand the file to all executors; returns its name there."""
    ids = (e.ids for e in open_tokenizer(tokenizer_file).encode_batch(words, add_special_tokens=False))
    folder = tempfile.mkdtemp(prefix="lexicon-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"{os.path.basename(folder)}.bin"
    compile_lexicon(dict(zip(words, ids, strict=True)), os.path.join(folder, name))
    spark.sparkContext.addFile(os.path.join(folder, name))
    return name


class WordEncoder:
    """Gives the ids of words as bytes, little-endian and 32 bits each, and their decoded form."""

    def __init__(self, tokenizer_file: str, lexicon_file: str) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = open_tokenizer(tokenizer_file)
        self.merges = self.tokenizer.model
        self.lexicon = Lexicon(lexicon_file)
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, str] = {}
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        # The vocabulary writes each byte of a letter beyond ASCII as a letter of its own.
        split = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.bytes = {c: split(chr(c))[0][0] for c in range(0xA1, 0x100)}

    def learn(self, words: set[str]) -> None:
        """Make sure that `ids` and `decoded` have all of `words`."""
        if len(self.ids) > REMEMBERED:
            self.ids, self.decoded = {}, {}
        new = list(words.difference(self.ids))
        for word, ids in zip(new, self.lexicon.find(new), strict=True):
            if ids is None and is_plain(word):
                ids = [t.id for t in self.merges.tokenize(word if word.isascii() else word.translate(self.bytes))]
            elif ids is None:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            self.ids[word] = struct.pack(f"<{len(ids)}I", *ids)
            # Without a decoder of its own, such a vocabulary is decoded by joining tokens with spaces.
            self.decoded[word] = " ".join([self.tokens[i] for i in ids])


def encode_texts(docs: DataFrame, tokenizer_file: str, share: float = SHARE, with_ids: bool = False) -> DataFrame:
    """Per row of `docs`: doc_id, tokens, digests of the ids and of the decoded text.

    `with_ids` adds the ids themselves. A null text counts as empty and has no tokens. Every
    row gives a row, also one with a null or repeated id. Other columns aren't read.
    """
    spark = docs.sparkSession
    words = [r.word for r in frequent_words(docs, share).select("word").toLocalIterator()]
    lexicon = share_lexicon(spark, words, tokenizer_file)

    def rows(texts: Iterator[dict]) -> Iterator[tuple]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        encoder = WordEncoder(tokenizer_file, SparkFiles.get(lexicon))
        while some := list(islice(texts, TOGETHER)):
            split = [words_of(row["text"] or "") for row in some]
            encoder.learn({w for own in split for w in own})
            for row, own in zip(some, split, strict=True):
                ids = b"".join(map(encoder.ids.__getitem__, own))
                decoded = " ".join(filter(None, map(encoder.decoded.__getitem__, own)))
                digests = hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()
                yield row["doc_id"], len(ids) // 4, *digests, *([np.frombuffer(ids, "<u4").tolist()] if with_ids else [])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_rows(docs.select("doc_id", "text"), schema + ", ids array<int>" * with_ids, rows)


def document_word_codes(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded and decoded with the 49,000-token vocabulary of TOKENIZER_DIR."""
    return encode_texts(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
