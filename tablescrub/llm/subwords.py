"""Encode whole texts as subword tokens, exactly as a trained list of merges says, and back.

Merging pairs step by step gives one result, and any two neighbours in it leave the border
between them alone when merged by themselves. So the encoder never merges: an Aho-Corasick
automaton finds the tokens that begin at each letter of a word, the longest is taken, and each
pair of neighbours is looked up in a table of compatible pairs. Where none fits, the last token
is taken back for a shorter one. No position is reached twice, which makes the time linear.
Decoding copies the tokens' texts out of one block by a table of offsets.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablescrub.llm.hashing import text_chunks
from tablescrub.sources.tables import read_table

#: Characters of a text, or tokens, that are handled at a time.
PIECE = 1 << 20

#: Entries that a worker remembers of each kind; it starts anew beyond them.
REMEMBERED = 400_000

#: Added to the last letter of a word, which has tokens of its own.
LAST = 1 << 16

_NEVER = float("inf")


class WordPieces(dict):
    """Token ids, as little-endian 32-bit numbers, of runs without white space; worked out when first asked for.

    The vocabulary file must mark the last letter of a word and drop white space.
    """

    def __init__(self, vocabulary: str) -> None:
        whole, model = Tokenizer.from_str(vocabulary), json.loads(vocabulary)["model"]
        self.end, ids = model["end_of_word_suffix"], model["vocab"]
        if not self.end or whole.decoder is not None:
            raise ValueError("the vocabulary must mark ends of words and have no decoder")
        self.normalise, self.words = whole.normalizer.normalize_str, whole.pre_tokenizer.pre_tokenize_str
        self.special = {t.content: i for i, t in whole.get_added_tokens_decoder().items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        #: The merge that makes each token, and its two parts; single letters have none.
        self.made: dict[int, tuple[int, int, int]] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, list[int]] = {}
        merged = {a + b for a, b in pairs}
        usable = {i for text, i in ids.items() if text not in merged}
        for rank, (left, right) in enumerate(pairs):
            a, b, token = ids[left], ids[right], ids[left + right]
            # Some tokens are never the result of merging: other merges come first.
            if {a, b} <= usable and token not in usable and self.keep_apart(a, b, rank):
                self.made[token] = rank, a, b
                usable.add(token)
        self.tokens = ahocorasick.Automaton()
        for text, i in ids.items():
            if i in usable:
                letters = self._letters(text.removesuffix(self.end)) if text.endswith(self.end) and text != self.end else text
                self.tokens.add_word(letters, (i, len(letters)))
        self.tokens.make_automaton()

    @staticmethod
    def _letters(word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + LAST)

    def keep_apart(self, a: int, b: int, until: float = _NEVER) -> bool:
        """Whether no merge before ``until`` joins letters across the border of tokens a and b.

        The two tokens are taken apart again, last merge first. Each pair that once met at the
        border must have waited longer for its own merge than for one of the merges beside it.
        """
        gone_a = gone_b = until
        while True:
            rank = self.ranks.get((a, b), _NEVER)
            # Equal merges run from left to right.
            if rank < gone_a and rank <= gone_b and rank != _NEVER:
                return False
            of_a, of_b = self.made.get(a), self.made.get(b)
            if of_a and (not of_b or of_a[0] > of_b[0]):
                gone_a, a = of_a[0], of_a[2]
            elif of_b:
                gone_b, b = of_b[0], of_b[1]
            else:
                return True

    def _fit(self, a: int, b: int) -> bool:
        fit = self.compatible.get((a, b))
        if fit is None:
            fit = _remember(self.compatible, (a, b), self.keep_apart(a, b))
        return fit

    def split(self, word: str) -> list[int]:
        """The tokens of one word, given in the letters of the vocabulary."""
        letters = self._letters(word)
        options: list[list[tuple[int, int]]] = [[] for _ in letters]
        for last, (token, length) in self.tokens.iter(letters):
            options[last + 1 - length].append((token, last + 1))
        found: list[int] = []
        starts: list[int] = []
        at = 0
        while at < len(letters):
            while options[at]:
                token, end = options[at].pop()  # the longest that is left
                if not found or self._fit(found[-1], token):
                    found.append(token)
                    starts.append(at)
                    at = end
                    break
            else:
                found.pop()
                at = starts.pop()
        return found

    def __missing__(self, run: str) -> bytes:
        found: list[int] = []
        rest = [run]
        for text in self.special:
            rest = [part for piece in rest for part in _apart(piece, text)]
        for piece in rest:
            if piece in self.special:
                found.append(self.special[piece])
            else:
                for word, _ in self.words(self.normalise(piece)):
                    found += self.known.get(word) or _remember(self.known, word, self.split(word))
        return _remember(self, run, np.array(found, "<u4").tobytes())

    def encode(self, text: str) -> bytes:
        """The token ids of a text."""
        found, at = [], 0
        while at < len(text):
            end = text.find(" ", at + PIECE)
            end = len(text) if end < 0 else end
            runs = text[at:end].replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
            found.append(b"".join(map(self.__getitem__, runs)))
            at = end
        return b"".join(found)


def _remember(seen: dict, key: str | tuple[int, int], value: object) -> object:
    """Keep a value for the next time, unless its key is long; returns the value."""
    if len(seen) >= REMEMBERED:
        seen.clear()
    if len(key) <= 64:
        seen[key] = value
    return value


def _apart(text: str, mark: str) -> list[str]:
    """A text cut before and after each occurrence of a mark."""
    if text == mark or mark not in text:
        return [text]
    parts = text.split(mark)
    return [p for part in parts[:-1] for p in (part, mark) if p] + [p for p in parts[-1:] if p]


class TokenTexts:
    """The texts of all tokens in one block, each after a space, and where each begins."""

    def __init__(self, vocabulary: str) -> None:
        whole = Tokenizer.from_str(vocabulary)
        texts = [" " + (whole.id_to_token(i) or "") for i in range(max(whole.get_vocab().values()) + 1)]
        self.block = np.frombuffer("".join(texts).encode(), np.uint8)
        self.offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])

    def decode(self, ids: bytes) -> bytes:
        """The texts of the tokens with a space between them, as UTF-8."""
        tokens, parts = np.frombuffer(ids, "<u4"), []
        for at in range(0, len(tokens), PIECE):
            piece = tokens[at : at + PIECE]
            starts, sizes = self.offsets[piece], self.offsets[piece + 1] - self.offsets[piece]
            parts.append(self.block[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())].tobytes())
        return b"".join(parts)[1:]


# Kept by each Python worker: building them takes longer than encoding a small batch.
@lru_cache(2)
def word_pieces(vocabulary: str) -> WordPieces:
    return WordPieces(vocabulary)


@lru_cache(2)
def token_texts(vocabulary: str) -> TokenTexts:
    return TokenTexts(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids) for every row of (doc_id, text): token ids as little-endian 32-bit numbers.

    ``vocabulary`` is the content of a tokenizer file, not its path, so workers need no file.
    Null and empty texts have no tokens. Strings of special tokens within a text become those
    tokens. Rows pass one by one: repeated ones and null ids stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_pieces(vocabulary).encode
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text"):
                ids = [encode(data[a:b].tobytes().decode()) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text`` to rows of (doc_id, ids): the tokens as the vocabulary writes them, spaces between."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = token_texts(vocabulary).decode
        for batch in batches:
            for row in range(0, batch.num_rows, 1000):
                part = batch.slice(row, 1000)
                texts = [decode(ids.as_buffer() or b"") if ids.is_valid else b"" for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def document_tokens(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """How many tokens each document has, and digests of its ids and of the text decoded from them.

    The path defaults to the word-based file in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    decoded = decode_texts(encode_texts(read_table(spark, base_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
