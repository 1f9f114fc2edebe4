"""Token counts of whole texts by rank-synchronous merging.

The pre-tokens that a batch of texts adds are held as one ragged array of
symbols. In each round every pre-token applies its own lowest-ranked pair, all
of them at once; when no pair is left, the surviving symbols are the tokens.
Counts of white-space-separated chunks are remembered, so common words are
merged once per worker.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tallyflow.llm.stages import add_text_columns
from tallyflow.tables import load_table

#: Chunks that a worker remembers, and bytes from which one is forgotten first.
REMEMBERED, LONG_CHUNK = 1_200_000, 9
#: Bytes beyond which a chunk is known for one batch only: texts without spaces are single chunks.
LONGEST_REMEMBERED = 64
_CLOSING = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Tokens that fit a training sequence.
SEQUENCE_TOKENS = 2048


class ChunkedTokenizer:
    """A tokenizer and how texts may be cut for it without changing their tokens.

    If it drops white space, tokens never span it, and a text is the sum of its
    chunks. If it lower-cases too, chunks may be looked up in lower case. Texts
    with one of its special strings are left to the library as a whole.
    """

    def __init__(self, source: str) -> None:
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.chunked = self.encode("x y\n\tz") == self.encode("x") + self.encode("y") + self.encode("z")
        self.lowered = self.encode("ABCXYZ") == self.encode("abcxyz")
        self.trimmed = self.chunked and all(self.encode(w + "!,") == self.encode(w) + self.encode("!,") for w in ("ab", "7", "\u00e9"))
        self.known: dict = {}
        self.passing: list[bytes] = []

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def chunks(self, text: str) -> list[bytes] | None:
        """The text's chunks, or None if they may not be tokenized apart."""
        if not self.chunked or self.has_special(text):
            return None
        data = text.encode("utf-8", "surrogatepass")
        return (data.lower() if self.lowered else data).split()

    def has_special(self, text: str) -> bool:
        data = text.encode("utf-8", "surrogatepass").lower()
        return any(s in data for s in self.special)

    def prepare(self, texts: list[str | None]) -> list[list[bytes] | None]:
        """The chunks of each text, all of them known from here on.

        The longest ones are forgotten with the next batch, so what is known has a bound in
        bytes. If too many are known, the long ones go, which seldom recur.
        """
        for chunk in self.passing:
            self.known.pop(chunk, None)
        if len(self.known) > REMEMBERED:
            short = {chunk: value for chunk, value in self.known.items() if len(chunk) < LONG_CHUNK}
            self.known = short if len(short) < REMEMBERED // 2 else {}
        split = [self.chunks(t or "") for t in texts]
        self.learn(set().union(*filter(None, split)).difference(self.known))
        return split

    def tokenize(self, chunks: list[bytes]) -> list:
        """What is to be remembered of each chunk; that of a longer one is the sum of its parts."""
        raise NotImplementedError

    def learn(self, chunks: set[bytes]) -> None:
        """Remember new chunks. Closing punctuation is looked up apart from its word."""
        parts: dict[bytes, tuple[bytes, bytes]] = {}
        for chunk in chunks if self.trimmed else ():
            word = chunk.rstrip(_CLOSING)
            if word and len(word) < len(chunk) and (word[-1:].isalnum() or word.decode("utf-8", "surrogatepass")[-1].isalpha()):
                parts[chunk] = word, chunk[len(word) :]
        whole = (chunks - parts.keys()).union(*parts.values()) - self.known.keys()
        if whole:
            ordered = sorted(whole)
            self.known.update(zip(ordered, self.tokenize(ordered), strict=True))
        self.known.update((chunk, self.known[word] + self.known[rest]) for chunk, (word, rest) in parts.items())
        self.passing = [chunk for chunk in (*whole, *parts) if len(chunk) > LONGEST_REMEMBERED]


class TokenCounter(ChunkedTokenizer):
    """Counts the tokens of byte-level BPE vocabularies with its own merging."""

    def __init__(self, source: str) -> None:
        super().__init__(source)
        model = json.loads(source)["model"]
        vocabulary = model["vocab"]
        self.size = len(vocabulary)
        self.suffix = model.get("end_of_word_suffix") or ""
        self.symbols = {s: i for s, i in vocabulary.items() if len(s) == 1 or (self.suffix and s[1:] == self.suffix)}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], dtype=np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)

    def pieces(self, text: str) -> list[str]:
        """Pre-tokens of a text, in the vocabulary's alphabet."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def merge(self, pieces: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        counts = np.ones(len(pieces), dtype=np.int64)
        if not pieces:
            return counts
        end = self.suffix
        symbols = np.array([self.symbols[s] for p in pieces for s in (*p[:-1], p[-1] + end)], dtype=np.int64)
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        while len(symbols) > 1:
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.where((self.pairs[at] == pair) & (owner[:-1] == owner[1:]), self.order[at], len(self.pairs))
            rank = np.append(rank, len(self.pairs))
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(rank, starts)
            # A pre-token without a pair left is done.
            done = lowest == len(self.pairs)
            counts[owner[starts[done]]] = lengths[done]
            live = np.repeat(~done, lengths)
            chosen = live & (rank == np.repeat(lowest, lengths))
            # In a run of overlapping pairs (aaa), every second one starts a merge.
            run = np.flatnonzero(chosen)
            fresh = np.diff(run, prepend=-2) != 1
            first = np.maximum.accumulate(np.where(fresh, np.arange(len(run)), 0))
            run = run[(np.arange(len(run)) - first) % 2 == 0]
            symbols[run] = self.merged[rank[run]]
            live[run + 1] = False
            symbols, owner = symbols[live], owner[live]
        return counts

    def tokenize(self, chunks: list[bytes]) -> list[int]:
        """Number of tokens of each chunk."""
        text = " ".join(c.decode("utf-8", "surrogatepass") for c in chunks)
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) == 32)
        if len(spaces) != len(chunks) - 1:  # a chunk holds other white space, or is nothing else
            return [int(self.merge(self.pieces(c.decode("utf-8", "surrogatepass"))).sum()) for c in chunks]
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        distinct: dict[str, int] = {}
        kinds = np.array([distinct.setdefault(piece, len(distinct)) for piece, _ in found], np.int64)
        chunk = np.searchsorted(spaces, np.array([start for _, (start, _) in found], np.int64))
        return np.bincount(chunk, self.merge(list(distinct))[kinds], len(chunks)).astype(int).tolist()

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text; a missing one has none."""
        split = self.prepare(texts)
        return [
            sum(map(self.known.__getitem__, chunks)) if chunks is not None else self._whole(text or "")
            for text, chunks in zip(texts, split, strict=True)
        ]

    def _whole(self, text: str) -> int:
        if self.has_special(text):
            return len(self.encode(text))
        return int(self.merge(self.pieces(text)).sum())


@lru_cache(maxsize=2)
def _counter(source: str) -> TokenCounter:
    return TokenCounter(source)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer's JSON, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, as the tokenizers library counts without added special tokens.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer. A missing text has
    no tokens. A column named ``n_tokens`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def start() -> Callable[[list[str | None]], list]:
        counter = _counter(shared.value)
        return lambda texts: [[n for at in range(0, len(texts), 500) for n in counter.count(texts[at : at + 500])]]

    return add_text_columns(docs, start, [T.StructField("n_tokens", T.LongType())], text)


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed a training sequence."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return count_tokens(docs, read_tokenizer("word_bpe_49k.json")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    )
