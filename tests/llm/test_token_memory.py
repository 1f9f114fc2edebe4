"""What a tokenizing worker remembers stays small on texts without spaces."""

from __future__ import annotations

import random

import pytest

from tallyflow.llm.token_files import Encoder
from tallyflow.llm.tokens import LONGEST_REMEMBERED, TokenCounter, read_tokenizer


@pytest.mark.parametrize("kind", [TokenCounter, Encoder])
def test_unspaced_texts_are_not_remembered(kind):
    worker = kind(read_tokenizer("word_bpe_49k.json"))
    rng = random.Random(1)
    # Made-up unspaced texts, some with closing punctuation.
    for _ in range(20):
        texts = ["".join(chr(rng.randrange(0x4E00, 0x5000)) for _ in range(2000)) + end for end in ("", "!", "x.")]
        split = worker.prepare([*texts, "short words stay", None, ""])
        assert all(chunk in worker.known for chunks in split for chunk in chunks)
    worker.prepare(["short"])
    assert max(map(len, worker.known)) <= LONGEST_REMEMBERED
    assert b"words" in worker.known
