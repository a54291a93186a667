"""A worker's encoder goes when another operator needs the memory, and comes back when asked for."""

import os
import weakref

from stratus.llm import encoding, memos, words


def test_encoder_is_dropped_and_made_again(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    encoder = encoding._transducer(ranks)
    ids = encoder["encoding"]
    held = weakref.ref(encoder.vocabulary)
    memos.make_room()
    assert encoder["encodings"]  # a task that is still at work goes on
    del encoder
    assert held() is None
    assert encoding._transducer(ranks)["encoding"] == ids


def test_an_operator_keeps_its_own_memo_when_it_makes_room(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    encoder = encoding._transducer(ranks)
    words.numbered([b"some", b"words"])
    memos.make_room(encoding._transducer)
    assert encoding._transducer(ranks) is encoder
    assert not words._numbers
