"""A task that encodes texts holds the words of few texts at a time."""

import tracemalloc

from changelane.llm.queries import tokenizer_path
from changelane.llm.sentencepiece_codec import Codec

# Texts of few words, made up for this test.
TEXTS = [f"the {k % 50} cats sat on a mat " * 80 for k in range(800)]


def codec() -> Codec:
    with open(tokenizer_path(), "rb") as f:
        return Codec(f.read())


def test_many_texts_take_few_bytes_for_each_character():
    made = codec()
    made.encode(TEXTS[:50])
    tracemalloc.start()
    rows = made.encode(TEXTS)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [text for _, text, _ in rows] == TEXTS
    assert most < 10 * sum(map(len, TEXTS))


def test_a_decoding_unlike_its_word_is_kept():
    made = codec()
    made.encode(["an odd one"])
    # As if the pieces of this word gave other characters.
    made.altered["▁odd"] = b" even"
    assert [text for _, text, _ in made.encode(["an odd one", "an old one"])] == ["an even one", "an old one"]
