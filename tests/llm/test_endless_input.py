"""Input that used to keep a task busy for good."""

from __future__ import annotations

import time

import pytest

from changelane.llm import decontamination, html_rendering, surrogates


@pytest.mark.parametrize(("page", "text"), [
    ("<p>x</p><" + "a" * 300_000, "x\n\n<" + "a" * 300_000), ("<a" * 100_000, "<a" * 100_000),
    ("a > b <c <!-- never closed <d", "a > b <c"), ("<b>1</b> < 2 <!-- x --> <i", "1 < 2 <i")])
def test_tags_without_an_end(page, text):
    start = time.monotonic()
    assert html_rendering.render(page) == text
    assert time.monotonic() - start < 10


def test_address_form_with_few_free_values(spark):
    # Made-up addresses: 60 of the 100 that this form has.
    texts = [(k, f"write to {k // 10}@{k % 10}.com now") for k in range(60)]
    found = surrogates.replace_entities(spark.createDataFrame(texts, "doc_id long, text string"), key="test").collect()
    made = {r.text for r in found}
    assert len(made) == 60 and not made & {t for _, t in texts}


def test_passage_of_one_repeated_character():
    passages = decontamination.Passages([("zeros", "0" * 200)], 8, 0.08)
    began = time.monotonic()
    found = list(passages.find("0" * 60_000))
    ends = [0, *(end for _, _, end, _ in found)]
    assert all(end - start == 200 and edits == 0 for _, start, end, edits in found)
    assert all(0 <= start - end < 200 for end, (_, start, _, _) in zip(ends, found, strict=False)) and ends[-1] > 59_800
    assert time.monotonic() - began < 10
