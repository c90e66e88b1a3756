"""What pages show and hide by their attributes, in drawings and in formulas."""

from __future__ import annotations

import pytest

from changelane.llm.html_rendering import render


@pytest.mark.parametrize(("page", "text"), [
    ('<body title="the hidden cost"><p aria-label="a hidden gem">seen', "seen"),
    ('<p data-x="style=display:none">seen', "seen"),
    ("<p>a<p hidden>b<p HIDDEN=''>c<p style='color:red; Display : none !important'>d<p style=visibility:hidden>e", "a"),
    ('<p style="background:url(x;display:none)">seen', "seen"),
    ("<p>a <svg><title>no</title><defs/><path d='M0'/><text>b</text><text>c</text> no</svg> d", "a b c d"),
    ("<p>a <math><mi>x</mi><mo>=</mo><mspace/><mn>1</mn><annotation>no</annotation></math> b", "a x=1 b"),
])
def test_visible_text(page, text):
    assert render(page) == text
