"""Lists of siblings are matched by one rule, whatever their length."""

import pytest

from starforge.llm import html


@pytest.mark.parametrize("k", [3, 150])
def test_a_far_partner_does_not_take_all_others(k):
    paragraphs = lambda word: "".join(f"<p>{word} {i}</p>" for i in range(k))
    page = html.prune(html.parse(f"<div><h1>one</h1>{paragraphs('one')}</div>"))
    other = html.prune(html.parse(f"<div><section>x</section>{paragraphs('two')}<h1>two</h1><h2>x</h2></div>"))
    assert html.align(page, other) == k + 2  # page, div and every paragraph
