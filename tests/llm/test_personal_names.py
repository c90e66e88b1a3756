"""Full names, names that recur, and addresses and numbers as other languages write them."""

from __future__ import annotations

from changelane.llm.surrogates import replace_entities


def test_names_addresses_and_numbers_are_replaced_whole(spark):
    # Invented names, addresses and numbers.
    texts = ["Mrs Anna Schmidt came. Later Schmidt left, and Schmidts stayed; Anna's hat too.",
             "an josé@example.com, müller@example.de", "call +33 6 12 34 56 78 now", "Schmidt without a title"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in replace_entities(docs, "k").collect()}
    words = rows[0].text.replace(",", "").replace("'s", "").split(" ")
    assert words[1] == words[10] != "Anna" and words[2] == words[5] != "Schmidt" and words[8] == "Schmidts"
    assert rows[0].n_entities == 4
    assert "é" not in rows[1].text and "ü" not in rows[1].text
    assert rows[1].n_entities == 2 and rows[1].text.endswith(".de")
    assert rows[2].n_entities == 1 and "12 34 56 78" not in rows[2].text and rows[2].text.endswith(" now")
    assert rows[3].text == texts[3]
