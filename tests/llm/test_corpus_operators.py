"""Every corpus operator on small rows with odd ones among them, against plain versions of its rule."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from changelane.llm import decontamination, hash_tree_sharding, html_rendering, jaccard_join
from changelane.llm import quality_rules, sentencepiece_codec, suffix_dedup, surrogates, toxicity
from changelane.llm import url_templates
from changelane.llm.queries import tokenizer_path

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me") for b in ("n", "ra", "sto", "vi", "x", "lle")]
DOCS = "doc_id long, text string, keys int, row int"  # two columns that clash with inner names


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(("", "", ",", ".")) for _ in range(n))


def table(spark, texts: list[str | None]):
    return spark.createDataFrame([(i, t, 7, 8) for i, t in enumerate(texts)], DOCS)


def test_html_layout():
    page = """<title>no</title><h1>Big &amp; small</h1><p>one  <b>two</b><p hidden>gone</p>
      <ol><li>a<li>b<ul><li>c</ul></ol><table><tr><th>x<th>long<tr><td>longer<td>1</table>
      <script>"</p>"</script>5 < 6<pre>  k
 l</pre>"""
    assert html_rendering.render(page).split("\n") == [
        "Big & small", "", "one two", "", "1. a", "2. b", "  - c", "", "x       long", "longer  1", "",
        "5 < 6", "", "  k", " l"]


@pytest.mark.parametrize("page", ["", "<", "<p", "<a href='", "</td></p>", "<td>x", "<b>" * 3000 + "x", "<!--", "<table><tr>"])
def test_html_broken_pages_end(page):
    assert html_rendering.render(page) in ("", "<", "<p", "<a href='", "x")


def test_html_rows(spark):
    pages = spark.createDataFrame([(1, None, "t"), (2, "", "t"), (3, "<p>a", "t"), (3, "<p>a", "t")],
                                  "page_id long, html string, text string")
    rows = html_rendering.extract_text(pages).collect()
    assert sorted(map(tuple, rows)) == [(1, None), (2, ""), (3, "a"), (3, "a")]


def brute_classes(texts: list[str | None], words: int, percent: int) -> list[int]:
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    name = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and name[a] != name[b]:
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = [new if n == old else n for n in name]
    return name


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_share_a_class(spark, words, percent):
    texts = [None, "", " \n", "one", "one", "One two", "a b c"]
    for seed in range(12):
        base = prose(seed, 20 + 40 * seed).split(" ")
        for step in range(4):  # each copy changes the one before it, which makes chains
            texts.append(" ".join(base))
            base[(7 * step + seed) % len(base)] = "new"
    texts += [prose(99, 200)] * 3
    got = jaccard_join.similarity_classes(table(spark, texts), words=words, percent=percent, tile=5)
    found = {r.doc_id: r.component_id for r in got.collect()}
    assert [found[i] for i in range(len(texts))] == brute_classes(texts, words, percent)


def test_token_ids_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " ", "  two  spaces ", "<s> plain </s>", "日本\t😀\n", "a▁b", prose(1, 300), prose(1, 300)]
    rows = {r.doc_id: r for r in sentencepiece_codec.encode(table(spark, texts), path).collect()}
    assert rows[0].token_ids is None and rows[0].n_tokens == 0 and rows[1].token_ids == []
    assert all(rows[i].roundtrip and rows[i].parity for i in range(1, len(texts)))
    assert rows[3].decoded == texts[3] and rows[7].token_ids == rows[8].token_ids


def test_parity_is_verified_for_every_text(spark):
    rows = sentencepiece_codec.encode(table(spark, [prose(k, 20) for k in range(40)]), tokenizer_path()).collect()
    assert [r.parity for r in rows] == [True] * 40


def test_ids_and_parity_by_word_are_those_of_whole_texts(spark):
    import sentencepiece

    pick = random.Random(5)
    signs = ["a", "th", "e", "ing", " ", "  ", "▁", "\n", "\t", "\r\n", "é", "e\u0301", "日本", "語", "😀", "\u200b", "\0", "0", "12", "<s>", "<0x41>", ".", "ß"]
    texts = ["".join(pick.choices(signs, k=pick.randrange(1, 40))) for _ in range(2000)]
    with open(tokenizer_path(), "rb") as f:
        codec = sentencepiece_codec.Codec(f.read())
    plain = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path())
    assert codec.plain and codec.by_word
    for text, (ids, _, parity) in zip(texts, codec.encode(texts), strict=True):
        assert parity == (plain.encode(text) == ids.tolist()), text
    # A word that the two libraries would encode differently takes the parity of its texts away.
    codec.differing.add("▁odd")
    assert [r[2] for r in codec.encode(["an odd one", "an even one"])] == [False, True]


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults stand for toxic words.
    texts = [prose(i, 60) + (" zorgface you blimpwit zorgface" if i % 4 == 0 else "") for i in range(200)]
    docs = table(spark, [*texts, None, ""])
    labels = docs.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    rows = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((rows[i] >= 0.3) == (i % 4 == 0) for i in range(120, 200))
    assert 0 <= rows[200] == rows[201] < 0.3
    blank = toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).agg(F.max("score")).first()[0]
    assert blank == 0


def test_toxic_words_rare_among_toxic_texts_count(spark):
    # Made-up insults, each in 2 or 3 of 200 toxic examples; the other words are as in clean texts.
    insults = ["".join(random.Random(k).choices("abcdefghijklmnopqrstuvwxyz", k=9)) for k in range(80)]
    texts = [prose(i, 40) + (f" {insults[i // 2 % 80]} you {insults[i // 2 % 80]}" if i % 2 else " and you") for i in range(480)]
    docs = table(spark, texts)
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    rows = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert min(rows[i] for i in range(401, 480, 2)) > max(rows[i] for i in range(400, 480, 2))


def test_block_index_finds_the_nearest():
    pick = np.random.default_rng(3)
    rows = [(np.sort(pick.choice(60, 5, replace=False)), pick.random(5)) for _ in range(700)]
    rows = [(t, w / np.sqrt(w @ w)) for t, w in rows] + [(np.zeros(0, int), np.zeros(0))]
    plain = np.zeros((len(rows), 60))
    for k, (t, w) in enumerate(rows):
        plain[k, t] = w
    total = pick.integers(1, 4, len(rows)).astype(float)
    index = toxicity.Neighbours(np.concatenate([t for t, _ in rows]), np.concatenate([w for _, w in rows]),
                                np.cumsum([0, *(len(t) for t, _ in rows)]), 60, total, np.zeros(len(rows)))
    for e in range(0, 700, 10):
        cosine = plain @ plain[e]
        order = np.argsort(-cosine)
        held = np.cumsum(total[order] - (order == e))
        wanted = np.flatnonzero((cosine >= cosine[order[np.searchsorted(held, 9)]] - 1e-9) & (cosine > 1e-9))
        found, near = index.nearest(*rows[e], 9, without=e)
        assert sorted(found) == wanted.tolist() and near == pytest.approx(cosine[found])


def test_url_parts_and_rules(spark):
    urls = [None, "none", "HTTP://WWW.Example.COM/en/a?b#c", "x://example.com/en/", "x://a.net/fr/1", "x://b.org?q=/x", "x://b.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([], "page_id long, good int")
    rows = {r.page_id: tuple(r)[1:5] for r in url_templates.judge(pages, labels).collect()}
    assert [rows[i] for i in range(7)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        ("example.com", "/en/", "example.com/en/", "block"), ("a.net", "/fr/1", "net/fr/", "block"),
        ("b.org", "", None, "allow"), ("b.org", "", None, "allow")]


def test_url_templates_with_bad_pages_are_rejected(spark):
    pages = spark.range(400).selectExpr(
        "id as page_id", "concat('http://h.org/', if(id % 4 = 0, 'ads', 'wiki'), '/', id) as url")
    labels = pages.where("page_id < 200").selectExpr("page_id", "if(page_id % 4 = 0, 0, 1) as good")
    bad = url_templates.judge(pages, labels).where("verdict = 'block'")
    assert {r.page_id for r in bad.collect()} == set(range(0, 400, 4))


def test_shards_are_even_gapless_and_stable(spark):
    tree = hash_tree_sharding.even_tree(16)
    grown = hash_tree_sharding.with_new_shard(tree, 16)
    rows = hash_tree_sharding.number_slots(
        hash_tree_sharding.assign(spark.range(20_000).withColumnRenamed("id", "doc_id"), "doc_id", tree, grown), "doc_id", 5).toPandas()
    assert all(sorted(g.slot) == list(range(len(g))) and 1000 < len(g) < 1500 for _, g in rows.groupby("shard"))
    moved = rows[rows.shard != rows.grown_shard]
    assert set(moved.grown_shard) == {16} and 900 < len(moved) < 1500


def test_benchmark_passages_with_edits_are_found(spark):
    passages = [prose(100 + k, 40) for k in range(5)] + [None, "", "x"]
    edited = passages[1].replace("ki", "kI", 3)[:-4] + "zz" + passages[1][-4:]
    docs = table(spark, [None, "", prose(1, 300), f"{prose(2, 50)} {passages[0].upper()} {prose(3, 50)}", edited])
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    found = decontamination.find_passages(docs, items, block_chars=300).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 0), (4, 1)}
    row = next(r for r in found if r.doc_id == 3)
    assert row.edits == 0 and abs(row.start - len(prose(2, 50)) - 1) <= 1
    assert decontamination.drop_contaminated(docs, items).count() == 3


def test_surrogates_keep_form_and_identity(spark):
    # Invented addresses, numbers and names.
    texts = [None, "", "plain text 12.5", "ask ann.b7@mail.example.com or +1 (212) 555-0101, ann.b7@mail.example.com",
             "from 10.2.33.4. card 4111111111111111", "Mrs. Jones met Mr. SMITH", "again 10.2.33.4"]
    rows = {r.doc_id: r for r in surrogates.replace_entities(table(spark, texts), "k").collect()}
    assert [rows[i].text for i in range(3)] == texts[:3]
    mail, other = rows[3].text.split(" ")[1], rows[3].text.split(" ")[-1]
    assert mail == other != "ann.b7@mail.example.com" and mail.endswith(".com") and len(mail) == 23
    address = rows[6].text.split(" ")[1]
    assert address != "10.2.33.4" and rows[4].text.startswith(f"from {address}. card ")
    assert "Jones" not in rows[5].text and "SMITH" not in rows[5].text and rows[5].text.split("Mr. ")[1].isupper()


def test_surrogates_of_many_addresses_are_distinct(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('Herr N', char(97 + id % 26), char(97 + id div 26 % 26)) as text")
    rows = surrogates.replace_entities(docs, "k").select("text").distinct().count()
    assert rows == docs.select("text").distinct().count()


def test_quality_counts(spark):
    text = "a b c d\na b c x #$\n\na b c d"
    rows = {r.doc_id: r for r in quality_rules.apply_rules(table(spark, [None, "", text, prose(5, 80) + " the of and to in a"])).collect()}
    r = rows[2]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (13, 14, 2, 1, 11)
    assert rows[0].n_words == 0 and rows[1].base_failed and not rows[1].kept and rows[3].kept


def brute_cut(texts: list[str | None], length: int) -> list[tuple]:
    data, starts = [(t or "").encode() for t in texts], {}
    for d, b in enumerate(data):
        for k in range(len(b) - length + 1):
            starts.setdefault(b[k:k + length], []).append((d, k))
    gone = [bytearray(len(b)) for b in data]
    for places in starts.values():
        for d, k in places if len(places) > 1 else []:
            gone[d][k:k + length] = b"\1" * length
    return [(len(b), sum(g), len(bytes(g).replace(b"\0", b" ").split()),
             hashlib.sha256(bytes(x for x, y in zip(b, g, strict=True) if not y)).hexdigest()) for b, g in zip(data, gone, strict=True)]


def test_repeated_strings_are_cut(spark):
    shared, other = prose(50, 90), prose(51, 60)
    texts = [None, "", "x" * 700, "ab" * 400, shared, shared, other, f"é{prose(1, 50)} {shared} {prose(2, 90)} {shared}{other}",
             f"{prose(3, 80)}{shared[30:]}", prose(4, 200), "x" * 399]
    for size in (1, 10 ** 6):  # a document to a shard, and all in one
        got = suffix_dedup.remove_repeats(table(spark, texts), shard_bytes=size)
        found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got.collect()}
        assert [found[i] for i in range(len(texts))] == brute_cut(texts, 400)


def test_empty_tables(spark):
    docs = table(spark, ["x"]).limit(0)
    assert jaccard_join.similarity_classes(docs).count() == 0
    assert suffix_dedup.remove_repeats(docs).count() == 0
    assert surrogates.replace_entities(docs, "k").count() == 0
    assert quality_rules.apply_rules(docs).count() == 0


def test_columns_with_clashing_names(spark):
    # Invented addresses. The further columns are called like what the operators make or work with.
    docs = table(spark, ["ask ann@example.com", "ask ann@example.com", None, "", "plain"])
    names = [*surrogates.WORKING, *quality_rules.WORKING, "_part", "_k", "_start", "slot", "SHARD", "value", "kind", "surrogate",
             "N_entities", "Score", "terms", "N_words", "kept", "token_ids", "other"]
    more = docs.select("*", *[F.lit("x").alias(n) for n in names])
    labels = docs.selectExpr("doc_id", "cast(doc_id = 0 as int) as toxic", "'x' as text", "'x' as score")
    tree = hash_tree_sharding.even_tree(4)
    jobs = {
        "text": lambda d: surrogates.replace_entities(d, "k"),
        "score": lambda d: toxicity.score(d, toxicity.fit(docs, labels)),
        "n_words": quality_rules.apply_rules,
        "token_ids": lambda d: sentencepiece_codec.encode(d, tokenizer_path()),
        "slot": lambda d: hash_tree_sharding.number_slots(hash_tree_sharding.assign(d, "doc_id", tree), "doc_id", 3),
    }
    for column, job in jobs.items():
        got, plain = ({r[0]: r[1] for r in job(d).select("doc_id", column).collect()} for d in (more, docs))
        assert got == plain and len(got) == 5
        assert {r.other for r in job(more).select("other").collect()} == {"x"}
