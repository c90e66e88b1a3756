"""Path templates of any depth, held against a plain version."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from changelane.llm import url_templates


def plain_verdicts(urls: dict[int, str], good: dict[int, int], min_pages=5, strength=5.0, z=3.0) -> dict[int, tuple]:
    """(template, purity) of each page, one branch after the other."""
    parts = {p: [u.split("/")[2], *[s for s in u.split("/")[3:] if s]] for p, u in urls.items()}
    prior = sum(good.values()) / len(good)
    out = {p: (parts[p][0], prior) for p in urls}

    def differs(pages, up):
        share = sum(good[p] for p in pages) / len(pages)
        return abs(share - up) > z * (max(up * (1 - up), 1e-4) / len(pages)) ** 0.5

    def grow(template, level, pages, known, up):
        """``pages`` have a part at ``level``, ``known`` are those with labels."""
        groups = defaultdict(list)
        for p in known:
            groups[parts[p][level]].append(p)
        own = {s for s, g in groups.items() if level == 0 or (len(g) >= min_pages and differs(g, up))}
        branches = defaultdict(lambda: ([], []))
        for p in pages:
            s = parts[p][level]
            branches[s if s in own or level == 0 else "*"][0].append(p)
        for s, (inside, labelled) in branches.items():
            labelled += [p for p in inside if p in good]
            if not labelled:
                continue
            n, g = len(labelled), sum(good[p] for p in labelled)
            purity = (g + strength * up) / (n + strength) if differs(labelled, up) else up
            name = f"{template}/{s}" if level else s
            out.update({p: (name, purity) for p in inside})
            if n >= min_pages and 0 < g < n:
                deeper = [p for p in inside if len(parts[p]) > level + 1]
                if any(p in good for p in deeper):
                    grow(name, level + 1, deeper, [p for p in deeper if p in good], purity)

    grow("", 0, list(urls), list(good), prior)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_templates_equal_a_plain_version(spark, seed):
    draw = random.Random(seed)
    urls = {p: f"http://h{draw.randrange(3)}.org/" + "/".join(draw.choice("abc*") for _ in range(draw.randrange(5)))
            for p in range(900)}
    good = {p: int(draw.random() < (0.1 if "/b/a" in u or u.endswith("/c") else 0.9)) for p, u in urls.items() if p % 3}
    rows = url_templates.judge(spark.createDataFrame(list(urls.items()), "page_id long, url string"),
                               spark.createDataFrame(list(good.items()), "page_id long, good int")).collect()
    wanted = plain_verdicts(urls, good)
    assert len(rows) == 900 and len({t for t, _ in wanted.values()}) > 10
    for r in rows:
        assert (r.template, r.purity) == (wanted[r.page_id][0], pytest.approx(wanted[r.page_id][1]))
        assert r.verdict == ("block" if r.purity < 0.5 else "allow")


def test_small_bad_section_deep_in_a_path(spark):
    """1 percent of the host's pages are bad, and only the fourth part of the path tells which."""
    pages = spark.range(2000).selectExpr(
        "id AS page_id", "concat('http://h.org/a/', id % 7, '/x/', if(id % 100 = 0, 'spam', concat('s', id % 90)), '/', id) AS url")
    labels = pages.where("page_id < 1500").selectExpr("page_id", "int(page_id % 100 > 0) AS good")
    repeated = pages.unionByName(pages.where("page_id = 1900"))
    bad = url_templates.judge(repeated, labels).where("verdict = 'block'").collect()
    assert sorted(r.page_id for r in bad) == sorted([*range(0, 2000, 100), 1900])


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://h.org/a")], "page_id long, url string")
    labels = spark.createDataFrame([(1, 0)], "page_id long, good int")
    assert url_templates.judge(pages.limit(0), labels).count() == 0
    assert url_templates.judge(pages, labels.limit(0)).first().verdict == "allow"
