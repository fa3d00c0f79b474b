"""The url filter against a plain scan of every term, with vocabularies from a table."""

from __future__ import annotations

import pytest

from lexspark.llm import url_filter

# Made-up urls, some odd on purpose.
URLS = ["http://a.com/big-casino/1", "http://a.com/casinos", "http://a.com/?q=win&r=bonus", "http://a.com/win/win",
        "http://Poker.a.com/BONUS", "casino.com/x", "http://b.org/fr/casino", "http://a.net/", "http://kasino.de/über-wette",
        "http://kasino.de/wette?los", "", None, "http://a.com/" + "x" * 50_000 + "/casino"]


def standing_alone(text: str, terms) -> int:
    """Different terms with no letter or digit on either side, place by place."""
    return sum(any(text.startswith(t, i) and not text[i - 1:i].isalnum() and not text[i + len(t):i + len(t) + 1].isalnum()
                   for i in range(len(text))) for t in terms)


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(i, u, "extra") for i, u in enumerate(URLS)], "page_id long, url string, term string")


def table(spark, rows):
    return spark.createDataFrame(rows, "term string, strict boolean")


def test_vocabulary_from_a_table(spark):
    terms = table(spark, [(" Kasino ", True), ("kasino", False), ("Wette", False), ("los", None), (None, True), ("  ", True), ("los", None)])
    assert url_filter.load_terms(terms) == (("kasino",), ("los", "wette"))
    assert url_filter.load_terms(table(spark, [])) == ((), ())


def test_too_large_a_vocabulary_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_TERMS", 2)
    with pytest.raises(ValueError, match="more than 2 terms"):
        url_filter.load_terms(table(spark, [("a", True), ("b", True), ("c", False)]))


@pytest.mark.parametrize("strict, soft", [(url_filter.STRICT_TERMS, url_filter.SOFT_TERMS), (("kasino",), ("los", "wette")), ((), ())])
def test_terms_match_a_plain_scan(pages, strict, soft):
    for r in url_filter.judge_urls(pages, strict=strict, soft=soft).collect():
        text = (URLS[r["page_id"]] or "").lower()
        assert (r["n_strict"], r["n_soft"]) == (standing_alone(text, strict), standing_alone(text, soft)), text[:80]
        if r["rule"] is None:
            assert r["verdict"] == ("block" if r["n_strict"] or r["n_soft"] >= 2 else "allow")


def test_job_reads_its_terms(spark, pages, tmp_path):
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    table(spark, [("wette", False), ("los", False)]).write.parquet(str(tmp_path / "terms"))
    found = url_filter.filter_urls(spark, str(tmp_path), str(tmp_path / "terms")).filter("rule is null and verdict = 'block'")
    assert [r["page_id"] for r in found.collect()] == [9]


def test_no_pages_give_no_rows(pages):
    assert url_filter.judge_urls(pages.filter("false")).count() == 0
