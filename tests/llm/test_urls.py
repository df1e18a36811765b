"""Tests for URL filtering rules and the URL classifier. All URLs are synthetic test data."""

import duckdb
from pyspark.sql import functions as F

from pricehouse.llm.queries import URL_RULES, url_verdicts
from pricehouse.llm.queries_sql import URL_RULE_VERDICTS
from pricehouse.llm.urls import (
    apply_rules,
    fit_url_model,
    classify_urls,
    label_by_words,
)
from pricehouse.sources.tables import create_literal_df
from tests.llm.prose import generate_text


def test_rule_verdicts_match_sql_reference(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
    rows = url_verdicts(spark, sample_dir).collect()
    assert {row.verdict for row in rows if row.rule is None} <= {"allow", "block"}
    rule_verdicts = [(*row[:4], row.verdict if row.rule else None) for row in rows]
    assert sorted(rule_verdicts) == sorted(connection.sql(URL_RULE_VERDICTS).fetchall())


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "http://A.Example.COM/en/x?q=/#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("x://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://example.com", "example.com", "", None, None),
        ("x://net/es/\n", "net", "/es/\n", "net/es/", "block"),
        ("x://É.example.net?u=y://z/es/", "É.example.net", "", None, None),
        ("x://example.com:80/en/", "example.com:80", "/en/", None, None),
        ("example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = create_literal_df(spark, [case[:1] for case in cases], "url string")
    assert apply_rules(pages, URL_RULES).collect() == cases


def test_model_generalises_to_unseen_hosts_and_rules_take_precedence(spark):
    topics = ["casino", "library", "pills", "journal", "jackpot", "museum"]
    urls = [
        f"https://{generate_text(1, i)}-{topics[i % 6]}.test/{generate_text(1, -i)}"
        for i in range(600)
    ]
    rows = list(zip(urls, ["block", "allow"] * 300))
    model = fit_url_model(
        create_literal_df(spark, rows[:400], "url string, verdict string"), 300
    )
    held_out = [*rows[400:], ("https://casino-pills-jackpot.example.com/", "allow")]
    classified_df = classify_urls(
        create_literal_df(spark, held_out, "url string, truth string"), URL_RULES, model
    )
    *unmatched_rows, matched_row = classified_df.collect()
    assert sum(row.verdict == row.truth for row in unmatched_rows) >= 0.98 * len(
        unmatched_rows
    )
    assert matched_row.verdict == "allow" and matched_row.block_probability > 0.5


def test_keyword_labelling_skips_ambiguous_urls(spark):
    expected = [
        ("x://Best-CASINO7.test/", "block"),
        ("x://museum.test/a?q=casino", "allow"),
    ]
    ambiguous_urls = [
        "x://alphabets.test/",
        "x://museum.test/Poker",
        "casino.test",
        "",
        None,
    ]
    urls = [url for url, _ in expected] + ambiguous_urls
    pages = create_literal_df(spark, [(url,) for url in urls], "url string")
    assert label_by_words(pages).collect() == expected
    assert {row.verdict for row in label_by_words(pages, []).collect()} == {"allow"}


def test_rare_spam_is_blocked_and_path_rules_do_not_block_entire_host(spark, tmp_path):
    sections = ["es", "fr", "en", "de"]
    urls = [
        f"https://{generate_text(1, i)}.example.net/{sections[i % 4]}/{i}"
        for i in range(2000)
    ]
    expected = ["block", "block", "allow", "allow"] * 500
    urls += [
        f"https://{generate_text(1, i)}-jackpot-{generate_text(1, -i)}.test/en/"
        for i in range(60)
    ]
    urls += ["https://megajackpots.test/en/"]
    pages = create_literal_df(spark, list(enumerate(urls)), "page_id long, url string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    rows = sorted(url_verdicts(spark, str(tmp_path)).collect())
    assert [row.verdict for row in rows] == expected + ["block"] * 61


def test_labelled_table_overrides_keyword_labels(spark, tmp_path):
    rows = [(0, "x://casino.test/", "allow"), (1, "x://museum.test/", "block")]
    path = str(tmp_path / "pages.parquet")
    create_literal_df(
        spark, rows, "page_id long, url string, verdict string"
    ).write.parquet(path)
    classified_df = url_verdicts(spark, str(tmp_path), labelled_urls=path)
    assert dict(classified_df.select("page_id", "verdict").collect()) == {
        0: "allow",
        1: "block",
    }


def test_handles_edge_case_inputs(spark):
    urls = [None, "", "x://a.test/" + "é" * 300_000, "x://a.test/", "x://a.test/"]
    pages = create_literal_df(spark, [(url,) for url in urls], "url string")
    colliding_columns = ("verdict", "host", "features", "probability", "grams", "page")
    pages = pages.withColumns({name: F.lit("block") for name in colliding_columns})
    single_class_df = classify_urls(pages, URL_RULES, fit_url_model(pages))
    assert (
        single_class_df.select("verdict", "features", "page").collect()
        == [("block",) * 3] * 5
    )
    assert fit_url_model(pages.limit(0)) is None
    assert {row.verdict for row in classify_urls(pages, [], None).collect()} == {
        "allow"
    }
    assert classify_urls(pages.limit(0), URL_RULES, None).count() == 0
