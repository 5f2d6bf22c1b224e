"""Line cleaning, surrogates, licence notices and mixing."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, prose
from trendlens.llm import jobs, license_scan, mixing
from trendlens.llm.line_quality import clean_documents, judged
from trendlens.llm.rows import keyed
from trendlens.llm.surrogates import with_surrogates


def test_text_statistics_match_brute_force(spark):
    texts = ["a b c a b c d", "a a a a a", "x #* y\nx #* y\n\n \n", "", "\x0b one\x0ctwo ", "p q r s p q r s p q", prose(3)]
    got = {r.doc_id: r for r in judged(keyed(documents(spark, texts))).select("doc.doc_id", "*").collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        repeated = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if x.strip(" \t\x0b\x0c\r")]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))


def test_bad_lines_go_and_documents_that_lose_too_much(spark):
    menu = "Home | News | Sport | Weather | Contact |"
    texts = [prose(1), f"{menu}\n{prose(2)}", "\n".join([menu] * 20 + [prose(3, 55)]), "too short."]
    got = {r.doc_id: r for r in clean_documents(documents(spark, texts)).collect()}
    assert set(got) == {0, 1}
    assert got[0].text == texts[0] and got[1].text == prose(2) and got[1].n_chars == len(prose(2))


def test_surrogates_are_consistent_distinct_and_of_the_same_form(spark):
    # All names, addresses and numbers here are made up for the test.
    texts = [f"Write to Ann.B{i}@mail.example.com or call +1 (202) 555-01{i:02d}." for i in range(60)]
    texts += ["Mr. John Smith met Mrs Jane Smith. Frau Smith left.", "Card 4111 1111 1111 1111 from 10.0.0.7", "г-жа Иванова", "Version 2.0, 1999."]
    got = {r.doc_id: r for r in with_surrogates(documents(spark, texts), "key").collect()}
    mails = [re.search(r"\S+@\S+", got[i].text).group() for i in range(60)]
    assert len(set(mails)) == 60 and not set(mails) & {re.search(r"\S+@\S+", t).group() for t in texts[:60]}
    assert len({m.split("@")[1] for m in mails}) == 1  # one domain stays one domain
    assert all(re.fullmatch(r"[A-Z][a-z]{2}\.[A-Z]\d+@[a-z]+\.[a-z]+\.com", m) for m in mails)
    he, she, third = re.fullmatch(r"Mr\. \w+ (\w+) met Mrs \w+ (\w+)\. Frau (\w+) left\.", got[60].text).groups()
    assert he == she == third != "Smith"
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", got[61].text).group()
    assert card != "4111 1111 1111 1111" and spark.range(1).select(F.call_function("luhn_check", F.lit(card.replace(" ", "")))).first()[0]
    assert re.fullmatch(r"г-жа [А-Я][а-я]+", got[62].text) and got[62].text != texts[62]
    assert got[63].text == texts[63] and got[63].n_entities == 0


def test_later_mentions_of_a_name_get_its_surrogates(spark):
    # All names are made up for the test.
    text = "Smith rang. Mr John Smith came. Smith left, and John's hat stayed. SMITH! Smithers met Mrs Jones."
    got = with_surrogates(documents(spark, [text]), "key").first()
    given, surname = re.search(r"Mr (\w+) (\w+) came", got.text).groups()
    assert {given, surname}.isdisjoint({"John", "Smith"})
    assert f"came. {surname} left, and {given}'s hat stayed. {surname.upper()}! Smithers met Mrs " in got.text
    assert got.text.startswith("Smith rang.") and got.n_entities == 2


def test_notices_match_brute_force_over_blocks(spark):
    notice = "Permission is hereby granted, free\nof charge, to any person obtaining a copy of this software"
    texts = [prose(i, 30 + 17 * i) + " " + n + " " + prose(i + 50, 40) for i, n in enumerate(
        [notice, notice.replace("hereby", ""), notice.replace("person obtaining a copy", "x"), "Released under the MIT License.", "cc-by, CC BY!", ""])]
    got = {r.doc_id: r for r in license_scan.license_labels(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[0-9a-z]+", text.lower())
        blocks = [set(words[j:j + 64]) for j in range(0, len(words), 32)]
        want = {label for t, label in license_scan.TEMPLATES if any(len(b & {*t.split()}) >= 0.9 * len({*t.split()}) for b in blocks)}
        assert set(got[i].labels.split(",")) - {""} == want | set(got[i].base_labels.split(",")) - {""}
    assert [got[i].base_labels for i in range(6)] == ["", "", "", "mit", "cc-by", ""]
    assert got[4].n_base == 2 and got[4].last_word == got[4].first_word + 2


def test_classifier_on_held_out_documents_and_target_shares(spark):
    texts = [prose(i, 60) + (" you awful fool." if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, texts)
    domain = F.when(F.col("doc_id") % 4 == 0, "rude").otherwise("plain").alias("domain")
    weights = {"plain": 0.9, "rude": 0.1}
    rated = mixing.mixing_rates(docs, docs.where("doc_id < 200").select("doc_id", domain), weights).collect()
    held_out = [r for r in rated if r.doc_id >= 200]
    assert sum((r.p[1] > 0.5) == (r.doc_id % 4 == 0) for r in held_out) >= 0.95 * len(held_out)
    total = sum(r.n_tokens * r.rate for r in rated)
    assert abs(sum(r.n_tokens * r.rate * r.p[1] for r in rated) / total - 0.1) < 0.005
    assert all(r.rate >= 0 for r in rated)


def test_text_of_low_quality_is_a_domain_of_its_own(spark, scratch):
    texts = [prose(i, 60) + {0: " you awful fool.", 1: " click here to win."}.get(i % 4, "") for i in range(200)]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 4 != 1) as quality", "int(doc_id % 4 = 0) as toxic").write.parquet(f"{scratch}/labels.parquet")
    rated = jobs.domain_mixture(spark, scratch).collect()
    assert all((r.p_junk > 0.5) == (r.doc_id % 4 == 1) for r in rated)
    total = sum(r.n_tokens * r.rate for r in rated)
    assert abs(sum(r.n_tokens * r.rate * r.p_junk for r in rated) / total - jobs.DOMAIN_WEIGHTS["junk"]) < 0.005


def test_every_short_number_gets_a_surrogate_of_its_own(spark):
    """Made up: all numbers of four digits that a country code can stand before."""
    texts = [f"call +1 {n:04d} now" for n in range(10_000)]
    got = with_surrogates(documents(spark, texts), "key").collect()
    numbers = {r.doc_id: r.text.removeprefix("call +1 ").removesuffix(" now") for r in got}
    assert all(len(n) == 4 and n.isdigit() for n in numbers.values())
    assert len(set(numbers.values())) == 10_000
    assert sum(n == f"{i:04d}" for i, n in numbers.items()) < 10


def test_names_without_a_form_of_address_and_national_numbers(spark):
    """Made up: a person named in plain text."""
    text = "John Smith lives at 12 Elm Road. Call Smith on 0171 555 0199, or write to Mary Jones."
    new = with_surrogates(documents(spark, [text]), "key").first().text
    assert not any(x in new for x in ("John", "Smith", "Mary", "Jones", "0171 555 0199"))
    person = new.split(" lives at ")[0].split()
    assert new.split("Call ")[1].split(" on ")[0] == person[-1]
    assert " lives at 12 Elm Road. Call " in new and ", or write to " in new


def test_mixture_stops_at_weights_that_no_rates_can_meet(spark):
    """Documents that all lean the same way: no rates can change their shares."""
    members = spark.createDataFrame([(i, 10, [0.7, 0.2, 0.1]) for i in range(50)], "at int, n_tokens bigint, p array<double>")
    rate, shares = mixing.fit_rates(members, [0.5, 0.25, 0.25])
    assert shares == pytest.approx([0.7, 0.2, 0.1])
    mixed = [(i, 10, [0.9, 0.05, 0.05] if i % 2 else [0.1, 0.8, 0.1] if i % 4 else [0.1, 0.1, 0.8]) for i in range(80)]
    members = spark.createDataFrame(mixed, "at int, n_tokens bigint, p array<double>")
    rate, shares = mixing.fit_rates(members, [0.6, 0.25, 0.15])
    assert shares == pytest.approx([0.6, 0.25, 0.15], abs=2e-3)
    sums = [sum(10 * r.rate * r.p[k] for r in members.withColumn("rate", rate).collect()) for k in range(3)]
    assert [x / sum(sums) for x in sums] == pytest.approx(shares, abs=1e-9)
