"""Every operator on odd rows and on an empty table."""

from __future__ import annotations

import pytest

from tests.llm.rows import odd_documents
from trendlens.llm import exact_dedup, license_scan, line_quality, mixing, near_dedup, packing, span_dedup, surrogates
from trendlens.llm.jobs import tokenizer_file

WEIGHTS = {"prose": 0.9, "junk": 0.1}


def mixed(docs):
    labels = docs.sparkSession.createDataFrame([(0, "prose"), (4, "junk"), (None, "junk"), (5, None), (99, "prose")], "doc_id bigint, domain string")
    return mixing.mix_documents(docs, labels, WEIGHTS)


SAME_COLUMNS = {
    "exact": exact_dedup.drop_exact_copies, "near": near_dedup.drop_near_copies, "quality": line_quality.clean_documents, "mix": mixed,
}
ONE_ROW_EACH = {
    "surrogates": lambda d: surrogates.with_surrogates(d, "k"), "passages": span_dedup.drop_repeated_passages, "licences": license_scan.license_labels,
}


@pytest.mark.parametrize("name", SAME_COLUMNS)
def test_documents_keep_their_columns(spark, name):
    docs = odd_documents(spark)
    got = SAME_COLUMNS[name](docs)
    assert got.columns == docs.columns
    assert all(r["at"] == "mine" for r in got.select("at").collect())
    assert SAME_COLUMNS[name](docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_every_row_has_a_result(spark, name):
    docs = odd_documents(spark)
    assert ONE_ROW_EACH[name](docs).count() == docs.count()
    assert ONE_ROW_EACH[name](docs.limit(0)).count() == 0


def test_exact_and_near_copies_keep_one_row_of_each_text(spark):
    docs = odd_documents(spark)
    # Texts 1 and 2 once each, the blank ones once, and three that stand alone.
    for drop in (exact_dedup.drop_exact_copies, near_dedup.drop_near_copies):
        kept = [r.text for r in drop(docs).select("text").collect()]
        assert len(kept) == 6
        assert sum(not (t or "").strip() for t in kept) == 1


def test_packing_takes_odd_rows(spark):
    docs = odd_documents(spark)
    packed = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
    assert packed.where("piece = 0").count() == docs.count()
    assert packing.pack_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0
