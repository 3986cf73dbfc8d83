"""Test that predictions are unchanged by a save/load round trip. All texts, insults and URLs are synthetic."""

import random

import pytest

from foldwright.llm.lexicon import Lexicon, Term
from foldwright.llm.mixing import DomainClassifier
from foldwright.llm.quality import fit_ranker
from foldwright.llm.toxicity import ToxicityModel
from foldwright.llm.url_templates import PathTemplates
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, frame, collect_sorted_rows


@pytest.fixture
def reloaded(spark, tmp_path):
    def save_and_load(model):
        model.save(spark, str(tmp_path))
        return type(model).load(spark, str(tmp_path))

    return save_and_load


def test_toxicity_model_round_trips_and_rejects_overwrite(spark, reloaded, tmp_path):
    model = ToxicityModel(
        Lexicon([Term("dunce", 0.9), Term("töl", stem=True)]),
        frozenset({"dance"}),
        (-2.0, 3.0, 1.0),
    )
    docs = documents(
        spark, [(1, "you dunse"), (2, "dance"), (3, "Tölpel"), *EDGE_CASE_ROWS]
    )
    assert collect_sorted_rows(
        reloaded(model).score(docs), "doc_id", "score"
    ) == collect_sorted_rows(model.score(docs), "doc_id", "score")
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


def test_ranker_round_trip_preserves_strengths(spark, reloaded):
    docs = documents(
        spark,
        [
            (1, generate_text(random.Random(0), 50)),
            (2, "BUY!! BUY!! NOW!!"),
            *EDGE_CASE_ROWS,
        ],
    )
    ranker = fit_ranker(
        docs, frame(spark, "winner_id bigint, loser_id bigint", [(1, 2)])
    )
    assert ranker.weights.any() and collect_sorted_rows(
        reloaded(ranker).strengths(docs)
    ) == collect_sorted_rows(ranker.strengths(docs))


@pytest.mark.parametrize(
    "examples", [[("court rules", "law"), ("court", "law"), ("def main", "code")], []]
)
def test_domain_classifier_round_trip_preserves_posteriors(spark, reloaded, examples):
    fitted = DomainClassifier.fit(frame(spark, "text string, domain string", examples))
    loaded = reloaded(fitted)
    docs = documents(spark, [(1, "court"), (2, "def court def"), (3, None)])
    actual_df, expected_df = (
        model.posteriors(docs).selectExpr("doc_id", "get(posterior, 0)")
        for model in (loaded, fitted)
    )
    assert loaded.domains == fitted.domains
    assert_same_rows(collect_sorted_rows(actual_df), collect_sorted_rows(expected_df))


def test_reloaded_path_templates_classify_unseen_urls(spark, reloaded):
    pages = [
        (f"http://site.test/{section}/{number}", section == "ads")
        for section in ("ads", "news")
        for number in range(20)
    ]
    templates = reloaded(
        PathTemplates.fit(frame(spark, "url string, bad boolean", pages))
    )
    unseen_df = frame(
        spark,
        "page_id bigint, url string",
        [(1, "http://site.test/ads/77"), (2, "http://site.test/news/77")],
    )
    assert collect_sorted_rows(templates.judge(unseen_df), "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
    ]
