"""Test fuzzy matching against reference edit distances, and supervised training. Insults and typos are synthetic."""

import random
from functools import cache
from itertools import product

import numpy as np
import pytest

from foldwright.llm import lexicon
from foldwright.llm.lexicon import Lexicon, LexiconAutomaton, Term
from foldwright.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    words,
)
from tests.support import frame, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"
INSULTS = ["nitwit", "blockhead", "dunce", "oaf"]


@cache
def distance(a, b):
    if not a or not b:
        return len(a + b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    return min(
        costs + [distance(a[2:], b[2:]) + 1] * (len(a) > 1 and a[:2] == b[1::-1])
    )


def test_automaton_matches_edit_distance_reference(monkeypatch):
    monkeypatch.setattr(lexicon, "_MAX_STATES", 50)
    rng = random.Random(0)
    terms = [
        Term("".join(rng.choices("bcd", k=length)))
        for length in (3, 4, 5, 5, 6, 7, 9, 9, 10)
    ]
    candidates = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("bcd", repeat=length)
    ]
    candidates += [
        "".join(rng.choices("bcdx", [9, 9, 9, 1], k=rng.randint(8, 11)))
        for _ in range(2_000)
    ]
    automaton = LexiconAutomaton(Lexicon([*terms, Term("dddb", stem=True)]))
    for batch in (candidates[::2], candidates[1::2]):
        text = " ".join(batch)
        expected = [
            word
            for word in batch
            if word.startswith("dddb")
            or any(
                word[0] == term.text[0]
                and distance(word[1:], term.text[1:]) <= term.max_edits
                for term in terms
            )
        ]
        assert [
            text[match.start : match.end] for match in automaton.scan(text)[0]
        ] == expected


@pytest.mark.parametrize(
    "text, found",
    [
        ("NITWIT!!! n1tw1t, n!twit n*twit", ["NITWIT", "n1tw1t", "n!twit", "n*twit"]),
        ("@nitwit nitwit!You $illy silly$$$", ["nitwit", "nitwit", "$illy", "silly"]),
        ("70457 t0a57 \U0001f600", ["t0a57"]),
        ("ｎｉｔｗｉｔ n\u0456tw\u0456t тост", ["ｎｉｔｗｉｔ", "n\u0456tw\u0456t"]),
        (
            "nit\u200bwit sil\u00adly toast\u200bbread",
            ["nit\u200bwit", "sil\u00adly", "toast"],
        ),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_but_not_numbers(text, found):
    matches, _ = LexiconAutomaton(
        Lexicon([Term("nitwit"), Term("silly"), Term("toast")])
    ).scan(text)
    assert [text[match.start : match.end] for match in matches] == found


def test_distinguishes_abuse_from_quotation(spark):
    abusive = [
        "you nitwti",
        "what a blokhaed",
        'he said "hello", the dunce',
        "I said you are a dunce",
    ]
    harmless = [
        'he shouted "you nitwit" and left',
        "> you blockhead\nthat was rude",
        "the word dunce is old",
        "a loaf",
    ]
    rows = [
        *enumerate(abusive),
        *enumerate(harmless, 100),
        *EDGE_CASE_ROWS,
        (4, "calm " * 300_000 + "you oaf, you dunce"),
    ]
    model = ToxicityModel(Lexicon(list(map(Term, INSULTS))))
    docs = documents(spark, rows)
    scores = collect_sorted_rows(model.score(docs), "doc_id", "score", "hits.context")
    assert len(scores) == len(rows) and [
        doc_id for doc_id, score, _ in scores if score >= 0.3
    ] == [0, 1, 2, 3, 4]
    assert [
        contexts for doc_id, _, contexts in scores if doc_id in (0, 1, 100, 102)
    ] == [
        ["addressed"],
        ["plain"],
        ["quoted"],
        ["reported"],
    ]
    filtered_df = model.drop_toxic(docs, 0.3)
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(rows) - 5


def test_fit_learns_toxic_terms_and_excludes_cooccurring_and_similar_words(spark):
    rng, rows, labels = random.Random(1), [], []
    duplicated_words = [*words(rng, 40), "bystander", "nitwit", "dunce"]
    for doc_id in range(900):
        tokens = words(rng, rng.randrange(10, 120)) + (
            rng.choices(INSULTS, k=3) if doc_id % 5 == 0 else ["dance"]
        )
        rows.append(
            (
                doc_id,
                (
                    replace_random_words(rng, duplicated_words, 1)
                    if doc_id % 100 == 0
                    else " ".join(rng.sample(tokens, len(tokens)))
                ),
            )
        )
        labels.append((doc_id, int(doc_id % 5 == 0)))
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [*labels[:700], *labels[:9], (None, 1), (701, None), (9_001, 0), (9_002, 1)],
    )
    model = fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), labels_df, max_labelled=650
    )
    learned_terms = {term.text for term in model.lexicon.terms}
    assert (
        learned_terms >= set(INSULTS)
        and "bystander" not in learned_terms
        and "dance" in model.harmless
    )

    holdout_rows = [
        *rows[700:],
        (1_000, f"{generate_text(rng, 20)} nittwit, blokhead and n1twit"),
        (1_001, "dance " * 9),
    ]
    scores = collect_sorted_rows(
        model.score(documents(spark, holdout_rows)), "doc_id", "score"
    )
    assert (
        np.mean([(score >= 0.3) == (doc_id % 5 == 0) for doc_id, score in scores])
        >= 0.99
    )
    assert scores[-2][1] >= 0.3 > scores[-1][1]


def test_model_fitted_without_labels_drops_no_documents(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert fit_toxicity(docs, frame(spark, LABELS_SCHEMA, [])).drop_toxic(
        docs, 0.3
    ).count() == len(EDGE_CASE_ROWS)
