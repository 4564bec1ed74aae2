"""Tests for language identification using synthetic languages."""

import math
import random

import pytest
import zstandard

from schoolmark.llm import language
from schoolmark.llm.language import PASSAGE_CHARS, build_dictionaries, identify_language
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpora import corpus, random_words

VOCABULARIES = {
    lang: random_words(random.Random(lang), 300, letters)
    for lang, letters in [
        ("aa", "aeioumnprst"),
        ("bb", "aeioumnprst"),
        ("cc", "аеиоумнпрст"),
    ]
}


def generate_text(lang, seed, n_words=40):
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=n_words))


@pytest.fixture(scope="module")
def training(spark):
    labelled_rows = [
        (seed, generate_text(lang, seed), lang)
        for seed, lang in enumerate(["aa"] * 900 + ["bb", "cc"] * 40)
    ]
    edge_cases = [
        (None, generate_text("bb", 0), None),
        (None, None, "bb"),
        (1, "12 34", "digits"),
        *[labelled_rows[-1]] * 30,
    ]
    return corpus(spark, labelled_rows + edge_cases, "lang string")


@pytest.fixture(scope="module")
def dictionaries(training):
    return build_dictionaries(training, sample_docs=100, passages=50)


def test_dictionaries_are_bounded_and_deterministic(training, dictionaries):
    dictionary_by_lang = dict(rows_of(dictionaries))

    assert list(dictionary_by_lang) == ["aa", "bb", "cc"]
    assert all(
        len(dictionary.decode()) <= 50 * (PASSAGE_CHARS + 1)
        for dictionary in dictionary_by_lang.values()
    )
    assert (
        dict(
            rows_of(
                build_dictionaries(
                    training.repartition(5), sample_docs=100, passages=50
                )
            )
        )
        == dictionary_by_lang
    )


@pytest.mark.parametrize("per_group", [1, 64])
def test_predictions_match_reference_compression_loop(
    spark, monkeypatch, dictionaries, per_group
):
    monkeypatch.setattr(language, "DICTIONARIES_PER_GROUP", per_group)
    texts = [
        f"{generate_text(lang, n, n)} {generate_text('bb', n, 9)}"
        for lang in VOCABULARIES
        for n in (1, 9, 60, 2000)
    ]
    dictionary_by_lang = dict(rows_of(dictionaries))
    expected = [(None, "und", 0, 0, False)]

    def get_compressed_size(data, dictionary_bytes):
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=6)
        chunks = [
            b" " + data[offset : offset + 4096] + b" " + bytes(32)
            for offset in range(0, len(data), 4096)
        ]
        return sum(
            len(
                zstandard.ZstdCompressor(
                    6, dictionary, write_content_size=False
                ).compress(chunk)
            )
            for chunk in chunks
        )

    for text in texts:
        (best_size, lang), (second_size, _), _ = sorted(
            (get_compressed_size(text.encode(), dictionary_by_lang[lang]), lang)
            for lang in dictionary_by_lang
        )
        margin = (second_size - best_size) / second_size
        expected.append(
            (
                text,
                lang,
                margin,
                math.tanh((second_size - best_size) / second_size**0.5),
                margin >= 0.05,
            )
        )

    predictions_df = identify_language(
        corpus(spark, enumerate([*texts, None])), dictionaries, min_margin=0.05
    )

    assert_same_rows(
        predictions_df.select("text", "best_lang", "margin", "score", "accepted"),
        expected,
    )


def test_identifies_hundreds_of_languages(spark):
    vocabularies = {
        f"l{seed}": random_words(random.Random(seed), 30) for seed in range(300)
    }
    train_df = corpus(
        spark,
        [(0, " ".join(words), lang) for lang, words in vocabularies.items()],
        "lang string",
    )
    test_df = corpus(
        spark,
        [(0, " ".join(words[::-2]), lang) for lang, words in vocabularies.items()],
        "lang string",
    )

    predictions_df = identify_language(test_df, build_dictionaries(train_df))

    assert_same_rows(
        predictions_df.select("lang", "best_lang"),
        [(lang, lang) for lang in vocabularies],
    )


def test_unseen_texts_and_edge_cases(spark, dictionaries):
    cases = [
        (seed, generate_text(lang, seed), lang)
        for lang in VOCABULARIES
        for seed in range(2000, 2030)
    ]
    cases += [(None, generate_text("cc", 1).upper(), "cc")] * 2
    cases += [
        (1, generate_text("aa", 1, 3000) + " " + generate_text("bb", 1, 100_000), "bb")
    ]
    cases += [(2, text, "und") for text in (None, "", " \n", "12 + 3 🦉")]

    predictions_df = identify_language(
        corpus(spark, [case[:2] for case in cases]), dictionaries
    )

    assert_same_rows(
        predictions_df.where("score BETWEEN 0 AND 1").select(
            "doc_id", "best_lang", "accepted"
        ),
        [(doc_id, lang, lang != "und") for doc_id, _, lang in cases],
    )


def test_rejects_low_margin_predictions(spark, dictionaries):
    docs = corpus(
        spark, [(1, " ".join(random_words(random.Random(0), 2000, "bcdfghjklvwxyz")))]
    )
    duplicate_dictionaries = dictionaries.where("lang = 'aa'").selectExpr(
        "explode(array('zz', 'aa')) AS lang", "dictionary"
    )

    assert rows_of(identify_language(docs, dictionaries), "accepted") == [(False,)]
    assert rows_of(
        identify_language(docs, duplicate_dictionaries),
        "best_lang",
        "margin",
        "accepted",
    ) == [("aa", 0, False)]


def test_single_language_and_empty_inputs(spark, dictionaries):
    docs = corpus(spark, [(1, generate_text("aa", 5000))])
    empty_df = corpus(spark, [], "lang string")

    assert rows_of(
        identify_language(docs, dictionaries.where("lang = 'aa'")),
        "best_lang",
        "accepted",
    ) == [("aa", True)]
    assert rows_of(
        identify_language(docs, build_dictionaries(empty_df)), "best_lang"
    ) == [("und",)]
    assert rows_of(identify_language(empty_df, dictionaries)) == []
