import os
import random
from functools import cache
from itertools import cycle, islice
from operator import length_hint

import pytest
import sentencepiece

from claimworks.llm.pieces import (
    DEFAULT_MODEL,
    Encoder,
    Vocabulary,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from tests.helpers import make_df
from tests.llm.corpora import documents, edge_case_rows


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_token_ids_match_sentencepiece(vocabulary, library):
    rng = random.Random(5)
    encoder = Encoder(vocabulary)
    pieces = list(vocabulary.ids)
    texts = [
        character * count for character in " -=a.\n" for count in (*range(1, 70), 3_000)
    ]
    texts += ["".join(rng.choices(pieces, k=40)) for _ in range(300)]
    texts += [text.replace(" ", "") for text in texts[-100:]]
    texts += ["".join(rng.choices("ae  ns*-_é梦🜁\t", k=200)) for _ in range(200)]
    for text in [*texts, "</s><s><unk><0x41>"]:
        assert encoder.encode(text).tolist() == library.encode(text), text


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [*edge_case_rows(1, long_words=20_000), (20, "x" * 50_000), (21, "a ▁mark")]
    encoded_df = encode_pieces(documents(spark, rows), vocabulary)
    actual = encoded_df.collect()
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in actual
    )
    expected = [library.encode(text or "") for _, text in rows[:-1]]
    assert [row["token_ids"] for row in actual[:-1]] == expected
    decoded_df = decode_pieces(
        spark.createDataFrame(actual, encoded_df.schema), vocabulary
    )
    assert [tuple(row) for row in decoded_df.collect()] == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_decodes_null_special_and_invalid_token_ids(spark, vocabulary):
    word_id = vocabulary.ids[" word"]
    lead_byte_id = vocabulary.first_byte_id + 0xC3
    rows = [
        (1, None),
        (2, []),
        (3, [1, word_id, None, -1, 10**6, word_id, 2]),
        (4, [lead_byte_id]),
    ]
    decoded_df = decode_pieces(
        make_df(spark, "doc_id long, token_ids array<int>", rows), vocabulary
    )
    assert [row["text"] for row in decoded_df.collect()] == [
        "",
        "",
        "word word",
        "\ufffd",
    ]


def test_handles_empty_input(spark, vocabulary):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )


@pytest.mark.parametrize("seed", range(10))
def test_unigram_model_finds_most_likely_path(seed):
    rng = random.Random(seed)
    pieces = {
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(12)),
    }
    scores = {piece: -rng.uniform(1, 6) for piece in sorted(pieces)}
    ids = {piece: token_id for token_id, piece in enumerate(scores, 256)}
    text = "".join(rng.choices("ab", k=200))

    @cache
    def best_score_from(start):
        candidates = (piece for piece in scores if text.startswith(piece, start))
        return max(
            (
                scores[piece] + best_score_from(start + len(piece))
                for piece in candidates
            ),
            default=0,
        )

    path = list(Encoder(Vocabulary(ids, scores, 0, 300, is_bpe=False)).best_path(text))
    assert "".join(path) == text
    assert sum(scores[piece] for piece in path) == pytest.approx(best_score_from(0))


def test_streaming_emits_pieces_with_bounded_lookahead(vocabulary):
    consumed = []
    stream = (
        consumed.append(character) or character
        for character in cycle("thewindowstayssmall")
    )
    emitted_chars = 0
    for piece in islice(Encoder(vocabulary).best_path(stream), 2_000):
        emitted_chars += len(piece)
        assert len(consumed) - emitted_chars <= 64


def test_emits_pieces_mid_word_when_paths_converge(vocabulary, library):
    early_pieces = []

    class SpyEncoder(Encoder):
        def best_path(self, characters):
            stream = iter(characters)
            for piece in super().best_path(stream):
                if length_hint(stream):
                    early_pieces.append(piece)
                yield piece

    text = "The pharmacist reconciled unacknowledged remittances with the anesthesiologist."
    assert SpyEncoder(vocabulary).encode(text).tolist() == library.encode(text)
    assert len(early_pieces) >= 5


def test_streaming_without_pretokenization_matches_sentencepiece(vocabulary, library):
    text = (
        "A claim is sent, and the payer answers it twice. Most are paid within a month. "
        * 20
    )
    stream = iter(f" {text}")
    ids = []
    emitted_chars = 0
    for piece in Encoder(vocabulary).best_path(stream):
        ids.append(vocabulary.ids[piece])
        emitted_chars += len(piece)
        assert len(text) + 1 - length_hint(stream) - emitted_chars <= 16
    assert ids == library.encode(text)


def test_unigram_tie_break_prefers_longer_last_piece():
    scores = {"a": -1.5, "b": -9.5, "c": -1.5, "ab": -2.5, "bc": -2.5}
    ids = {piece: token_id for token_id, piece in enumerate(scores, 256)}
    encoder = Encoder(Vocabulary(ids, scores, 0, 300, is_bpe=False))
    assert list(encoder.best_path("abc")) == ["a", "bc"]
