"""Check alignments against a reference that encodes whole texts and maps each byte to a token pair."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from claimworks.llm import queries, token_alignment, token_pairs
from claimworks.llm.pieces import tokenizer_path
from claimworks.llm.token_alignment import (
    OUTPUTS,
    Aligner,
    align_tokens,
    load_tokenizers,
)
from claimworks.llm.token_pairs import count_pairs, rate_links
from tests.helpers import assert_same_rows, make_df, explain_plan, values
from tests.llm.corpora import documents, edge_case_rows

# Synthetic tokenizer edge cases. The last one does not round-trip.
EDGE_CASE_TEXTS = [
    " ",
    "a ",
    "it 's  two   spaces\n next\t \u00a0 \u3000 \x85 café à ",
    "<|endoftext|> <s></s><unk> <0x41>",
    "漢字かな 😀👩\u200d👧 \x00\ufeff�",
    "x" * 5_000,
    "ab" * 26_000,
    "a ▁ mark",
]


@pytest.fixture(scope="module")
def tokenizers():
    return load_tokenizers()


@pytest.fixture(scope="module")
def by_hand():
    a_model = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    )

    def get_b_bytes(token_id):
        piece = b_model.id_to_piece(token_id)
        is_byte = b_model.is_byte(token_id)
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    def align(text):
        """Return the token ids from tokenizers A and B, the aligned groups and the links."""
        a_encoding = a_model.encode(f" {text}", add_special_tokens=False)
        b_ids = b_model.encode(text or "")
        a_ids = a_encoding.ids
        if not text or b"".join(map(get_b_bytes, b_ids)) != f" {text}".encode():
            return [], [], [], []
        # Tokenizer A represents each byte of a token as one character.
        byte_to_a = [
            index for index, token in enumerate(a_encoding.tokens) for _ in token
        ]
        byte_to_b = [
            index for index, token_id in enumerate(b_ids) for _ in get_b_bytes(token_id)
        ]
        links = [link for link, _ in groupby(zip(byte_to_a, byte_to_b))]
        boundaries = [
            curr
            for prev, curr in zip(links, links[1:])
            if prev[0] < curr[0] and prev[1] < curr[1]
        ]
        boundaries = [(0, 0), *boundaries, (len(a_ids), len(b_ids))]
        groups = [
            (a_ids[i:k], b_ids[j:m])
            for (i, j), (k, m) in zip(boundaries, boundaries[1:])
        ]
        return a_ids, b_ids, groups, links

    return align


def compute_expected_digests(rows, reference_align):
    alignments = [reference_align(text) for _, text in rows]
    doc_pairs = [
        [(a_ids[a], b_ids[b]) for a, b in links]
        for a_ids, b_ids, _, links in alignments
    ]
    counts = Counter(pair for pairs in doc_pairs for pair in set(pairs))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), alignment, pairs in zip(rows, alignments, doc_pairs):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in alignment[2]
        )
        yield (
            doc_id,
            *map(len, alignment),
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(counts[pair] for pair in pairs),
            serialized and sha256(serialized.encode()).hexdigest(),
        )


def test_edge_case_alignments_match_reference(spark, tokenizers, by_hand):
    rows = [*enumerate(EDGE_CASE_TEXTS), *edge_case_rows(100, long_words=20_000)]
    aligned_df = align_tokens(documents(spark, rows), tokenizers)
    assert "Exchange" not in explain_plan(aligned_df)
    for actual, (doc_id, text) in zip(aligned_df.collect(), rows, strict=True):
        expected = by_hand(text)
        assert tuple(actual) == (doc_id, *map(len, expected), *expected)
    assert by_hand(EDGE_CASE_TEXTS[-1]) == ([], [], [], [])


@pytest.mark.parametrize("remembered_bytes", [0, 1 << 30])
def test_word_splitting_preserves_alignment(
    tokenizers, by_hand, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(token_alignment, "_REMEMBERED_BYTES", remembered_bytes)
    aligner = Aligner(tokenizers, OUTPUTS)
    rng = random.Random(remembered_bytes)
    fragments = [
        *"    \n\t\r\x0b\x1c\x85\u00a0\u2003\u180e\u200b.'!1éà漢😀▁",
        "the",
        "ing",
        "'ll",
        "<s>",
    ]
    for batch_size in (400, 1, 400, 3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12)))
            for _ in range(batch_size)
        ]
        actual = pa.table(aligner.align(pa.array(["unused", *texts])[1:])).to_pylist()
        for row, text in zip(actual, texts, strict=True):
            groups_and_links = (
                [(pair["a"], pair["b"]) for pair in row[name]]
                for name in ("groups", "links")
            )
            assert (row["a_ids"], row["b_ids"], *groups_and_links) == by_hand(
                text
            ), text


def test_query_matches_reference(spark, data_dir, by_hand, tmp_path):
    sample_docs = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pylist()
    rows = [(row["doc_id"], row["text"]) for row in sample_docs]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 10_000),
        *edge_case_rows(20_000, long_words=20_000),
    ]
    make_df(spark, "doc_id long, text string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.token_alignments(spark, str(tmp_path)).collect()
    assert_same_rows(
        list(map(tuple, actual)), list(compute_expected_digests(rows, by_hand))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("limit", [0, 100], ids=["joined", "broadcast"])
def test_marks_all_tied_pairs_best_and_counts_duplicate_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(token_pairs, "MAX_BROADCAST_PAIRS", limit)
    # All three pairs have token id 0 in tokenizer A.
    rows = [*[(1, [1, 2], [5, 1], "x")] * 2, (2, [3], [9], "y"), (None, [], [], "z")]
    aligned_df = make_df(
        spark, "id long, pairs array<long>, pair_links array<int>, row string", rows
    )
    counts = values(count_pairs(aligned_df), "b_id", "documents", "is_best")
    assert counts == [(1, 2, True), (2, 2, True), (3, 1, False)]
    link_scores = values(rate_links(aligned_df))
    assert link_scores == [(None, "z", 0, 0), *[(1, "x", 6, 12)] * 2, (2, "y", 0, 9)]


def test_handles_empty_input_and_documents_without_tokens(spark, tokenizers):
    for rows in ([], [(1, None), (2, "")]):
        aligned_df = align_tokens(
            documents(spark, rows), tokenizers, ["pairs", "pair_links"]
        )
        assert values(rate_links(aligned_df)) == [
            (doc_id, *[0] * 6) for doc_id, _ in rows
        ]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizers(tokenizer_path("word_bpe_49k.json"))
