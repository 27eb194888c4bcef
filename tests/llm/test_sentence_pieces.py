import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from clickloom.llm import jobs, sentence_pieces
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    read_texts,
    make_dirty_docs_df,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(
            os.environ["TOKENIZER_DIR"], sentence_pieces.DEFAULT_MODEL
        )
    )


def test_report_matches_reference_tokenizer(spark, sample_dir, library):
    def summarize_tokens(ids):
        contents = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *(
            hashlib.sha256(content.encode()).hexdigest() for content in contents
        )

    expected = {
        doc_id: summarize_tokens(library.encode(text))
        for doc_id, text in read_texts(sample_dir).items()
    }
    assert (
        collect_by_id(
            jobs.sentence_piece_report(spark, sample_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_handles_edge_cases_and_consecutive_whitespace_markers(spark, library):
    rng = random.Random(0)
    fragments = [" ", " ", " " * 15, "▁", "\n", "\t", "the", "é", "🙂", "1", "<s>"]
    texts = EDGE_CASE_TEXTS | {
        n: "".join(rng.choices(fragments, k=rng.randrange(12)))
        for n in range(100, 1500)
    }
    result = sentence_pieces.decode(
        sentence_pieces.encode(make_dirty_docs_df(spark, texts), bucket_bytes=100_000)
    )
    encoded = {doc_id: library.encode(text or "") for doc_id, text in texts.items()}
    assert collect_by_id(result, "ids", "text") == {
        doc_id: (ids, library.decode(ids)) for doc_id, ids in encoded.items()
    }


@pytest.mark.parametrize("texts", [{}, {1: "", 2: None}])
def test_handles_empty_and_null_input(spark, texts):
    result = sentence_pieces.decode(sentence_pieces.encode(make_docs_df(spark, texts)))
    assert collect_by_id(result, "ids", "text") == dict.fromkeys(texts, ([], ""))
