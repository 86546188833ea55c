"""Encoding against a whole-text tokenizer and back to the exact bytes."""

import hashlib
import os

import pytest
import tiktoken

from quiver.llm import byte_bpe

# Short texts made up for the test.
ODD = [
    None, "", " ", "a", "  two  spaces ", "tabs\t\tand\r\n\nlines \n", "it's we'll I'D ''s !'s 'st",
    "<|endoftext|> is text", "½ ² x² ٣٤ Ⅷ 12½", "a\x1c\x1d b\x1f\x1fc\x85\x85d\xa0\xa0e ​ f", "日本語 の 文", "é é 👩‍👩‍👧 _a_b__",
    "\x00\x00null", "x" * 30_000, "word " * 20_000, "ɐ ɏ ªº",
]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("block", [50, 8_000_000])
def test_ids_and_bytes_match_whole_text_encoding(spark, ranks, block):
    whole = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] + [(3, "a", "x"), (None, "no id", None), (2**60 + 1, "big id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = byte_bpe.encode(docs, ranks, block)
    expected = sorted(((i, whole.encode_ordinary(t or "")) for i, t, _ in rows), key=repr)
    assert sorted(((r.doc_id, r.ids) for r in encoded.collect()), key=repr) == expected
    digests = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in byte_bpe.round_trip(docs, ranks).collect()}
    sha = lambda b: hashlib.sha256(b).hexdigest()
    assert digests == {
        (i, len(x := whole.encode_ordinary(t or "")), sha(" ".join(map(str, x)).encode()), sha((t or "").encode()))
        for i, t, _ in rows
    }


def test_no_documents(spark, ranks):
    assert byte_bpe.round_trip(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
