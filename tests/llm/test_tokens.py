import hashlib
import os

import numpy as np
import pytest
import sentencepiece

from airshed.llm import piece_encoding, pieces, token_count

from .texts import ODD, documents, prose

TEXTS = [*ODD, *[prose(k, 80) for k in range(20)], "Hello, World!  two  spaces", " lead", "trail ", "tab\tand\r\nbreaks\n\n\n",
         "https://example.com/?q=1&x=%20", "def f(x):\n    return x ** 2\n", "aaaaaaaaaaaaaaaaaaaaaaaaaaa", "<s> </s> <unk> <0x41>", "ﬁ ½ Å é"]


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def test_ids_and_decoded_texts_are_the_librarys(spark, model, library):
    got = {r["doc_id"]: r for r in piece_encoding.round_trip(documents(spark, TEXTS), model).collect()}
    for k, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert got[k]["n_tokens"] == len(ids), text
        assert got[k]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), text
        assert got[k]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest(), text


def test_counts_are_the_librarys(spark, model, library):
    got = {r["doc_id"]: tuple(r)[1:] for r in token_count.token_counts(documents(spark, TEXTS), model).collect()}
    for k, text in enumerate(TEXTS):
        n = len(library.encode(text or ""))
        assert got[k] == (len((text or "").encode()), n, n > 4096), text


def test_empty_table(spark, model):
    none = documents(spark, TEXTS).limit(0)
    assert piece_encoding.token_ids(none, model).collect() == token_count.token_counts(none, model).collect() == []
