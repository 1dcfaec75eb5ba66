"""Ids of the vocabulary with word ends, against the library that reads the same file."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm.queries import WORD_VOCABULARY
from contrail.llm.word_pieces import encode_words

#: Made up for the test: contractions, marks beside letters, composing accents, special tokens, long runs.
ODD = [None, "", "  \n", "a<|endoftext|>b <|startoftext|>", "Don't 'tis ''s x.y a.'s b,'ll c≠d é.é. J̌",
       "ΑΣ İ ß \x1c \u0085 ½²x", "x" * 100_000, "." * 3000 + "é", "日本語" * 500 + "don't'll", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def test_ids_and_text_equal_the_library(spark, vocabulary):
    drawn = random.Random(5)
    ranges = [(32, 127), (39, 46), (0xC0, 0x250), (0x300, 0x370), (0x370, 0x3000), (0x4E00, 0x9FFF), (0x1F300, 0x1F700)]
    texts = ODD + ["".join(chr(drawn.randrange(*drawn.choice(ranges))) for _ in range(60)) for _ in range(1500)]
    library = Tokenizer.from_file(vocabulary)
    rows = spark.createDataFrame(list(enumerate(texts)), "ids long, text string").repartition(5)
    got = {row.document.ids: row for row in encode_words(rows, vocabulary).collect()}
    assert len(got) == len(texts)
    for number, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (np.frombuffer(got[number].ids, "<u4") == ids).all() and got[number].n_tokens == len(ids)
        assert got[number].decoded.decode() == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark, vocabulary):
    assert encode_words(spark.createDataFrame([], "text string"), vocabulary).count() == 0
