import os

import pytest

from wardflow.llm.jobs import BPE_VOCAB_FILE, SENTENCEPIECE_MODEL_FILE
from wardflow.llm.vocabularies import vocabulary_file


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of vocabulary files")
    return vocabulary_file


@pytest.fixture(scope="session")
def byte_pairs(vocabulary):
    return vocabulary(BPE_VOCAB_FILE)


@pytest.fixture(scope="session")
def piece_model(vocabulary):
    return vocabulary(SENTENCEPIECE_MODEL_FILE)
