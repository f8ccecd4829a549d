import pytest
from sentencepiece import SentencePieceProcessor

from tablecraft.llm import blocks
from tablecraft.llm.piece_encoding import PieceModel
from tablecraft.llm.tables import resolve_tokenizer_path
from tablecraft.session import settings


@pytest.fixture
def many_blocks(spark, monkeypatch):
    """Shrink block and partition sizes so that even a tiny corpus spans many blocks and shards."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}):
        yield


@pytest.fixture(scope="session")
def piece_model():
    return PieceModel.load(resolve_tokenizer_path())


@pytest.fixture(scope="session")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path())
